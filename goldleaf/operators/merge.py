"""Keyed merges of small dictionary tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dimension_upsert(current: DataFrame, incoming: DataFrame, key: list[str]) -> DataFrame:
    """Insert or overwrite dictionary rows by key, keeping rows not in the incoming set.

    One full outer join on the key. ``action`` is INSERT for keys only
    incoming, UPDATE when any column differs (null-safe), SKIP when equal and
    KEEP for keys only current, whose values are kept.
    """
    values = [c for c in incoming.columns if c not in key]
    cur = current.select(*key, F.lit(True).alias("_cur"), *[F.col(c).alias(f"_c_{c}") for c in values])
    inc = incoming.select(*key, F.lit(True).alias("_inc"), *[F.col(c).alias(f"_i_{c}") for c in values])
    j = inc.join(cur, key, "full_outer")
    only_cur = F.col("_inc").isNull()
    differs = reduce(lambda a, b: a | b, [~F.col(f"_i_{c}").eqNullSafe(F.col(f"_c_{c}")) for c in values], F.lit(False))
    action = (
        F.when(F.col("_cur").isNull(), F.lit("INSERT"))
        .when(only_cur, F.lit("KEEP"))
        .when(differs, F.lit("UPDATE"))
        .otherwise(F.lit("SKIP"))
    )
    return j.select(
        *key,
        *[F.when(only_cur, F.col(f"_c_{c}")).otherwise(F.col(f"_i_{c}")).alias(c) for c in values],
        action.alias("action"),
    )
