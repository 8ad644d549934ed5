"""Ordered work without single-task windows: dense numbering and carry-forward.

Both helpers range-partition the rows on their order, cut lineage so the
partitions are fixed, and then combine per-partition results through a small
table of partition offsets or boundary carries. A key that holds a large
share of all rows is spread over many partitions instead of one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def _parts(df: DataFrame, parts: int | None) -> int:
    if parts:
        return parts
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def dense_number(df: DataFrame, order: list[str], name: str, start_after: int | Column = 0, parts: int | None = None) -> DataFrame:
    """Number rows 1..n (plus ``start_after``) in ``order``, gap-free.

    Rows are range-partitioned and sorted, numbered inside each partition,
    then shifted by the row counts of the partitions before them. Only one
    row per partition reaches the driver.
    """
    spark = df.sparkSession
    ranged = df.repartitionByRange(_parts(df, parts), *order).sortWithinPartitions(*order)
    fixed = materialize(ranged)
    local = fixed.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_idx", F.monotonically_increasing_id() - F.shiftleft(F.spark_partition_id().cast("bigint"), _ROW_BITS)
    )
    counts = sorted(local.groupBy("_pid").count().collect())
    offsets, running = [], 0
    for pid, n in counts:
        offsets.append((pid, running))
        running += n
    off = spark.createDataFrame(offsets or [(0, 0)], "_pid int, _off bigint")
    start = start_after if isinstance(start_after, Column) else F.lit(start_after)
    numbered = local.join(F.broadcast(off), "_pid").withColumn(
        name, (F.col("_off") + F.col("_idx") + F.lit(1) + start).cast("bigint")
    )
    return numbered.drop("_pid", "_idx", "_off")


def carry_forward(
    df: DataFrame,
    keys: list[str],
    order: list[str],
    values: list[str],
    prefix: str = "prev_",
    parts: int | None = None,
) -> DataFrame:
    """For every row, the last non-null value of each column among earlier rows of its key.

    Adds ``{prefix}{value}`` columns (null when no earlier row has a value).
    Within a range partition a window carries values forward; the last value
    of each (partition, key) segment is then carried across partitions by a
    window over segments, which has at most one row per partition and key.
    """
    ranged = df.repartitionByRange(_parts(df, parts), *keys, *order)
    fixed = materialize(ranged).withColumn("_seg", F.spark_partition_id())
    ordkey = F.struct(*[F.col(o) for o in order])
    before = Window.partitionBy("_seg", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = fixed.select(
        "*", *[F.last(v, ignorenulls=True).over(before).alias(f"_lp_{v}") for v in values]
    )
    seg_last = fixed.groupBy("_seg", *keys).agg(
        *[F.max_by(F.col(v), F.when(F.col(v).isNotNull(), ordkey)).alias(f"_sl_{v}") for v in values]
    )
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    carry = seg_last.select(
        "_seg", *keys, *[F.last(f"_sl_{v}", ignorenulls=True).over(earlier).alias(f"_ci_{v}") for v in values]
    )
    out = local.join(carry, ["_seg", *keys], "left")
    return out.select(
        *df.columns,
        *[F.coalesce(F.col(f"_lp_{v}"), F.col(f"_ci_{v}")).alias(f"{prefix}{v}") for v in values],
    )


def running_sum(df: DataFrame, keys: list[str], order: list[str], value: str, name: str, parts: int | None = None) -> DataFrame:
    """For every row, the sum of ``value`` over its key's rows up to and including it, in ``order``.

    Summed inside each range partition first and then over the partitions
    before it, so a key with a large share of all rows is never in one task.
    Keys must not be null.
    """
    fixed = materialize(df.repartitionByRange(_parts(df, parts), *keys, *order)).withColumn("_seg", F.spark_partition_id())
    inside = Window.partitionBy("_seg", *keys).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(*keys).orderBy("_seg").rowsBetween(Window.unboundedPreceding, -1)
    segments = fixed.groupBy("_seg", *keys).agg(F.sum(value).alias("_sum"))
    before = segments.select("_seg", *keys, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    local = fixed.withColumn("_own", F.sum(value).over(inside)).join(before, ["_seg", *keys])
    return local.select(*df.columns, (F.col("_own") + F.col("_before")).alias(name))
