"""Mixing the documents of many sources so that each source gives its share of words.

Entropy balancing: of all document rates that meet every source's word target,
take those nearest to 1 in relative entropy, each between 0 and ``cap``. Such
rates are exponentially tilted by document size, with one multiplier for each
source. The multipliers solve a convex dual, found by Newton steps that run as
aggregations over (source, size, documents); no document is looked at twice.

Rates are then rounded to whole copies. All documents of one source and size
have the same rate, so the rounding decides only how many of them get a copy
more, from the largest size to the smallest, carrying the words left over.
"""

from __future__ import annotations

from collections.abc import Sequence

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import read_table
from goldleaf.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
CAP = 3
NEWTON_STEPS = 60
WORD = r"[^\x20\x09-\x0D]+"

# Documents of one source and size are numbered in so many parts, by a hash of their id.
PARTS = 256


def source_targets(sources: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: float = CAP) -> DataFrame:
    """Adds rank (from 0, by code point, null last) and target to (source, source_size, docs).

    Targets are in proportion to the repeating weights and sum to all words.
    None exceeds ``cap`` times its source's size: what is above it goes to the
    other sources by weight. The windows run over one row for each source.
    """
    ordered = Window.orderBy(F.col("source").asc_nulls_last())
    by_room = Window.orderBy(F.col("room") / F.col("weight"), "rank")
    everything = Window.partitionBy(F.lit(0))
    ranked = sources.withColumn("rank", F.row_number().over(ordered) - 1)
    ranked = ranked.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), F.col("rank") % len(weights) + 1))
    ranked = ranked.withColumn("room", F.col("source_size") * F.lit(float(cap)))
    # If all with less room a weight are full, this is what each unit of weight of the others gets.
    before = by_room.rowsBetween(Window.unboundedPreceding, -1)
    ranked = ranked.withColumn(
        "level",
        (F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(before), F.lit(0.0)))
        / F.sum("weight").over(by_room.rowsBetween(0, Window.unboundedFollowing)),
    )
    ranked = ranked.withColumn("fits", F.col("level") * F.col("weight") <= F.col("room"))
    level = F.min(F.when(F.col("fits"), F.struct(F.col("room") / F.col("weight"), "rank", "level"))).over(everything)
    ranked = ranked.withColumn("level", level["level"])
    target = F.least("room", F.coalesce(F.col("level") * F.col("weight"), F.col("room")))
    return ranked.select("source", "rank", "source_size", "docs", target.alias("target"))


def tilted_rate(multiplier, size, docs, source_size, cap: float = CAP):
    """Copies of a document: 1 at multiplier 0, between 0 and ``cap``, rising or falling with its size."""
    x = multiplier * size * docs / source_size
    return F.lit(float(cap)) / (1 + (cap - 1) * F.exp(-x))


def solve_multipliers(cells: DataFrame, targets: DataFrame, cap: float = CAP) -> DataFrame:
    """(rank, multiplier) at which each source's expected words meet its target.

    ``cells`` has rank, size and n. A Newton step that leaves the interval known
    to hold the solution is replaced by halving it, so every source converges.
    A source whose target is all it can give has a null multiplier.
    """
    open_sources = targets.where((F.col("source_size") > 0) & (F.col("target") < F.col("source_size") * cap * (1 - 1e-12)))
    cells = cells.where("size > 0").select("rank", "size", "n")
    state = open_sources.select(
        "rank", "source_size", "docs", "target", F.lit(0.0).alias("multiplier"), F.lit(-1e5).alias("low"), F.lit(1e5).alias("high"), F.lit(False).alias("done")
    )
    for _ in range(NEWTON_STEPS):
        rate = tilted_rate(F.col("multiplier"), F.col("size"), F.col("docs"), F.col("source_size"), cap)
        words = F.col("n") * F.col("size")
        sums = (
            cells.join(state, "rank")
            .groupBy("rank")
            .agg(
                F.sum(words * rate).alias("got"),
                F.sum(words * rate * (1 - rate / cap) * F.col("size") * F.col("docs") / F.col("source_size")).alias("slope"),
            )
        )
        over = F.col("got") - F.col("target")
        low = F.when(over < 0, F.col("multiplier")).otherwise(F.col("low"))
        high = F.when(over > 0, F.col("multiplier")).otherwise(F.col("high"))
        newton = F.when(F.col("slope") > 0, F.col("multiplier") - over / F.nullif("slope", F.lit(0.0)))
        step = F.when((newton > low) & (newton < high), newton).otherwise((low + high) / 2)
        done = F.abs(over) <= F.greatest(F.lit(1e-9) * F.col("target"), F.lit(1e-6))
        state = materialize(
            state.join(sums, "rank").select(
                "rank", "source_size", "docs", "target",
                F.when(done, F.col("multiplier")).otherwise(step).alias("multiplier"),
                low.alias("low"), high.alias("high"), done.alias("done"),
            )
        )
        if state.where(~F.col("done")).isEmpty():
            break
    return state.select("rank", "multiplier")


def round_rates(cells: pd.DataFrame) -> pd.DataFrame:
    """One source's (rank, size, n, rate): how many documents of each size get a copy more than the whole part.

    One row comes in for each size that occurs. Words that a size can't place
    are carried to the next smaller one.
    """
    cells = cells.sort_values("size", ascending=False)
    extra, carried = [], 0.0
    for size, n, rate, most in zip(cells["size"], cells["n"], cells["rate"], cells["most"]):
        wanted = (rate - int(rate)) * n * size + carried
        copies = 0 if size == 0 or int(rate) >= most else min(n, max(0, int(wanted / size + 0.5)))
        carried = wanted - copies * size
        extra.append(copies)
    return pd.DataFrame({"rank": cells["rank"], "size": cells["size"], "whole": cells["rate"].astype("int64"), "extra": extra})


def mix_sources(
    documents: DataFrame, weights: tuple[float, ...] = WEIGHTS, cap: int = CAP, id_column: str = "doc_id", keep: Sequence[str] = ()
) -> DataFrame:
    """(id, source, size, source_size, target, copies, taken) of every document.

    A text's size is its number of words; null and empty texts have size 0 and
    take nothing. A null source is a source of its own, last in order. Repeated
    rows each count, and get copies of their own. Other columns are left out,
    but for those in ``keep``, which can tell rows of one id apart.
    The same table gives the same copies whatever the order of its rows.
    """
    sized = materialize(
        documents.select(
            F.col(id_column).alias("id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"), *keep
        )
    )
    cells = sized.groupBy("source", "size").agg(F.count("*").alias("n"))
    sources = cells.groupBy("source").agg(F.sum(F.col("n") * F.col("size")).alias("source_size"), F.sum("n").alias("docs"))
    targets = materialize(source_targets(sources, weights, cap))
    ranks = targets.select(F.col("source").alias("_source"), "rank")
    cells = materialize(cells.join(ranks, F.col("source").eqNullSafe(F.col("_source"))).select("rank", "size", "n"))

    multipliers = solve_multipliers(cells, targets, cap)
    rated = cells.join(targets, "rank").join(multipliers, "rank", "left").select(
        "rank", "size", "n", F.lit(cap).alias("most"),
        F.coalesce(tilted_rate(F.col("multiplier"), F.col("size"), F.col("docs"), F.col("source_size"), cap), F.lit(float(cap))).alias("rate"),
    )
    rounded = rated.groupBy("rank").applyInPandas(round_rates, "rank int, size long, whole long, extra long")

    part = F.pmod(F.xxhash64("id"), F.lit(PARTS))
    placed = sized.join(ranks, F.col("source").eqNullSafe(F.col("_source"))).drop("_source").withColumn("part", part)
    parts = placed.groupBy("rank", "size", "part").agg(F.count("*").alias("in_part"))
    earlier = Window.partitionBy("rank", "size").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("before", F.coalesce(F.sum("in_part").over(earlier), F.lit(0))).drop("in_part")
    quota = parts.join(rounded, ["rank", "size"])
    number = F.row_number().over(Window.partitionBy("rank", "size", "part").orderBy(F.xxhash64("id", F.lit(7)), "id", *keep))
    copies = F.col("whole") + (F.col("before") + F.col("number") <= F.col("extra")).cast("long")
    return (
        placed.withColumn("number", number)
        .join(quota, ["rank", "size", "part"])
        .withColumn("copies", copies)
        .join(targets.select("rank", "source_size", "target"), "rank")
        .select(F.col("id").alias(id_column), "source", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"), *keep)
    )


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents at the default weights."""
    return mix_sources(read_table(spark, folder, "documents"))
