"""What the vector searches share: usable rows, seeds, lists of near vectors, the final ranking."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# About so many vectors, chosen by a hash of their id, are held by every task: lists are formed from them,
# and a query's k-th nearest among them bounds its k-th nearest of all. All vectors are searched.
SEEDS = 8_192
CLUSTER_ROUNDS = 8

# Vectors of one list that are searched together; a longer list is split.
PART = 4_096


def usable(vectors: DataFrame, id_column: str, column: str, zero: bool) -> DataFrame:
    """(id, vector): rows whose vector is complete and finite, of the commonest length, and not all 0 unless ``zero``."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    kept = vectors.where(F.col(id_column).isNotNull() & (F.size(column) > 0) & finite)
    if not zero:
        kept = kept.where(F.exists(column, lambda x: x != 0))
    kept = kept.select(F.col(id_column).cast("long").alias("id"), F.col(column).alias("vector"))
    length = kept.agg(F.mode(F.size("vector"))).first()[0]
    return kept.where(F.size("vector") == F.lit(length or 0))


def matrix(rows: pd.Series, kind: type = np.float64) -> np.ndarray:
    return np.array(rows.to_list(), dtype=kind) if len(rows) else np.zeros((0, 0), kind)


def choose_seeds(vectors: DataFrame, total: int, seeds: int = SEEDS) -> tuple[np.ndarray, np.ndarray]:
    """(ids, vectors) of about ``seeds`` rows, by rising id."""
    share = F.pmod(F.xxhash64("id"), F.lit(1_000_000)) < 1_000_000 * seeds // max(1, total)
    chosen = vectors.where(share).toPandas().sort_values("id", kind="stable")
    return chosen["id"].to_numpy(np.int64), matrix(chosen["vector"])


def centres(points: np.ndarray, lists: int) -> np.ndarray:
    """k-means centres of the points."""
    random = np.random.default_rng(0)
    found = points[random.choice(len(points), min(lists, len(points)), replace=False)]
    for _ in range(CLUSTER_ROUNDS):
        near = nearest_centre(points, found)
        order = np.argsort(near, kind="stable")
        used, begins = np.unique(near[order], return_index=True)
        found[used] = np.add.reduceat(points[order], begins) / np.diff(begins, append=len(points))[:, None]
    return found


def centre_distances(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    """Squared distances, less the points' own squared lengths."""
    return (found**2).sum(axis=1) - 2 * points @ found.T


def nearest_centre(points: np.ndarray, found: np.ndarray) -> np.ndarray:
    return np.argmin(centre_distances(points, found), axis=1)


class Best(NamedTuple):
    query: np.ndarray
    other: np.ndarray
    score: np.ndarray


def best_of(query: np.ndarray, other: np.ndarray, score: np.ndarray, k: int) -> Best:
    """The k highest scores of each query, ties to the smaller other id."""
    order = np.lexsort((other, -score, query))
    query, other, score = query[order], other[order], score[order]
    begins = np.flatnonzero(np.diff(query, prepend=query[:1] - 1))
    rank = np.arange(len(query)) - np.repeat(begins, np.diff(begins, append=len(query)))
    return Best(query[rank < k], other[rank < k], score[rank < k])


def ranked(found: DataFrame, k: int) -> DataFrame:
    """(query_id, rank, vec_id, score): each query's k best of what the lists gave, at most k from each."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        found.dropDuplicates(["query_id", "vec_id"])
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def split_lists(assigned: DataFrame, part: int = PART) -> DataFrame:
    """(list, parts): into how many parts each list is split; one row for each list."""
    return assigned.groupBy("list").agg(F.ceil(F.count("*") / part).cast("int").alias("parts"))


def part_of(parts: Column) -> Column:
    return F.pmod(F.xxhash64("id", F.lit(3)), parts).cast("int")
