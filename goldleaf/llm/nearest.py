"""Approximate nearest neighbours by inner product: adaptive dimension scan of inverted lists.

Vectors are lengthened to equal norm, so that the largest inner product is the
least distance, and rotated at random, so that any columns are a fair sample
of a distance. Each list near a query is scanned in blocks of columns. After a
block, a hypothesis test drops the vectors whose distance so far shows that
they will hardly be among the nearest; the rest are scored exactly.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import vectors as v
from goldleaf.llm.tables import read_table
from goldleaf.session import materialize

K = 20
MOST_LISTS = 4_096

# Share of the lists that a query looks into. Vectors without clusters need more than half of them.
PROBED = 0.65
COLUMNS = 16

# Standard deviations by which a partial distance must exceed what the k-th nearest would show.
DOUBT = 3.0

# Queries scanned together.
QUERIES = 512


class Index(NamedTuple):
    """Everything a task needs beside its own rows; its size doesn't grow with the data."""

    longest: float
    rotation: np.ndarray
    centres: np.ndarray
    ids: np.ndarray
    seeds: np.ndarray

    def lengthened(self, x: np.ndarray, query: bool = False) -> np.ndarray:
        """Vectors with one more component that makes their norm ``longest``; 0 for queries. Then rotated."""
        more = np.zeros(len(x)) if query else np.sqrt(np.maximum(0, self.longest**2 - (x**2).sum(axis=1)))
        return np.column_stack([x, more]) @ self.rotation


def build_index(vectors: DataFrame) -> Index:
    """Lists, rotation and seeds from a bounded sample of (id, vector)."""
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x)
    total, longest = vectors.agg(F.count("*"), F.max(squares)).first()
    ids, seeds = v.choose_seeds(vectors, total)
    if len(ids) == 0:
        return Index(0.0, np.zeros((0, 0)), np.zeros((0, 0)), ids, seeds)
    rotation, _ = np.linalg.qr(np.random.default_rng(0).normal(size=(seeds.shape[1] + 1,) * 2))
    index = Index(float(np.sqrt(longest)), rotation, np.zeros((0, 0)), ids, seeds)
    lists = int(min(MOST_LISTS, max(1, np.sqrt(total))))
    return index._replace(centres=v.centres(index.lengthened(seeds), lists))


def scan(index: Index, ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, limit: np.ndarray, k: int) -> v.Best:
    """Each query's k best of the vectors x that are no farther than its limit, a squared distance."""
    data, asked = index.lengthened(x), index.lengthened(q, query=True)
    width = data.shape[1]
    limit = limit * (1 + 1e-9) + 1e-12
    total = np.zeros((len(q), len(x)))
    alive: tuple[np.ndarray, np.ndarray] | None = None  # all pairs, until few are left
    for begin in range(0, width, COLUMNS):
        a, b = asked[:, begin : begin + COLUMNS], data[:, begin : begin + COLUMNS]
        seen = min(width, begin + COLUMNS)
        # The part of a distance in the seen columns spreads like this around its share of the whole.
        spread = np.sqrt(2 / seen * (1 - seen / width))
        most = limit * seen / width * (1 + DOUBT * spread)
        if alive is None:
            total += (a**2).sum(axis=1)[:, None] + (b**2).sum(axis=1) - 2 * a @ b.T
            near = total <= most[:, None]
            if seen == width or near.mean() < 0.1:
                alive = np.nonzero(near)
                total = total[alive]
        else:
            total = total + ((a[alive[0]] - b[alive[1]]) ** 2).sum(axis=1)
            near = total <= most[alive[0]]
            alive, total = (alive[0][near], alive[1][near]), total[near]
    one, two = alive
    other = query_ids[one] != ids[two]
    one, two = one[other], two[other]
    return v.best_of(query_ids[one], ids[two], (q[one] * x[two]).sum(axis=1), k)


def nearest(vectors: DataFrame, queries: Column, k: int = K, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): about the k largest inner products of each query with the other rows.

    ``queries`` tells by ``id`` which rows are asked for. score is exact, in
    double precision; ties go to the smaller id. Null and all-zero vectors and
    those with a null, infinite or missing component neither ask nor are
    found. With fewer other rows than k, all are returned.
    """
    vectors = v.usable(vectors, id_column, column, zero=False)
    index = build_index(vectors)
    shared = vectors.sparkSession.sparkContext.broadcast(index)
    probes = int(np.ceil(PROBED * len(index.centres)))

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows):
                index = shared.value
                yield rows.assign(list=v.nearest_centre(index.lengthened(v.matrix(rows["vector"])), index.centres))

    def ask(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query with its nearest lists and the squared distance within which its k nearest lie."""
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                rows, index = batch.iloc[at : at + QUERIES], shared.value
                ids, q = rows["id"].to_numpy(), v.matrix(rows["vector"])
                distance = (q**2).sum(axis=1)[:, None] + index.longest**2 - 2 * q @ index.seeds.T
                distance[ids[:, None] == index.ids] = np.inf
                limit = np.partition(distance, k - 1, axis=1)[:, k - 1] if len(index.ids) > k else np.full(len(ids), np.inf)
                near = np.argsort(v.centre_distances(index.lengthened(q, query=True), index.centres), axis=1)[:, :probes]
                yield pd.DataFrame({"id": ids, "vector": rows["vector"], "limit": limit, "lists": list(near.astype(np.int32))})

    def seeds(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Each query's best seeds, so that it has k results whatever its lists hold."""
        for batch in batches:
            for at in range(0, len(batch), QUERIES):
                rows, index = batch.iloc[at : at + QUERIES], shared.value
                yield pd.DataFrame(scan(index, index.ids, index.seeds, rows["id"].to_numpy(), v.matrix(rows["vector"]), rows["limit"].to_numpy(), k)._asdict())

    def search(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        found = [v.Best(*(np.zeros(0),) * 3)]
        ids, x = data["id"].to_numpy(), v.matrix(data["vector"])
        for at in range(0, len(asked) if len(ids) else 0, QUERIES):
            some = asked.iloc[at : at + QUERIES]
            found.append(scan(shared.value, ids, x, some["id"].to_numpy(), v.matrix(some["vector"]), some["limit"].to_numpy(), k))
        return pd.DataFrame({name: np.concatenate([getattr(f, name) for f in found]) for name in v.Best._fields})

    kind = dict(vectors.dtypes)["vector"]
    assigned = materialize(vectors.mapInPandas(assign, f"id long, vector {kind}, list int"))
    parts = F.broadcast(v.split_lists(assigned))  # one row for each list, of which there are MOST_LISTS at most
    data = assigned.join(parts, "list").withColumn("part", v.part_of(F.col("parts"))).drop("parts")
    asking = materialize(vectors.where(queries).mapInPandas(ask, f"id long, vector {kind}, limit double, lists array<int>"))
    asked = (
        asking.withColumn("list", F.explode("lists")).drop("lists").join(parts, "list")
        .withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).drop("parts")
    )
    result = "query long, other long, score double"
    found = data.groupBy("list", "part").cogroup(asked.groupBy("list", "part")).applyInPandas(search, result)
    return v.ranked(found.union(asking.mapInPandas(seeds, result)).toDF("query_id", "vec_id", "score"), k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    return nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
