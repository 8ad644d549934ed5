"""Exact top-k search by inner product with two cover trees.

Vectors are whole numbers, so scores are exact. Blocks of near vectors and
blocks of near queries meet in a task; each gets a cover tree, and pairs of
nodes are visited together. The centres' product and the covering radii bound
every score between two nodes; if that is below the worst k-th score of the
node's queries so far, the pair is dropped.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import vectors as v
from goldleaf.llm.tables import read_table
from goldleaf.session import materialize

K = 20
STEPS = 64  # values to a unit, rounded down

# Queries that meet a block of vectors in one task.
QUERIES = 4_096
LISTS = 64
LEAF = 256
CHILDREN = 8


class Node(NamedTuple):
    """Covers the points order[begin:end] of its tree: all within ``radius`` of ``centre``."""

    begin: int
    end: int
    centre: np.ndarray
    length: float
    radius: float
    children: list[Node]


def cover_tree(points: np.ndarray) -> tuple[np.ndarray, Node]:
    """(order of the points, root). Children are centred at points and cover about half their parent's radius.

    Centres are taken farthest first until all points are that near to one, or
    there are CHILDREN of them; the radii are those really covered.
    """
    order = np.arange(len(points))

    def node(begin: int, end: int, centre: np.ndarray) -> Node:
        own = points[order[begin:end]]
        away = np.sqrt(((own - centre) ** 2).sum(axis=1))
        radius = float(away.max())
        children = []
        if end - begin > LEAF and radius > 0:
            chosen, near = [centre], np.zeros(len(own), dtype=np.int64)
            while len(chosen) < CHILDREN and away.max() > radius / 2:
                chosen.append(own[np.argmax(away)])
                new = np.sqrt(((own - chosen[-1]) ** 2).sum(axis=1))
                near[new < away] = len(chosen) - 1
                away = np.minimum(away, new)
            turn = np.argsort(near, kind="stable")
            order[begin:end] = order[begin:end][turn]
            ends = begin + np.cumsum(np.bincount(near, minlength=len(chosen)))
            for start, stop, middle in zip([begin, *ends], ends, chosen):
                if stop > start:
                    children.append(node(int(start), int(stop), middle))
        return Node(begin, end, centre, float(np.sqrt((centre**2).sum())), radius, children)

    return order, node(0, len(points), points[0])


def highest(one: Node, two: Node) -> float:
    """No point of one node has a higher inner product with one of the other."""
    return float(one.centre @ two.centre) + one.length * two.radius + two.length * one.radius + one.radius * two.radius


def search(ids: np.ndarray, x: np.ndarray, query_ids: np.ndarray, q: np.ndarray, least: np.ndarray, k: int) -> v.Best:
    """Each query's k highest scores of at least ``least`` among the vectors x; ties to the smaller id."""
    by_id = np.argsort(ids, kind="stable")
    ids, x = ids[by_id], x[by_id]
    data_order, data_root = cover_tree(x)
    query_order, query_root = cover_tree(q)
    # Score and id in one number: among equal scores the smaller id is higher.
    span = len(ids)
    best = np.full((len(q), k), np.iinfo(np.int64).min)
    worst = least.astype(np.float64)
    pairs = [(query_root, data_root)]
    while pairs:
        asked, held = pairs.pop()
        rows = query_order[asked.begin : asked.end]
        bound = highest(asked, held)
        if bound + 1e-9 * abs(bound) + 1e-6 < worst[rows].min():
            continue
        if asked.children and (asked.radius >= held.radius or not held.children):
            pairs += [(child, held) for child in asked.children]
        elif held.children:
            pairs += sorted(((asked, child) for child in held.children), key=lambda p: highest(*p))  # the nearest is next
        else:
            columns = data_order[held.begin : held.end]
            scores = q[rows] @ x[columns].T
            hits = (scores >= worst[rows][:, None]) & (query_ids[rows][:, None] != ids[columns])
            hit = np.flatnonzero(hits.any(axis=1))
            if len(hit):
                key = np.where(hits[hit], scores[hit].astype(np.int64) * span + (span - 1 - columns), np.iinfo(np.int64).min)
                own = rows[hit]
                best[own] = -np.partition(-np.maximum(np.concatenate([best[own], key], axis=1), -np.iinfo(np.int64).max), k - 1, axis=1)[:, :k]
                full = best[own].min(axis=1)
                worst[own] = np.maximum(worst[own], np.where(full > -np.iinfo(np.int64).max, full // span, -np.inf))
    query, place = np.nonzero(best > -np.iinfo(np.int64).max)
    key = best[query, place]
    return v.Best(query_ids[query], ids[span - 1 - key % span], key // span)


def whole_numbers(column: Column, steps: int = STEPS) -> Column:
    return F.transform(column, lambda x: F.floor(x.cast("double") * steps))


def exact_nearest(vectors: DataFrame, queries: Column, k: int = K, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """(query_id, rank, vec_id, score): the k highest scores of each query among all other rows.

    A component x counts as floor(64 x). ``queries`` tells by ``id`` which
    rows are asked for. Ties go to the smaller id. Null vectors and those with
    a null, infinite or missing component neither ask nor are found; all-zero
    ones do. With fewer other rows than k, all are returned. Scores are exact
    up to 2**53.
    """
    rows = v.usable(vectors, id_column, column, zero=True).select("id", whole_numbers(F.col("vector")).alias("vector"))
    total = rows.count()
    ids, seeds = v.choose_seeds(rows, total)
    lists = v.centres(seeds, min(LISTS, len(seeds))) if len(ids) else seeds
    shared = rows.sparkSession.sparkContext.broadcast((ids, seeds, lists))

    def assign(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(list=v.nearest_centre(v.matrix(batch["vector"]), shared.value[2]))

    def limited(batches):
        """The k-th best score among the seeds: the k best of all are not below it."""
        for batch in batches:
            for at in range(0, len(batch), 512):
                some = batch.iloc[at : at + 512]
                ids, seeds, _ = shared.value
                scores = v.matrix(some["vector"]) @ seeds.T
                scores[some["id"].to_numpy()[:, None] == ids] = -np.inf
                yield some.assign(least=-np.partition(-scores, k - 1, axis=1)[:, k - 1] if len(ids) > k else -np.inf)

    assigned = materialize(rows.mapInPandas(assign, "id long, vector array<long>, list int"))
    # Lists next to each other fill blocks of equal size; a long list has several.
    blocks = max(1, -(-total // v.PART))
    numbered = assigned.groupBy("list").count().toPandas().sort_values("list")  # LISTS rows at most
    before = np.cumsum(numbered["count"].to_numpy()) - numbered["count"].to_numpy()
    place = rows.sparkSession.createDataFrame(
        [(int(n), int(b), int(c)) for n, b, c in zip(numbered["list"], before, numbered["count"])], "list int, before long, size long"
    )
    in_list = F.pmod(F.xxhash64("id", F.lit(3)), F.col("size"))
    block = F.least(F.floor((F.col("before") + in_list) / v.PART), F.lit(blocks - 1)).cast("int")
    data = assigned.join(F.broadcast(place), "list").select("id", "vector", block.alias("block"))

    asking = assigned.where(queries)
    groups = max(1, -(-asking.count() // QUERIES))
    group = F.pmod(F.xxhash64("id", F.lit(5)), F.lit(groups)).cast("int")
    asked = asking.select("id", "vector").mapInPandas(limited, "id long, vector array<long>, least double")
    asked = materialize(asked).withColumn("group", group).withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    data = data.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))

    def meet(data: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if len(data) == 0 or len(asked) == 0:
            return pd.DataFrame({"query": [], "other": [], "score": []})
        found = search(data["id"].to_numpy(), v.matrix(data["vector"]), asked["id"].to_numpy(), v.matrix(asked["vector"]), asked["least"].to_numpy(), k)
        return pd.DataFrame(found._asdict())

    found = data.groupBy("block", "group").cogroup(asked.groupBy("block", "group")).applyInPandas(meet, "query long, other long, score long")
    return v.ranked(found.toDF("query_id", "vec_id", "score"), k)


def embedding_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding, among all."""
    return exact_nearest(read_table(spark, folder, "embeddings"), F.col("id") % 20 == 0)
