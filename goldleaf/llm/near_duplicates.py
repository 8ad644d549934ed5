"""Near-duplicate documents by a grouped prefix join on word shingles.

Two documents link when the Jaccard similarity of their sets of distinct
5-word shingles is at least 80 %. Then, with all shingles in one order, they
share a shingle among the first fifth of each set, its prefix. The order puts
frequent shingles last, so passages that many documents quote hardly occur in
prefixes.

1. Shingles are counted over all documents to find the frequent ones.
2. Documents with the same prefix and set size form a group. Prefix shingles
   are matched between groups, and sizes and positions rule out most matches.
3. Matched groups are expanded to their members, one for each distinct set.
   Those that share a shingle are first compared with the most central of them
   only; sets found similar form components, and only pairs of different
   components are then compared as well. No link between components is lost,
   and large groups of similar texts need few comparisons.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.bloom import block_count, bloom_filter, possible_hits
from goldleaf.llm.components import components
from goldleaf.llm.shingles import shingle_sets
from goldleaf.llm.tables import read_table, shuffle_partitions
from goldleaf.llm.words import mix, slices, words_of
from goldleaf.session import materialize

PERCENT = 80

# Shingles in at least this many documents go last in the order, but no more than MOST_FREQUENT of them:
# the most frequent in each range of hashes. The order decides how much is compared, never what is found.
FREQUENT = 4
MOST_FREQUENT = 1 << 19

# Lists of up to this many groups with a common shingle are searched for a pair that can be similar.
SHORT_LIST = 64


def prefix_length(size: np.ndarray, percent: int = PERCENT) -> np.ndarray:
    return np.where(size > 0, size - (percent * size + 99) // 100 + 1, 0)


def can_link(size, size_after, other_size, other_after, percent: int = PERCENT):
    """Whether two sets can be similar if their first common shingle has so many of each set from it on.

    Works on numbers, arrays and columns.
    """
    total = percent * (size + other_size)
    return ((100 + percent) * size_after >= total) & ((100 + percent) * other_after >= total)


def buckets_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Equal ranges of the hashes' upper half, numbered from 0."""
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)


def frequent_shingles(documents: DataFrame, least: int = FREQUENT, most: int = MOST_FREQUENT) -> tuple[np.ndarray, np.ndarray]:
    """(shingles, documents each occurs in), by rising shingle; of each only the upper 32 bits of its hash."""
    buckets = 4 * shuffle_partitions(documents.sparkSession)

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, _ = shingle_sets(words_of(part.column("text")))
                values = np.sort(values >> np.uint64(32)).astype(np.uint32)
                first = np.flatnonzero(np.diff(values, prepend=values[:1] + np.uint32(1)))
                count = np.diff(first, append=len(values)).astype(np.uint32)
                values = values[first]
                bounds = np.searchsorted(values, (np.arange(buckets + 1, dtype=np.uint64) << np.uint64(32)) // np.uint64(buckets))
                several = count > 1  # the others' counts need not be sent
                rows = [(i, values[a:b].tobytes(), count[a:b][several[a:b]].tobytes(), values[a:b][several[a:b]].tobytes()) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", "shingles", "counts", "repeated"])

    def counted(block: pd.DataFrame) -> pd.DataFrame:
        values = np.sort(np.frombuffer(b"".join(block["shingles"]), np.uint32))
        first = np.flatnonzero(np.diff(values, prepend=values[:1] + np.uint32(1)))
        count = np.diff(first, append=len(values))
        values = values[first]
        more = np.frombuffer(b"".join(block["counts"]), np.uint32).astype(np.int64) - 1
        np.add.at(count, np.searchsorted(values, np.frombuffer(b"".join(block["repeated"]), np.uint32)), more)
        often = np.argsort(-count, kind="stable")[: max(1, most // buckets)]
        often = np.sort(often[count[often] >= least])
        return pd.DataFrame({"shingles": [values[often].tobytes()], "documents": [count[often].astype(np.uint32).tobytes()]})

    listed_schema = "bucket long, shingles binary, counts binary, repeated binary"
    found = documents.select("text").mapInArrow(listed, listed_schema).groupBy("bucket").applyInPandas(counted, "shingles binary, documents binary")
    parts = found.collect()  # 8 bytes for each of ``most`` shingles
    shingles, often = (np.frombuffer(b"".join(r[c] for r in parts), np.uint32) for c in ("shingles", "documents"))
    order = np.argsort(shingles)
    return shingles[order], often[order]


class Order:
    """The first shingles of each set when frequent ones go last."""

    def __init__(self, shingles: np.ndarray, documents: np.ndarray):
        self.shingles, self.documents = shingles, documents
        self.maybe = np.zeros(1 << 20, dtype=bool)
        self.maybe[shingles >> np.uint32(12)] = True

    def frequency(self, values: np.ndarray) -> np.ndarray:
        """Documents with the shingle, or 0 if it isn't frequent."""
        top = (values >> np.uint64(32)).astype(np.uint32)
        found = np.zeros(len(values), dtype=np.int64)
        at = np.flatnonzero(self.maybe[top >> np.uint32(12)])
        if len(at):
            near = np.minimum(np.searchsorted(self.shingles, top[at]), len(self.shingles) - 1)
            found[at] = np.where(self.shingles[near] == top[at], self.documents[near], 0)
        return found

    def prefixes(self, values: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(index of the shingle, row, position in the order) of every prefix shingle, by row."""
        size = np.diff(offsets)
        length = prefix_length(size)
        row = np.repeat(np.arange(len(size)), size)
        frequency = self.frequency(values)
        rare = frequency == 0
        rares = np.concatenate([[0], np.cumsum(rare)])
        position = rares[:-1] - rares[offsets[:-1]][row]  # among the row's rare shingles, which are in order
        own_rares = rares[offsets[1:]] - rares[offsets[:-1]]
        often = np.flatnonzero(~rare & (own_rares < length)[row])
        often = often[np.lexsort((values[often], frequency[often], row[often]))]
        if len(often):
            begins = np.searchsorted(row[often], np.arange(len(size)))
            position[often] = np.arange(len(often)) - begins[row[often]] + own_rares[row[often]]
        within = rare.copy()
        within[often] = True
        within &= position < length[row]
        at = np.flatnonzero(within)
        return at, row[at], position[at]


def summed(values: np.ndarray, row: np.ndarray, rows: int, salt: int) -> np.ndarray:
    """A hash of each row's set of values, as signed 64-bit numbers; rows are in order."""
    out = np.zeros(rows, dtype=np.uint64)
    if len(values):
        first = np.flatnonzero(np.diff(row, prepend=-1))
        out[row[first]] = np.add.reduceat(mix(values ^ np.uint64(salt)), first)
    return mix(out + np.uint64(salt)).view(np.int64)


def describe_sets(documents: DataFrame, order: Order) -> DataFrame:
    """(id, size, set1, set2, grp): a document's set size, two hashes of its set, one of its prefix and size."""
    shared = documents.sparkSession.sparkContext.broadcast(order)

    def described(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(words_of(part.column("text")))
                size = np.diff(offsets)
                row = np.repeat(np.arange(len(size)), size)
                at, at_row, _ = shared.value.prefixes(values, offsets)
                hashes = [summed(values, row, len(size), 1), summed(values, row, len(size), 2), summed(values[at], at_row, len(size), 3) + size]
                yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (size, *hashes))], names=["id", "size", "set1", "set2", "grp"])

    return documents.mapInArrow(described, "id long, size long, set1 long, set2 long, grp long")


def matched_groups(documents: DataFrame, order: Order) -> DataFrame:
    """(shingle, grp, size, left): groups that share a prefix shingle with another one that can be similar.

    left is the number of the set's shingles from this one on.
    """
    shared = documents.sparkSession.sparkContext.broadcast(order)
    buckets = 4 * shuffle_partitions(documents.sparkSession)
    columns = ["shingles", "grps", "sizes", "lefts"]

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(words_of(part.column("text")))
                size = np.diff(offsets)
                at, row, position = shared.value.prefixes(values, offsets)
                grp = summed(values[at], row, len(size), 3) + size
                first = np.zeros(len(size), dtype=bool)  # each group's prefix is sent once
                first[np.unique(grp, return_index=True)[1]] = True
                at, row, position = (x[first[row]] for x in (at, row, position))
                bucket = buckets_of(values[at], buckets)
                turn = np.argsort(bucket, kind="stable")
                bounds = np.searchsorted(bucket[turn], np.arange(buckets + 1))
                fields = [x[turn] for x in (values[at], grp[row], size[row].astype(np.uint32), (size[row] - position).astype(np.uint32))]
                rows = [(i, *(x[a:b].tobytes() for x in fields)) for i, (a, b) in enumerate(zip(bounds, bounds[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*rows)], names=["bucket", *columns])

    def matched(block: pd.DataFrame) -> pd.DataFrame:
        kinds = (np.uint64, np.int64, np.uint32, np.uint32)
        shingle, grp, size, left = (np.frombuffer(b"".join(block[c]), kind) for c, kind in zip(columns, kinds))
        turn = np.lexsort((grp, size, shingle))
        shingle, grp, size, left = shingle[turn], grp[turn], size[turn].astype(np.int64), left[turn].astype(np.int64)
        new = np.ones(len(turn), dtype=bool)
        new[1:] = (shingle[1:] != shingle[:-1]) | (grp[1:] != grp[:-1])
        shingle, grp, size, left = shingle[new], grp[new], size[new], left[new]
        first = np.flatnonzero(np.diff(shingle, prepend=shingle[:1] + np.uint64(1)))
        count = np.diff(first, append=len(shingle))
        length = np.repeat(count, count)
        keep = length > SHORT_LIST
        short = np.flatnonzero((length > 1) & ~keep)
        for step in range(1, SHORT_LIST):
            one, two = short[:-step], short[step:]
            same = shingle[one] == shingle[two]
            if not same.any():
                break
            one, two = one[same], two[same]
            fits = can_link(size[one], left[one], size[two], left[two])
            keep[one[fits]] = keep[two[fits]] = True
        return pd.DataFrame({"shingle": shingle[keep].view(np.int64), "grp": grp[keep], "size": size[keep], "left": left[keep]})

    schema = "bucket long, shingles binary, grps binary, sizes binary, lefts binary"
    return documents.select("text").mapInArrow(listed, schema).groupBy("bucket").applyInPandas(matched, "shingle long, grp long, size long, left long")


def similar_pairs(documents: DataFrame, pairs: DataFrame, percent: int = PERCENT) -> DataFrame:
    """Those of the pairs (a, b) of document ids whose shingle sets are similar."""
    wanted = materialize(pairs.select(F.col("a").alias("id")).union(pairs.select("b")).distinct())
    blocks = block_count(wanted.count())

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                values, offsets = shingle_sets(words_of(part.column("text")))
                own = [values[a:b].tobytes() for a, b in zip(offsets, offsets[1:])]
                yield pa.RecordBatch.from_arrays([part.column("id"), pa.array(own, pa.binary())], names=["id", "shingles"])

    # Nearly all other documents are left out before their shingles are made; the joins below leave out the rest.
    near = possible_hits(documents, "id", bloom_filter(wanted, "id", blocks), blocks)
    found = materialize(near.select("id", "text").mapInArrow(sets, "id long, shingles binary"))

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = []
            for one, two in zip(batch.column("one"), batch.column("two")):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (one, two))
                both = np.concatenate([x, y])
                both.sort()
                common = int(np.count_nonzero(both[1:] == both[:-1]))
                similar.append(100 * common >= percent * (len(both) - common))
            yield batch.select(["a", "b"]).filter(pa.array(similar, pa.bool_()))

    ones, twos = found.toDF("a", "one"), found.toDF("b", "two")
    return pairs.join(ones, "a").join(twos, "b").select("a", "b", "one", "two").mapInArrow(compared, "a long, b long")


def near_duplicates(documents: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(id, n_shingles, set_id, component_id) of every document.

    A-Z count as a-z. A text of fewer than five words is one shingle; a text
    without words, or a null one, has none and links with nothing. set_id is
    the smallest id with the same set, component_id the smallest id reached by
    links. Ids are whole numbers and expected to be unique; repeated rows of an
    id stay repeated, and a row without id keeps null ids. Other columns are
    left out.
    """
    documents = documents.select(F.col(id_column).cast("long").alias("id"), "text")
    order = Order(*frequent_shingles(documents))
    described = materialize(describe_sets(documents, order))
    sets = materialize(
        described.where("size > 0 and id is not null").groupBy("set1", "set2", "size").agg(F.min("id").alias("set_id"), F.min("grp").alias("grp"))
    )

    # Expand groups to the distinct sets in them. Sets of one group share their whole prefix.
    matches = matched_groups(documents, order).join(sets.select("grp", "set_id"), "grp").select("shingle", "set_id", "size", "left")
    together = sets.join(sets.groupBy("grp").count().where("count > 1"), "grp")
    members = materialize(matches.union(together.select("grp", "set_id", "size", F.col("size").alias("left"))))

    central = members.groupBy("set_id").agg((F.count("*") / F.first("size")).alias("shared"))
    one = members.join(central, "set_id")
    middle = one.groupBy("shingle").agg(F.max(F.struct("shared", -F.col("set_id"), "set_id", "size", "left")).alias("m"))
    middle = materialize(middle.select("shingle", F.col("m.set_id").alias("id2"), F.col("m.size").alias("size2"), F.col("m.left").alias("left2")))

    def pairs(joined: DataFrame, test: Column) -> DataFrame:
        fits = can_link(F.col("size"), F.col("left"), F.col("size2"), F.col("left2"))
        return joined.where(test & fits).select(F.least("set_id", "id2").alias("a"), F.greatest("set_id", "id2").alias("b")).distinct()

    first = materialize(pairs(members.join(middle, "shingle"), F.col("set_id") != F.col("id2")))
    links = materialize(similar_pairs(documents, first))

    # What is left: pairs of different components that still share a prefix shingle.
    joined = components(links)
    placed = materialize(members.join(joined.withColumnRenamed("id", "set_id"), "set_id", "left").withColumn("component", F.coalesce("component", "set_id")))
    sizes = placed.groupBy("shingle", "component").count()
    largest = sizes.groupBy("shingle").agg(F.max(F.struct("count", "component")).alias("m"), F.count("*").alias("n")).where("n > 1")
    mixed = materialize(placed.join(largest.select("shingle", F.col("m.component").alias("largest")), "shingle"))
    others = mixed.where("component <> largest").select("shingle", F.col("set_id").alias("id2"), F.col("size").alias("size2"), F.col("left").alias("left2"), F.col("component").alias("component2"))
    apart = (F.col("component") != F.col("component2")) & ((F.col("component") == F.col("largest")) | (F.col("set_id") < F.col("id2")))
    rest = materialize(pairs(mixed.join(others, "shingle"), apart).join(first, ["a", "b"], "left_anti"))
    more = materialize(similar_pairs(documents, rest))
    if not more.isEmpty():
        joined = components(links.union(more))

    classes = materialize(
        sets.join(joined.withColumnRenamed("id", "set_id"), "set_id", "left")
        .select("set1", "set2", "size", "set_id", F.coalesce("component", "set_id").alias("component_id"))
    )
    return described.join(classes, ["set1", "set2", "size"], "left").select(
        F.col("id").alias(id_column),
        F.col("size").alias("n_shingles"),
        F.coalesce("set_id", "id").alias("set_id"),
        F.coalesce("component_id", "id").alias("component_id"),
    )


def document_components(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate components of all documents."""
    return near_duplicates(read_table(spark, folder, "documents"))
