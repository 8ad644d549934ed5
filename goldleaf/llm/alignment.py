"""Which tokens of two vocabularies cover the same bytes of a text.

Both tokenizers' ids of many texts are flattened into Arrow arrays, and a
running sum of token sizes gives the byte at which each token ends. Joined on
these ends, the two token sequences fall into groups of equal bytes and into
links between tokens that overlap. How many documents hold a link is counted
for each batch with Arrow and added up by Spark.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.encoding import encoder, token_bytes
from goldleaf.llm.tables import read_table, stored
from goldleaf.llm.words import slices

# Links are numbered: the first vocabulary's id times this, plus the second's.
SECOND_IDS = 1 << 31

# A link with more than this share of all counts is looked up from memory, so at most a million are held there.
COMMON_SHARE = 2.0**-20

# Partial counts are merged in memory up to so many links.
MERGED_LINKS = 1 << 20

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups string, links array<long>, times array<long>"


@cache
def piece_model(path: str):
    """The sentencepiece model and the bytes of each piece; one for each Python worker."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.vocab_size())]
    return model, [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]


def joined(values: pa.Array, offsets: np.ndarray, between: str | bytes) -> pa.Array:
    """values[offsets[i]:offsets[i + 1]] as one string for each i."""
    return pc.binary_join(pa.LargeListArray.from_arrays(pa.array(offsets), values), pa.scalar(between, values.type))


class Tokens:
    """Token ids of many texts, one after another, with the bytes that each id stands for."""

    def __init__(self, ids: pa.Array, offsets: np.ndarray, spelling: pa.Array):
        self.ids, self.offsets, self.spelling = ids, offsets, spelling

    @classmethod
    def of(cls, ids: list, spelling: pa.Array) -> Tokens:
        offsets = np.append(0, np.cumsum(np.fromiter(map(len, ids), np.int64, len(ids))))
        return cls(pa.array(np.fromiter(chain.from_iterable(ids), np.int32, offsets[-1])), offsets, spelling)

    def __getitem__(self, which: np.ndarray) -> Tokens:
        sizes = np.diff(self.offsets)
        return Tokens(self.ids.filter(pa.array(np.repeat(which, sizes))), np.append(0, np.cumsum(sizes[which])), self.spelling)

    def texts(self) -> pa.Array:
        """The joined bytes of each text's tokens."""
        return joined(self.spelling.take(self.ids), self.offsets, b"")

    def ends(self) -> pa.Array:
        """Where each token ends, in bytes from the first text's beginning."""
        return pc.cumulative_sum(pc.binary_length(self.spelling).take(self.ids).cast(pa.int64()))


def align(first: Tokens, second: Tokens) -> dict[str, pa.Array]:
    """Groups and links of each text, whose tokens must join to the same bytes under both vocabularies."""
    n = len(first.offsets) - 1
    one = pa.table({"end": first.ends(), "a": first.ids})
    two = pa.table({"end": second.ends(), "b": second.ids})
    ends = one.join(two, "end", join_type="full outer", use_threads=False).sort_by("end").combine_chunks()
    a, b = ends["a"].combine_chunks(), ends["b"].combine_chunks()
    has_a, has_b = (x.is_valid().to_numpy(zero_copy_only=False) for x in (a, b))
    both = np.flatnonzero(has_a & has_b)
    up_to_a, up_to_b = np.cumsum(has_a)[both], np.cumsum(has_b)[both]
    sides = (joined(x.ids.cast(pa.large_string()), np.append(0, up_to), ",") for x, up_to in ((first, up_to_a), (second, up_to_b)))
    groups = pc.binary_join_element_wise(*sides, pa.scalar("|", pa.large_string()))
    # A text's last tokens end together, so its groups and links are those up to there.
    group_ends = np.append(0, np.searchsorted(up_to_a, first.offsets[1:]) + 1)
    link_ends = np.append(0, both[group_ends[1:] - 1] + 1)

    link = pc.add(pc.multiply(pc.fill_null_backward(a).cast(pa.int64()), SECOND_IDS), pc.fill_null_backward(b).cast(pa.int64()))
    text = np.repeat(np.arange(n), np.diff(link_ends))
    distinct = pa.table({"text": text, "link": link}).group_by(["text", "link"], use_threads=False).aggregate([([], "count_all")]).sort_by("text").combine_chunks()
    offsets = pa.array(np.append(0, np.cumsum(np.bincount(distinct["text"].to_numpy(), minlength=n))).astype(np.int32))
    return {
        "n_a": pa.array(np.diff(first.offsets)),
        "n_b": pa.array(np.diff(second.offsets)),
        "n_groups": pa.array(np.diff(group_ends)),
        "n_links": pa.array(np.diff(link_ends)),
        "groups": joined(groups, group_ends, ";").cast(pa.string()),
        "links": pa.ListArray.from_arrays(offsets, distinct["link"].combine_chunks()),
        "times": pa.ListArray.from_arrays(offsets, distinct["count_all"].combine_chunks()),
    }


def align_texts(texts: pa.Array, ranks: str, pieces: str) -> dict[str, pa.Array]:
    """The same for texts as they are; one that either vocabulary doesn't give back has no tokens."""
    encode, (model, piece_bytes) = encoder(ranks, added_tokens=False), piece_model(pieces)
    rows = np.flatnonzero(pc.fill_null(pc.greater(pc.binary_length(texts), 0), False).to_numpy(zero_copy_only=False))
    some = texts.take(pa.array(rows)).to_pylist()
    spelt = pa.array([b" " + text.encode() for text in some], pa.large_binary())
    a = Tokens.of([encode(" " + text) for text in some], pa.array(token_bytes_of(ranks), pa.large_binary()))
    b = Tokens.of(model.encode(some, num_threads=1), pa.array(piece_bytes, pa.large_binary()))
    same = pc.and_(pc.equal(a.texts(), spelt), pc.equal(b.texts(), spelt)).to_numpy(zero_copy_only=False)
    if not same.all():
        rows, a, b = rows[same], a[same], b[same]
    place = np.full(len(texts), -1)
    place[rows] = np.arange(len(rows))
    place = pa.array(place, mask=place < 0)
    if len(rows) == 0:
        nothing = {name: pa.int64() for name in ("n_a", "n_b", "n_groups", "n_links")} | {"groups": pa.string()}
        found = {name: pa.nulls(len(texts), kind) for name, kind in nothing.items()} | {name: pa.nulls(len(texts), pa.list_(pa.int64())) for name in ("links", "times")}
    else:
        found = {name: column.take(place) for name, column in align(a, b).items()}
    return {name: column if name in ("links", "times") else pc.fill_null(column, "" if name == "groups" else 0) for name, column in found.items()}


token_bytes_of = cache(token_bytes)


def align_tokens(documents: DataFrame, ranks: str, pieces: str, id_column: str = "doc_id") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, groups, links, times) of every document.

    A space and the text are tokenized by the byte-level BPE vocabulary
    ``ranks`` (A) and the sentencepiece model ``pieces`` (B). ``groups`` lists
    the ids between bytes where tokens of both end, as ``a1,a2|b1;a3|b2,b3``.
    ``links`` has each pair of ids that overlap somewhere, as A's id times
    SECOND_IDS plus B's, and ``times`` how often each does; n_links is their sum.

    Null and empty texts have no tokens, nor have texts that a vocabulary does
    not give back byte by byte: their counts are 0, ``groups`` is empty and the
    lists are null. Special tokens in a text are ordinary text. Repeated rows
    stay repeated; other columns are left out. Both paths must be readable on
    every executor.
    """
    kind = dict(documents.dtypes)[id_column]

    def aligned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                found = align_texts(part.column("text"), ranks, pieces)
                yield pa.RecordBatch.from_arrays([part.column("_id"), *found.values()], names=[id_column, *found])

    return documents.select(F.col(id_column).alias("_id"), F.col("text").alias("text")).mapInArrow(aligned, f"`{id_column}` {kind}, {ALIGNED}")


def merged(counts: list[pa.Table]) -> pa.Table:
    return pa.concat_tables(counts).group_by("link").aggregate([("n", "sum")]).rename_columns({"n_sum": "n"}).select(["link", "n"])


def link_counts(aligned: DataFrame) -> DataFrame:
    """(link, n, best): how many rows hold each link, and whether no link of the same first id has more."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.Table] = []
        for batch in batches:
            link = pc.list_flatten(batch.column("links"))
            waiting = [merged([*waiting, pa.table({"link": link, "n": np.ones(len(link), np.int64)})])]
            if waiting[0].num_rows > MERGED_LINKS:
                yield from waiting.pop().to_batches()
        for table in waiting:
            yield from table.to_batches()

    counts = aligned.select("links").where("links is not null").mapInArrow(partial, "link long, n long").groupBy("link").agg(F.sum("n").alias("n"))
    first = F.shiftright("link", 31)
    most = counts.groupBy(first.alias("a")).agg(F.max("n").alias("most"))  # a row for each id of the first vocabulary
    return counts.withColumn("a", first).join(F.broadcast(most), "a").select("link", "n", (F.col("n") == F.col("most")).alias("best"))


def link_scores(aligned: DataFrame, counts: DataFrame, row: str) -> DataFrame:
    """(row, n_best, count_sum): how many of a row's links are the best of their first id, and the sum of all links' counts.

    Both tables are read more than once and should be stored. Links found in
    many rows are counted from memory, all others by a join.
    """
    total = counts.agg(F.sum("n")).first()[0] or 0
    common = F.col("n") > COMMON_SHARE * total
    known = counts.where(common).toArrow().combine_chunks()
    shared = aligned.sparkSession.sparkContext.broadcast([known[name].combine_chunks().to_numpy(zero_copy_only=False) for name in ("link", "n", "best")])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        links_known, n, best = shared.value
        links_known = pa.array(links_known)
        for batch in batches:
            link, times = (pc.list_flatten(batch.column(name)).to_numpy() for name in ("links", "times"))
            which = pc.list_parent_indices(batch.column("links")).to_numpy()
            at = pc.fill_null(pc.index_in(pa.array(link), value_set=links_known), -1).to_numpy()
            hit = at >= 0
            ends = np.searchsorted(which, np.arange(batch.num_rows + 1))
            sums = []
            for value in (best, n):
                each = np.zeros(len(link) + 1, np.int64)
                each[1:][hit] = value[at[hit]] * times[hit]
                sums.append(np.diff(np.cumsum(each)[ends]))
            rows = batch.column("row").to_numpy()
            rest, none = ~hit, np.zeros(int((~hit).sum()), np.int64)
            # A row's own sums, under a number that no link has, and its links that are still to be counted.
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.concatenate(x)) for x in ((rows, rows[which[rest]]), (-1 - rows, link[rest]), (0 * rows, times[rest]), (sums[0], none), (sums[1], none))],
                names=["row", "link", "times", "n_best", "count_sum"],
            )

    asked = aligned.where("links is not null").select(F.col(row).alias("row"), "links", "times")
    found = asked.mapInArrow(summed, "row long, link long, times long, n_best long, count_sum long")
    found = found.join(counts.where(~common), "link", "left")
    return found.groupBy(F.col("row").alias(row)).agg(
        F.sum(F.col("n_best") + F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("count_sum") + F.coalesce(F.col("times") * F.col("n"), F.lit(0))).alias("count_sum"),
    )


def score_alignment(documents: DataFrame, ranks: str, pieces: str, id_column: str = "doc_id") -> DataFrame:
    """(id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256) of every document.

    As align_tokens, with a digest of the groups ('' without tokens). A link's
    count is the number of rows that hold it; count_sum adds it up over the
    document's links, and n_best counts links that no other link of the same A
    id exceeds.
    """
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    aligned = align_tokens(documents, ranks, pieces, id_column).withColumn("groups_sha256", digest).drop("groups")
    aligned = stored(aligned.withColumn("_row", F.monotonically_increasing_id()), "aligned")
    scores = link_scores(aligned, stored(link_counts(aligned), "links"), "_row")
    zero = [F.coalesce(name, F.lit(0).cast("long")).alias(name) for name in ("n_best", "count_sum")]
    return aligned.join(scores, "_row", "left").select(id_column, "n_a", "n_b", "n_groups", "n_links", *zero, "groups_sha256")


def document_alignment(spark: SparkSession, folder: str) -> DataFrame:
    """All documents under the two public vocabularies in TOKENIZER_DIR."""
    files = (os.path.join(os.environ["TOKENIZER_DIR"], name) for name in ("byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return score_alignment(read_table(spark, folder, "documents"), *files)
