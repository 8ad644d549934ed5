"""Packing tokenized documents into sequences of a fixed number of tokens.

Each document is tokenized once and cut only if it is longer than a sequence.
The pieces are then packed by the sum-of-squares rule: a piece goes where the
squared numbers of open sequences per remaining gap sum to the least, which
keeps gaps of all sizes open and so lets later pieces close them exactly.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from goldleaf.llm.encoding import encoder
from goldleaf.llm.tables import read_table
from goldleaf.llm.words import slices
from goldleaf.session import materialize

CAPACITY = 1024
END_ID = 2

# Pieces packed together. Each such block leaves a few sequences that are not full.
BLOCK_PIECES = 200_000

PIECES = "piece int, start long, length long, ids_crc32 long"


def cut(length: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of a document's pieces: all full but the first."""
    first = (length - 1) % capacity + 1 if length > capacity else length
    return [(0, first), *((at, capacity) for at in range(first, length, capacity))]


def token_pieces(
    documents: DataFrame, tokenizer: str, capacity: int = CAPACITY, end_id: int = END_ID, id_column: str = "doc_id", keep_ids: bool = False
) -> DataFrame:
    """(id, piece, start, length, ids_crc32) of every document, with the token ids if ``keep_ids``.

    A null text counts as empty: its only token is the end token. Repeated rows
    give repeated pieces. Other columns are left out. ``tokenizer`` is the path
    of a file of BPE ranks, readable on every executor.
    """
    kind = dict(documents.dtypes)[id_column]
    schema = f"`{id_column}` {kind}, {PIECES}" + ", ids array<int>" * keep_ids

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(tokenizer)
        for batch in batches:
            for part in slices(batch):
                rows, out, kept = [], [], []
                for row, text in enumerate(part.column("text").to_pylist()):
                    ids = np.array([*encode(text or ""), end_id], dtype=np.uint32)
                    for n, (start, length) in enumerate(cut(len(ids), capacity)):
                        own = ids[start : start + length]
                        rows.append(row)
                        out.append((n, start, length, zlib.crc32(own.astype("<u4"))))
                        if keep_ids:
                            kept.append(own.astype(np.int32))
                piece, start, length, crc = (np.array(x, dtype=np.int64) for x in zip(*out))
                arrays = [part.column("_id").take(pa.array(rows)), pa.array(piece, pa.int32()), pa.array(start), pa.array(length), pa.array(crc)]
                if keep_ids:
                    arrays.append(pa.array(kept, pa.list_(pa.int32())))
                yield pa.RecordBatch.from_arrays(arrays, names=[id_column, "piece", "start", "length", "ids_crc32", *["ids"] * keep_ids])

    return documents.select(F.col(id_column).alias("_id"), F.col("text").alias("text")).mapInArrow(pieces, schema)


def least_squares_bins(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """(bin, offset) of each piece, placed in the given order by the sum-of-squares rule."""
    open_at = np.zeros(capacity + 1, dtype=np.int64)  # open bins by tokens they hold
    bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    chosen, offsets, made = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64), 0
    never = np.iinfo(np.int64).max
    for i, length in enumerate(lengths.tolist()):
        # By how much the sum of squares grows if the piece goes to a bin that holds so many tokens.
        held_now = open_at[: capacity - length + 1]
        change = np.where(held_now > 0, 2 * (open_at[length:] - held_now) + 2, never)
        if held_now[-1]:
            change[-1] = 1 - 2 * held_now[-1]  # a full bin has no gap to count
        change[0] = never - 1  # a new bin, only if no open one has room
        held = len(change) - 1 - int(np.argmin(change[::-1]))  # of equals, the fullest
        if held:
            bin_ = bins[held].pop()
            open_at[held] -= 1
        else:
            bin_ = made
            made += 1
        chosen[i], offsets[i] = bin_, held
        if held + length < capacity:
            bins[held + length].append(bin_)
            open_at[held + length] += 1
    return chosen, offsets


def pack(pieces: DataFrame, capacity: int = CAPACITY, id_column: str = "doc_id", block_pieces: int = BLOCK_PIECES) -> DataFrame:
    """The pieces with sequence_id and offset: where each lies, without gaps from 0.

    ``pieces`` is read twice and should be a stored table. Blocks of pieces are
    chosen by hash, packed apart from one another and ordered inside, so a
    repeated task places every piece where it was before.
    """
    blocks = max(1, -(-pieces.count() // block_pieces))
    schema = StructType([*pieces.schema, StructField("sequence_id", LongType()), StructField("offset", LongType())])

    def place(key: tuple, block: pa.Table) -> pa.Table:
        block = block.sort_by([("length", "descending"), (id_column, "ascending"), ("piece", "ascending"), ("ids_crc32", "ascending")])
        bins, offsets = least_squares_bins(block["length"].to_numpy(), capacity)
        return block.append_column("sequence_id", pa.array(key[0].as_py() + blocks * bins)).append_column("offset", pa.array(offsets))

    block = F.pmod(F.xxhash64(id_column, "piece"), F.lit(blocks))
    return pieces.groupBy(block.alias("block")).applyInArrow(place, schema)


def sequences(packed: DataFrame, id_column: str = "doc_id") -> DataFrame:
    """(sequence_id, ids, doc_ids, offsets): the token sequences themselves, from packed pieces with their ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", id_column, "ids")))
    return packed.groupBy("sequence_id").agg(parts.alias("parts")).select(
        "sequence_id",
        F.flatten("parts.ids").alias("ids"),
        F.col(f"parts.{id_column}").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
    )


def pack_documents(documents: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Documents tokenized by the public vocabulary in TOKENIZER_DIR, or another, and packed; one row per piece."""
    return pack(materialize(token_pieces(documents, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))))


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
