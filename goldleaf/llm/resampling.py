"""Drawing the documents that look most like a target collection.

Words are counted in hash buckets, over the corpus and over the target. A
document's weight adds up how much commoner each of its words' buckets is in the
target, and a random draw without replacement takes the documents with the
highest weight plus Gumbel noise. Documents are put in order by a radix sort:
one stable counting pass for each digit of their keys, from the last to the
first, in which the counts of earlier digits and blocks say where each block's
rows go. No task sees more than a block of rows or one number for each block.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.llm.tables import read_table, stored
from goldleaf.llm.words import LOWER, Words, alphabet, slices, words_of

BUCKETS = 10_000
SHARE = 10  # per cent
LEAST_WORDS = 20
SEED = 2024

# Words of letters and digits: every other ASCII character separates them.
WORDS = alphabet(np.array([b < 128 and not chr(b).isalnum() for b in range(256)]))

# A counting pass tells apart at most this many bits.
DIGIT_BITS = 12


def word_buckets(words: Words, buckets: int) -> np.ndarray:
    """Each word's bucket: the CRC-32 of its bytes, A-Z in lower case, modulo ``buckets``."""
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    data = LOWER[words.data].tobytes()
    spans = zip(words.start[first].tolist(), words.end[first].tolist())
    return np.array([zlib.crc32(data[start:end]) % buckets for start, end in spans], dtype=np.int64)[which]


def bucket_counts(texts: DataFrame, buckets: int = BUCKETS) -> np.ndarray:
    """Words of the column ``text`` in each bucket."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, dtype=np.int64)
        for batch in batches:
            for part in slices(batch):
                total += np.bincount(word_buckets(words_of(part.column("text"), WORDS), buckets), minlength=buckets)
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], names=["bucket", "n"])

    counts = np.zeros(buckets, dtype=np.int64)
    for bucket, n in texts.select("text").mapInArrow(partial, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        counts[bucket] = n
    return counts


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """How much commoner each bucket is in the target, as a logarithm in thousandths; both are smoothed by 1."""
    s_all, t_all = float(corpus.sum() + len(corpus)), float(target.sum() + len(target))
    return np.array([math.floor(1000 * math.log((t + 1) * s_all / ((s + 1) * t_all))) for s, t in zip(corpus.tolist(), target.tolist())], dtype=np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, id_column: str = "doc_id") -> DataFrame:
    """(id, n_features, weight) of every document: its words, and the sum of their buckets' gains."""
    shared = documents.sparkSession.sparkContext.broadcast(gains)
    kind = dict(documents.dtypes)[id_column]

    def weighed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), WORDS)
                ends = np.append(0, np.cumsum(words.counts))
                summed = np.append(0, np.cumsum(shared.value[word_buckets(words, len(shared.value))]))
                arrays = [part.column("_id"), pa.array(words.counts.astype(np.int64)), pa.array(np.diff(summed[ends]))]
                yield pa.RecordBatch.from_arrays(arrays, names=[id_column, "n_features", "weight"])

    return documents.select(F.col(id_column).alias("_id"), F.col("text").alias("text")).mapInArrow(weighed, f"`{id_column}` {kind}, n_features long, weight long")


def gumbel_noise(key: Column, seed: int) -> Column:
    """A whole number for each id, in thousandths, always the same for one seed."""
    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))).cast("binary"), 256), 1, 8), 16, 10).cast("double")
    return F.floor(F.lit(-1000.0) * F.log(-F.log((drawn + 0.5) / F.lit(4294967296.0))))


def counting_pass(rows: DataFrame, digit: Column, block_rows: int) -> DataFrame:
    """The rows with a new ``at``: in order of ``digit``, and of their old ``at`` where digits are equal.

    ``at`` are distinct numbers from 0, with or without gaps. Rows are dealt
    out by blocks of them.
    """
    rows = rows.withColumn("block", F.expr(f"at div {block_rows}")).withColumn("digit", digit)
    counts = rows.groupBy("digit", "block").agg(F.count("*").alias("n"))
    before = Window.orderBy("digit").rowsBetween(Window.unboundedPreceding, -1)
    digits = counts.groupBy("digit").agg(F.sum("n").alias("n")).select("digit", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("lower"))
    earlier = Window.partitionBy("digit").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    starts = counts.withColumn("earlier", F.coalesce(F.sum("n").over(earlier), F.lit(0))).drop("n")
    starts = starts.join(F.broadcast(digits), "digit").select("digit", "block", (F.col("lower") + F.col("earlier")).alias("start"))
    own = F.row_number().over(Window.partitionBy("digit", "block").orderBy("at")) - 1
    return rows.withColumn("own", own).join(starts, ["digit", "block"]).withColumn("at", F.col("start") + F.col("own")).drop("block", "digit", "own", "start")


def key_digit(key: Column, low: int, bits: int, shift: int, width: int) -> Column:
    """``width`` bits of key - low, a number of ``bits`` bits, from bit ``shift`` up.

    The difference of two long numbers can need a bit more than a long number
    has. So half its range is taken off, and the highest bit turned back.
    """
    half = 1 << max(0, bits - 1)
    centred = (key - F.lit(low + half)).bitwiseXOR(F.lit(half if bits < 64 else -half))
    return F.shiftrightunsigned(centred, shift).bitwiseAND(F.lit((1 << width) - 1))


def radix_sort(rows: DataFrame, keys: list[str], digit_bits: int = DIGIT_BITS) -> DataFrame:
    """The rows with ``at``: each one's place from 0 in rising order of the given whole numbers.

    The first key decides, then the next. No key may be null. Rows with equal
    keys get places next to each other.
    """
    rows = stored(rows.withColumn("at", F.monotonically_increasing_id()), "sort-0")
    bounds = rows.agg(F.count("*").alias("n"), *(f(k).alias(f"{name}_{i}") for i, k in enumerate(keys) for name, f in (("low", F.min), ("high", F.max)))).first()
    # As many rows in a block as there are blocks.
    block_rows = max(1, math.isqrt(bounds["n"]))
    passes = 0
    for i, key in reversed(list(enumerate(keys))):
        low, bits = bounds[f"low_{i}"] or 0, ((bounds[f"high_{i}"] or 0) - (bounds[f"low_{i}"] or 0)).bit_length()
        width = -(-bits // max(1, -(-bits // digit_bits)))
        for shift in range(0, bits, max(1, width)):
            passes += 1
            rows = stored(counting_pass(rows, key_digit(F.col(key), low, bits, shift, min(width, bits - shift)), block_rows), f"sort-{passes}")
    if not passes:
        rows = stored(counting_pass(rows, F.lit(0), block_rows), "sort-1")
    return rows


def resample(
    documents: DataFrame, target: DataFrame, share: int = SHARE, least_words: int = LEAST_WORDS, seed: int = SEED, buckets: int = BUCKETS, id_column: str = "doc_id"
) -> DataFrame:
    """(id, n_features, weight, score, rank) of every document; ``rank`` counts the drawn ones from 1.

    ``share`` per cent of the documents with at least ``least_words`` words are
    drawn, those with the highest scores; of equal scores the smaller id, which
    is a whole number, comes first, and rows without an id last. ``target`` needs a
    column ``text``. Null and empty texts have no words and weight 0. Repeated
    rows are drawn one by one. Other columns are left out. The same tables give
    the same draw.
    """
    gains = bucket_gains(bucket_counts(documents, buckets), bucket_counts(target, buckets))
    scored = weigh(documents, gains, id_column).withColumn("score", F.col("weight") + gumbel_noise(F.col(id_column), seed))
    scored = stored(scored.withColumn("_row", F.monotonically_increasing_id()), "scored")
    fit = scored.where(F.col("n_features") >= least_words)
    drawn = fit.count() * share // 100
    keys = fit.select("_row", (-F.col("score")).alias("falling"), F.col(id_column).isNull().cast("long").alias("unknown"), F.coalesce(id_column, F.lit(0)).cast("long").alias("id"))
    ranked = radix_sort(keys, ["falling", "unknown", "id"]).where(F.col("at") < drawn)
    return scored.join(ranked.select("_row", (F.col("at") + 1).alias("rank")), "_row", "left").drop("_row")


def document_draw(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn to resemble the benchmark's texts."""
    return resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
