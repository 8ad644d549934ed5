"""Blocked Bloom filters as tables.

A filter is a row for each block, of four 64-bit words; a key sets one bit in
each word of its block. The number of blocks is bounded by the caller, so the
filter can be broadcast whatever the number of keys: more keys than it is made
for only let more rows pass, which an exact join then has to remove.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BLOCKS = 1 << 18
KEYS_PER_BLOCK = 20
WORDS = 4


def block_count(keys: int) -> int:
    return min(MAX_BLOCKS, max(1, keys // KEYS_PER_BLOCK))


def _masks(key: Column) -> list[Column]:
    h = F.xxhash64(key, F.lit(1))
    one = F.lit(1).cast("long")
    return [F.call_function("shiftleft", one, (F.shiftrightunsigned(h, 6 * i) % 64).cast("int")) for i in range(WORDS)]


def _block(key: Column, blocks: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(blocks))


def bloom_filter(keys: DataFrame, column: str, blocks: int) -> DataFrame:
    """(block, w0..w3) for every block that holds a key."""
    masks = _masks(F.col(column))
    return (
        keys.select(_block(F.col(column), blocks).alias("block"), *(m.alias(f"m{i}") for i, m in enumerate(masks)))
        .groupBy("block")
        .agg(*(F.bit_or(f"m{i}").alias(f"w{i}") for i in range(WORDS)))
    )


def possible_hits(rows: DataFrame, column: str, bloom: DataFrame, blocks: int) -> DataFrame:
    """The rows whose key the filter may hold: all that it was given, and few others."""
    test = F.lit(True)
    for i, mask in enumerate(_masks(F.col(column))):
        test = test & (F.col(f"w{i}").bitwiseAND(mask) != 0)
    probed = rows.withColumn("block", _block(F.col(column), blocks)).join(F.broadcast(bloom), "block")
    return probed.where(test).drop("block", *(f"w{i}" for i in range(WORDS)))
