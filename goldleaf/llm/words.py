"""Words of many texts at once, as byte ranges and 64-bit hashes.

Operators that look at every word of a corpus read texts as Arrow batches and
work on the UTF-8 bytes with numpy: a word is a run of bytes other than those that
separate words. Nothing is copied per word.
A batch is handed out in slices of a few MB of text, so memory does not grow
with the size of the batches that Spark sends; a longer text is a slice of
its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4_000_000

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A") : ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range (the finalizer of splitmix64)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_VALUE = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


class Alphabet(NamedTuple):
    """between: bytes that separate words; value: what each byte adds to a word's hash, 0 for those."""

    between: np.ndarray
    value: np.ndarray


def alphabet(between: np.ndarray, lower: bool = True) -> Alphabet:
    return Alphabet(between, np.where(between, np.uint64(0), _BYTE_VALUE[LOWER] if lower else _BYTE_VALUE))


FOLDED = alphabet(SPACE)  # A-Z count as a-z
EXACT = alphabet(SPACE, lower=False)
# Words of letters: every other ASCII character separates them as well.
LETTERS = alphabet(np.array([b < 128 and not chr(b).isalpha() for b in range(256)]))

_POWERS: dict[int, np.ndarray] = {}


def powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64; the longest table so far is kept."""
    table = _POWERS.get(base)
    if table is None or len(table) < n:
        size = max(n, SLICE_BYTES + 1)
        table = np.full(size, base, dtype=np.uint64)
        table[0] = 1
        table = np.cumprod(table, dtype=np.uint64)
        if size <= 4 * SLICE_BYTES:
            _POWERS[base] = table
    return table[:n]


class Words(NamedTuple):
    """data: bytes of all texts; row, start, end and hash: one entry per word, in text order."""

    data: np.ndarray
    offsets: np.ndarray
    row: np.ndarray
    start: np.ndarray
    end: np.ndarray
    hash: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """Words of each text."""
        return np.bincount(self.row, minlength=len(self.offsets) - 1)


def slices(batch: pa.RecordBatch, column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in row order, cut so that each slice holds about ``most`` bytes of text."""
    sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    first = 0
    while first < len(sizes):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + most, side="right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All texts' UTF-8 bytes in one array and where each text begins; a null is an empty text."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if data is None:
        return np.zeros(0, np.uint8), offsets - offsets[0]
    return np.frombuffer(data, dtype=np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def cut_long(data: np.ndarray, start: np.ndarray, end: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The words, with longer ones cut into parts of at most ``longest`` bytes, between characters."""
    parts = -(-(end - start) // (longest - 3))
    if len(parts) == 0 or parts.max() == 1:
        return start, end
    step = np.arange(int(parts.sum())) - np.repeat(np.cumsum(parts) - parts, parts)
    cut = np.repeat(start, parts) + step * (longest - 3)
    for _ in range(3):
        cut -= (step > 0) & (data[cut] & 0xC0 == 0x80)  # a character's second to fourth byte
    last = step == np.repeat(parts, parts) - 1
    return cut, np.where(last, np.repeat(end, parts), np.append(cut[1:], 0))


def words_of(texts: pa.Array, kind: Alphabet = FOLDED, longest: int | None = None) -> Words:
    """Every word of the texts; those of more than ``longest`` bytes count as several."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        none = np.zeros(0, np.int64)
        return Words(data, offsets, none, none, none, np.zeros(0, np.uint64))
    space = kind.between[data]
    edge = np.zeros(n + 1, dtype=bool)  # a text begins here
    edge[offsets] = True
    begins = ~space
    begins[1:] &= space[:-1] | edge[1:n]
    ends = ~space
    ends[:-1] &= space[1:] | edge[1:n]
    start, end = np.flatnonzero(begins), np.flatnonzero(ends) + 1
    if len(start) == 0:
        return Words(data, offsets, start, start, end, np.zeros(0, np.uint64))
    if longest:
        start, end = cut_long(data, start, end, longest)
    summed = np.add.reduceat(kind.value[data] * powers(_BASE, n), start)
    hashed = mix(summed * powers(pow(_BASE, -1, 1 << 64), n)[start])
    row = np.searchsorted(offsets, start, side="right") - 1
    return Words(data, offsets, row, start, end, hashed)

