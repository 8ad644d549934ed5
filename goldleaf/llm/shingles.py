"""Sets of distinct word shingles of many texts, as sorted 64-bit hashes."""

from __future__ import annotations

import numpy as np

from goldleaf.llm.words import Words, mix

SHINGLE_WORDS = 5


def shingle_sets(words: Words, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """(hashes, offsets): text i has the set hashes[offsets[i]:offsets[i + 1]], in rising order.

    A text with fewer words than ``size`` has its whole word sequence as one
    shingle; a text without words has an empty set.
    """
    counts = words.counts
    n = len(counts)
    h = words.hash
    salts = mix(np.arange(1, size + 1, dtype=np.uint64)) | np.uint64(1)
    windows = max(0, len(h) - size + 1)
    summed = np.zeros(windows, dtype=np.uint64)
    for j in range(size):
        summed += h[j : j + windows] * salts[j]
    whole = words.row[:windows] == words.row[size - 1 :][:windows]  # the window stays in one text
    values, rows = mix(summed[whole]), words.row[:windows][whole]
    short = np.flatnonzero((counts > 0) & (counts < size))
    if len(short):
        begins = np.cumsum(counts) - counts
        extra = np.zeros(len(short), dtype=np.uint64)
        for j in range(size - 1):
            there = counts[short] > j
            extra[there] += h[begins[short[there]] + j] * salts[j]
        # The word count keeps a short text apart from every full window.
        values = np.concatenate([values, mix(extra + counts[short].astype(np.uint64))])
        rows = np.concatenate([rows, short])
    order = np.lexsort((values, rows))
    values, rows = values[order], rows[order]
    keep = np.ones(len(values), dtype=bool)
    keep[1:] = (values[1:] != values[:-1]) | (rows[1:] != rows[:-1])
    values, rows = values[keep], rows[keep]
    return values, np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=n))]).astype(np.int64)
