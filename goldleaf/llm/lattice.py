"""Segmenting distinct words into vocabulary pieces, once for each shared prefix.

Distinct words in byte order form a trie: words that begin alike lie side by
side, and the first of them stands for their common prefix. Whatever is summed
or maximised over a prefix's segmentations is computed for that word only and
read by all others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np

from goldleaf.llm.words import Words, mix

# Words of up to this many bytes, with the space that marks their beginning.
LONGEST = 32
BASE = np.uint64(0x9E3779B97F4A7C15)
_POWERS = np.cumprod(np.append(np.uint64(1), np.full(LONGEST + 1, BASE)), dtype=np.uint64)

# Tries are built of so many words at a time, to bound memory.
TRIE_WORDS = 16_384


class Vocabulary:
    """Pieces as bytes; a piece that begins a word begins with a space. All 256 single bytes are added."""

    def __init__(self, pieces: list[bytes]):
        known = set(pieces)
        self.pieces = pieces + [bytes([b]) for b in range(256) if bytes([b]) not in known]
        self.longest = max(map(len, self.pieces))

    @cached_property
    def table(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes in order, piece of each, whether a hash's upper bits occur at all)."""
        fits = [i for i, p in enumerate(self.pieces) if p]
        hashes = np.zeros(len(fits), dtype=np.uint64)
        for n, i in enumerate(fits):
            value = 0
            for byte in self.pieces[i]:
                value = (value * int(BASE) + byte + 1) % (1 << 64)
            hashes[n] = value
        hashes = mix(hashes)
        order = np.argsort(hashes)
        maybe = np.zeros(1 << 20, dtype=bool)
        maybe[hashes >> np.uint64(44)] = True
        return hashes[order], np.array(fits)[order], maybe

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(which of the hashes are pieces, the piece of each of these)."""
        known, piece, maybe = self.table
        hashes = mix(hashes)
        at = np.flatnonzero(maybe[hashes >> np.uint64(44)])
        near = np.minimum(np.searchsorted(known, hashes[at]), len(known) - 1)
        hit = known[near] == hashes[at]
        return at[hit], piece[near[hit]]


def sentencepiece_vocabulary(path: str) -> tuple[Vocabulary, np.ndarray]:
    """(pieces of a sentencepiece model, rank of each: 0 for the first; added bytes come last)."""
    from sentencepiece import SentencePieceProcessor

    model = SentencePieceProcessor(model_file=path)
    own = [i for i in range(model.vocab_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    vocabulary = Vocabulary([model.id_to_piece(i).replace("▁", " ").encode() for i in own])
    score = np.array([model.get_score(i) for i in own])
    rank = np.empty(len(own), dtype=np.int64)
    rank[np.argsort(-score, kind="stable")] = np.arange(len(own))
    return vocabulary, np.append(rank, np.full(len(vocabulary.pieces) - len(own), len(own)))


def distinct_words(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """(a row of bytes for each distinct word, number of each word's row); rows are padded with zeros."""
    _, first, which = np.unique(words.hash, return_index=True, return_inverse=True)
    start, size = words.start[first], words.end[first] - words.start[first]
    column = np.arange(LONGEST)
    at = np.minimum(start[:, None] + column, max(len(words.data) - 1, 0))
    return np.where(column < size[:, None], words.data[at], 0).astype(np.uint8), which


class Trie:
    """Distinct words, each with a space before it.

    shared[r, d] is the first word with the same d first bytes as word r.
    """

    def __init__(self, rows: np.ndarray):
        rows = np.concatenate([np.full((len(rows), 1), 0x20, np.uint8), rows[:, : LONGEST - 1]], axis=1)
        self.order = np.argsort(np.ascontiguousarray(rows).view(f"S{LONGEST}").ravel(), kind="stable")
        self.rows = rows[self.order]
        self.length = LONGEST - np.argmax(self.rows[:, ::-1] != 0, axis=1)
        differs = np.ones(self.rows.shape, dtype=bool)
        differs[1:] = np.logical_or.accumulate(self.rows[1:] != self.rows[:-1], axis=1)
        first = np.where(differs, np.arange(len(rows))[:, None], 0)
        self.shared = np.concatenate([np.zeros((len(rows), 1), np.int64), np.maximum.accumulate(first, axis=0)], axis=1)
        self.hash = np.zeros((len(rows), LONGEST + 1), dtype=np.uint64)
        for d in range(LONGEST):
            self.hash[:, d + 1] = self.hash[:, d] * BASE + self.rows[:, d] + np.uint64(1)

    def spans(self, vocabulary: Vocabulary) -> Iterator[tuple[int, np.ndarray, list[tuple[int, np.ndarray, np.ndarray]]]]:
        """For each depth: the words that stand for a prefix of that length, and the pieces that end there.

        Each item of the list is (where the pieces begin, which of those words have one, the pieces).
        """
        for depth in range(1, int(self.length.max(initial=0)) + 1):
            nodes = np.flatnonzero((self.shared[:, depth] == np.arange(len(self.rows))) & (self.length >= depth))
            found = []
            for begin in range(max(0, depth - vocabulary.longest), depth):
                at, piece = vocabulary.find(self.hash[nodes, depth] - self.hash[nodes, begin] * _POWERS[depth - begin])
                if len(at):
                    found.append((begin, at, piece))
            yield depth, nodes, found


def tries(rows: np.ndarray) -> Iterator[tuple[np.ndarray, Trie]]:
    """(numbers of the words, their trie) for all distinct words, some thousand at a time."""
    order = np.argsort(np.ascontiguousarray(rows).view(f"S{rows.shape[1]}").ravel(), kind="stable") if len(rows) > TRIE_WORDS else np.arange(len(rows))
    for at in range(0, len(rows), TRIE_WORDS):
        some = order[at : at + TRIE_WORDS]
        trie = Trie(rows[some])
        yield some[trie.order], trie
