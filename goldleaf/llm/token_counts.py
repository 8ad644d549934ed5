"""Token counts of texts under a unigram model, without writing the tokens.

A word has as many tokens as its likeliest segmentation into vocabulary
pieces. The distinct words of each slice of texts are put in a trie, and the
best segmentation of each shared prefix is found once; the count at a word's
end is kept and read by every occurrence of the word. Words too long for the
trie are segmented one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.language import default_pieces
from goldleaf.llm.lattice import BASE, LONGEST, Vocabulary, distinct_words, sentencepiece_vocabulary, tries
from goldleaf.llm.tables import read_table
from goldleaf.llm.words import EXACT, Words, slices, words_of


# Pieces of long words are looked up from so many bytes at a time, to bound memory.
BLOCK_BYTES = 1 << 17


def piece_costs(rank: np.ndarray) -> np.ndarray:
    """Negative log probabilities by Zipf's law: the n-th piece has a share of 1 / n."""
    share = 1 / (rank + 1.0)
    return -np.log(share / share.sum())


def chosen(words: Words, which: np.ndarray) -> Words:
    return Words(words.data, words.offsets, *(x[which] for x in words[2:]))


def word_tokens(rows: np.ndarray, vocabulary: Vocabulary, cost: np.ndarray) -> np.ndarray:
    """Pieces in the likeliest segmentation of each distinct word; of equally likely ones, in the shortest."""
    out = np.zeros(len(rows), dtype=np.int64)
    for numbers, trie in tries(rows):
        least = np.full(trie.shared.shape, np.inf)
        least[:, 0] = 0
        tokens = np.zeros(trie.shared.shape, dtype=np.int64)
        for depth, nodes, found in trie.spans(vocabulary):
            for begin, at, piece in found:
                row, before = nodes[at], trie.shared[nodes[at], begin]
                total, count = least[before, begin] + cost[piece], tokens[before, begin] + 1
                close = np.abs(total - least[row, depth]) < 1e-9
                better = (total < least[row, depth]) & ~close | close & (count < tokens[row, depth])
                least[row[better], depth], tokens[row[better], depth] = total[better], count[better]
        words = np.arange(len(numbers))
        out[numbers] = tokens[trie.shared[words, trie.length], trie.length]
    return out


def long_word_tokens(words: Words, vocabulary: Vocabulary, cost: np.ndarray) -> np.ndarray:
    """The same for each of the given words, of any length."""
    number = np.arange(len(words.start))
    size = words.end - words.start + 1  # with the space before it
    first = np.cumsum(size) - size
    word, stop = np.repeat(number, size), np.repeat(first + size, size)
    text = words.data[np.maximum(np.arange(len(word)) - first[word] + words.start[word] - 1, 0)].astype(np.uint64)
    text[first] = 0x20
    # A word has a place before each of its bytes and one at its end.
    least, tokens = [np.inf] * (len(word) + len(size)), [0] * (len(word) + len(size))
    for place in (first + number).tolist():
        least[place] = 0.0
    for low in range(0, len(word), BLOCK_BYTES):
        begin = np.arange(low, min(len(word), low + BLOCK_BYTES))
        value, found = np.zeros(len(begin), np.uint64), []
        for length in range(1, vocabulary.longest + 1):
            inside = begin + length <= stop[begin]
            begin, value = begin[inside], value[inside]
            value = value * BASE + text[begin + length - 1] + np.uint64(1)
            at, piece = vocabulary.find(value)
            found.append((begin[at] + word[begin[at]], np.full(len(at), length), cost[piece]))
        place, length, price = map(np.concatenate, zip(*found))
        order = np.argsort(place, kind="stable")
        for i, j, p in zip(place[order].tolist(), (place + length)[order].tolist(), price[order].tolist()):
            total, count = least[i] + p, tokens[i] + 1
            if total <= least[j] - 1e-9 or total < least[j] + 1e-9 and count < tokens[j]:
                least[j], tokens[j] = total, count
    return np.array(tokens, dtype=np.int64)[first + size + number]


def count_tokens(documents: DataFrame, pieces: str, id_column: str = "doc_id") -> DataFrame:
    """(id, n_words, n_tokens) of every document.

    Words are separated by ASCII white space and can have any length. Null and empty texts have no tokens. Repeated rows stay
    repeated; other columns are left out. ``pieces`` is the path of a
    sentencepiece model that gives the vocabulary.
    """
    vocabulary, rank = sentencepiece_vocabulary(pieces)
    shared = documents.sparkSession.sparkContext.broadcast((vocabulary, piece_costs(rank)))
    kind = dict(documents.dtypes)[id_column]

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                words = words_of(part.column("text"), EXACT)
                long = words.end - words.start >= LONGEST
                rows, which = distinct_words(chosen(words, ~long))
                each = np.zeros(len(long), dtype=np.int64)
                each[~long] = word_tokens(rows, *shared.value)[which]
                if long.any():
                    _, first, which = np.unique(words.hash[long], return_index=True, return_inverse=True)
                    each[long] = long_word_tokens(chosen(words, np.flatnonzero(long)[first]), *shared.value)[which]
                tokens = np.bincount(words.row, weights=each, minlength=part.num_rows)
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), pa.array(words.counts.astype(np.int64)), pa.array(tokens.astype(np.int64))], names=[id_column, "n_words", "n_tokens"]
                )

    return documents.select(F.col(id_column).alias("id"), "text").mapInArrow(counted, f"`{id_column}` {kind}, n_words long, n_tokens long")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(read_table(spark, folder, "documents"), default_pieces())
