"""Word, shingle, piece and packing helpers against plain versions."""

from __future__ import annotations

import math
import os
import re

import numpy as np
import pyarrow as pa
import pytest

from goldleaf.llm.exact_search import search
from goldleaf.llm.lattice import distinct_words, sentencepiece_vocabulary
from goldleaf.llm.language import PER_BYTE, LanguageModel, word_scores
from goldleaf.llm.packing import cut, least_squares_bins
from goldleaf.llm.shingles import shingle_sets
from goldleaf.llm.token_counts import piece_costs, word_tokens
from goldleaf.llm.vectors import best_of
from goldleaf.llm.words import EXACT, FOLDED, slices, words_of

TEXTS = ["One two  THREE\tfour\nfive six", "", None, " lead", "trail ", "a", "a b c d", "żółw 日本語 a\u00a0b", "x" * 100, "one two three four five six", "\n\n"]


def plain_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def test_words_and_hashes_are_those_of_the_pattern():
    words = words_of(pa.array(TEXTS), FOLDED)
    assert words.counts.tolist() == [len(plain_words(t)) for t in TEXTS]
    spelt = [w for t in TEXTS for w in plain_words(t)]
    assert len(set(words.hash.tolist())) == len(set(spelt))
    assert len(set(zip(spelt, words.hash.tolist()))) == len(set(spelt))


def test_words_of_a_slice_are_those_of_the_whole():
    texts = pa.array(["skipped", *TEXTS])[1:]  # an offset into the buffers
    assert (words_of(texts).hash == words_of(pa.array(TEXTS)).hash).all()
    batch = pa.RecordBatch.from_arrays([pa.array(TEXTS)], names=["text"])
    parts = list(slices(batch, most=20))
    assert len(parts) > 2 and sum(p.num_rows for p in parts) == len(TEXTS)


def test_long_words_are_cut_between_characters():
    words = words_of(pa.array(["é" * 50 + " ab"]), EXACT, longest=31)
    parts = [words.data[a:b].tobytes().decode() for a, b in zip(words.start, words.end)]
    assert "".join(parts) == "é" * 50 + "ab" and max(len(p.encode()) for p in parts) <= 31


def test_shingle_sets_have_the_size_of_plain_sets():
    values, offsets = shingle_sets(words_of(pa.array(TEXTS)))
    for text, size in zip(TEXTS, np.diff(offsets)):
        w = plain_words(text)
        assert size == len({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else ())
    own = [set(values[a:b].tolist()) for a, b in zip(offsets, offsets[1:])]
    assert own[0] == own[9]  # the same words in another case and with other white space
    assert not own[5] & own[6]


@pytest.fixture(scope="module")
def pieces():
    return sentencepiece_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))


def test_segmentations_match_a_plain_search(pieces):
    vocabulary, rank = pieces
    cost = piece_costs(rank)
    number = {p: i for i, p in enumerate(vocabulary.pieces)}
    words = words_of(pa.array(["nation national nationality internationalization 日本 a żółw nat"]), EXACT, 31)
    rows, which = distinct_words(words)
    tokens = word_tokens(rows, vocabulary, cost)[which]
    scores = word_scores(rows, LanguageModel(["x"], vocabulary, np.exp(-cost)[:, None]))[which][:, 0]
    for start, end, count, score in zip(words.start, words.end, tokens, scores):
        text = b" " + words.data[start:end].tobytes()
        best, total = [(0.0, 0)], [1.0]
        for j in range(1, len(text) + 1):
            ends = [(i, number[text[i:j]]) for i in range(j) if text[i:j] in number]
            best.append(min((round(best[i][0] + cost[p], 9), best[i][1] + 1) for i, p in ends))
            total.append(sum(total[i] * math.exp(-cost[p]) for i, p in ends))
        assert count == best[-1][1]
        assert score - math.log(PER_BYTE) * len(text) == pytest.approx(math.log(total[-1]))


def test_packing_leaves_no_gaps_and_few_sequences():
    lengths = np.sort(np.random.default_rng(0).integers(1, 1025, 3000))[::-1]
    bins, offsets = least_squares_bins(lengths, 1024)
    for b in range(bins.max() + 1):
        own = np.flatnonzero(bins == b)
        own = own[np.argsort(offsets[own])]
        assert offsets[own].tolist() == [0, *np.cumsum(lengths[own])[:-1].tolist()] and lengths[own].sum() <= 1024
    held: list[int] = []  # best fit, one by one
    for length in lengths.tolist():
        room = [h for h in held if h + length <= 1024]
        if room:
            held.remove(max(room))
        held.append(max(room, default=0) + length)
    assert bins.max() + 1 <= len(held)


@pytest.mark.parametrize(("length", "pieces"), [(1, [(0, 1)]), (1024, [(0, 1024)]), (1025, [(0, 1), (1, 1024)]), (2048, [(0, 1024), (1024, 1024)])])
def test_only_long_documents_are_cut(length, pieces):
    assert cut(length, 1024) == pieces


def test_cover_trees_find_exactly_the_best_scores_with_ties():
    random = np.random.default_rng(0)
    x = random.integers(-3, 4, (900, 6)).astype(float)
    x[100:400] = x[100]
    ids = random.permutation(5000)[:900]
    asked = ids % 4 == 0
    found = best_of(*search(ids, x, ids[asked], x[asked], np.full(asked.sum(), -np.inf), 7), 7)
    for query, scores in zip(ids[asked], x[asked] @ x.T):
        scores[ids == query] = -np.inf
        best = np.lexsort((ids, -scores))[:7]
        own = found.query == query
        assert found.other[own].tolist() == ids[best].tolist() and found.score[own].tolist() == scores[best].tolist()
