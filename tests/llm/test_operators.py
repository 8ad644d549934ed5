"""Operators on small rows, odd ones included, against brute force, round trips and held-out labels."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest

from goldleaf.llm import components, encoding, exact_search, language, lattice, licences, mixing, near_duplicates, nearest, packing, quality, token_counts, urls
from tests.conftest import data_dir
from tests.llm.test_texts import plain_words

DOCUMENTS = "doc_id long, text string, lang string, source string, n_chars long"


def documents(spark, texts, source="s", start=0):
    return spark.createDataFrame([(start + i, t, "en", source, len(t or "")) for i, t in enumerate(texts)], DOCUMENTS)


def made_up_texts(n: int, words: int = 40) -> list[str]:
    """Texts of random words, copies with a few words changed, and odd ones."""
    pick = random.Random(3)
    texts = [" ".join(pick.choices([f"w{i}" for i in range(3000)], k=words)) for _ in range(n)]
    for i in range(n // 2):
        own = texts[pick.randrange(n)].split()
        for _ in range(pick.randrange(4)):
            own[pick.randrange(len(own))] = "changed"
        texts.append(" ".join(own))
    return texts + [None, "", " \n", "a b", "A  b", "a b c", texts[0], texts[0]]


def test_near_duplicates_match_brute_force(spark):
    texts = made_up_texts(120)
    sets = []
    for text in texts:
        w = plain_words(text)
        sets.append({tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(texts)))
    for i, one in enumerate(sets):
        for j, two in enumerate(sets[:i]):
            if one and 100 * len(one & two) >= 80 * len(one | two):
                old, new = max(label[i], label[j]), min(label[i], label[j])
                label = [new if x == old else x for x in label]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates.near_duplicates(documents(spark, texts)).collect()}
    assert found == {i: (len(s), label[i]) for i, s in enumerate(sets)}
    assert len(set(label)) < len(texts) - 10  # there is something to find


def test_near_duplicates_of_nothing(spark):
    assert near_duplicates.near_duplicates(documents(spark, [])).count() == 0


def test_components_of_chains_and_trees(spark):
    pick = random.Random(5)
    links, smallest = [(5, 10), (5, 11), (10, 12), (3, 12), (11, 13), (2, 13)], dict.fromkeys([2, 3, 5, 10, 11, 12, 13], 2)
    for n, size in enumerate([7] * 20 + [50, 400] + [200] * 5, 1):
        ids = pick.sample(range(1000 * n, 1000 * n + 1000), size)
        smallest |= dict.fromkeys(ids, min(ids))
        chain = size != 200
        links += [(ids[i], ids[i - 1 if chain else pick.randrange(i)]) for i in range(1, size)]
    found = components.components(spark.createDataFrame(links, "a long, b long")).collect()
    assert len(found) == len(smallest) and {r.id: r.component for r in found} == smallest


def test_mix_meets_targets_and_caps(spark):
    rows = []
    pick = random.Random(1)
    for source, n in (("a", 400), ("b", 300), ("c", 100), ("d", 5), (None, 50)):
        for _ in range(n):
            rows.append((len(rows), "x " * pick.choice([0, 1, 5, 20, 100]), None, source, 0))
    table = spark.createDataFrame(rows, DOCUMENTS)
    found = mixing.mix_sources(table).collect()
    sums = defaultdict(lambda: [0, 0, 0.0, 0])
    for r in found:
        s = sums[r.source]
        s[0] += r["size"]
        s[1], s[2] = r.source_size, r.target
        s[3] += r.taken
        assert 0 <= r.taken <= 3 * r["size"]
    total = sum(s[0] for s in sums.values())
    assert sum(s[2] for s in sums.values()) == pytest.approx(total)
    weights = dict(zip(["a", "b", "c", "d", None], [5, 2, 1, 5, 2]))
    open_level = {round(s[2] / weights[k], 6) for k, s in sums.items() if s[2] < 3 * s[1] * (1 - 1e-9)}
    assert len(open_level) == 1
    for size, known, target, taken in sums.values():
        assert size == known and target <= 3 * size + 1e-6 and abs(taken - target) <= max(3, 0.01 * target)
    again = mixing.mix_sources(table.repartition(7)).collect()
    assert {(r.doc_id, r.taken) for r in again} == {(r.doc_id, r.taken) for r in found}
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_url_rules(spark):
    addresses = [
        "https://Shop.COM/a", "http://www.example.com/en/1?x#y", "http://m.example.com/en/", "http://example.com/de", "http://a.net/es/1",
        "http://a.net/de/1", "http://a.net?/es/", "nothing", None, "", "x://", "http://notexample.com/en/", "http://a.net/es/1",
    ]
    pages = spark.createDataFrame([(i, u, "html", "old") for i, u in enumerate(addresses)], "page_id int, url string, html string, rule string")
    rules = spark.createDataFrame(urls.HOST_RULES, "host string, path string, verdict string")
    found = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in urls.judge_urls(pages, rules).collect()}
    assert found == {
        0: ("shop.com", "/a", "com/", "allow"),
        1: ("www.example.com", "/en/1", "www.example.com/en/", "allow"),
        2: ("m.example.com", "/en/", "example.com/en/", "block"),
        3: ("example.com", "/de", "com/", "allow"),
        4: ("a.net", "/es/1", "net/es/", "block"),
        5: ("a.net", "/de/1", None, "allow"),
        6: ("a.net", "", None, "allow"),
        7: ("", "", None, "allow"),
        8: ("", "", None, "allow"),
        9: ("", "", None, "allow"),
        10: ("", "", None, "allow"),
        11: ("notexample.com", "/en/", "com/", "allow"),
        12: ("a.net", "/es/1", "net/es/", "block"),
    }
    assert {r.verdict for r in urls.judge_urls(pages, rules.limit(0)).collect()} == {"allow"}


def test_packed_pieces_give_the_documents_back(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    texts = ["short", None, "", "word " * 3000, "  odd \t\n spaces ", "日本語 " * 500, "short", "a" + " " * 1_000_000 + "b"]
    pieces = packing.token_pieces(documents(spark, texts), ranks, keep_ids=True)
    packed = packing.pack(pieces)
    encode = encoding.encoder(ranks)
    parts = defaultdict(dict)
    for r in packed.collect():
        assert r.length == len(r.ids) and r.ids_crc32 == zlib.crc32(np.array(r.ids, "<u4"))
        parts[r.doc_id][r.start] = r.ids
    for i, text in enumerate(texts):
        assert [t for _, ids in sorted(parts[i].items()) for t in ids] == [*encode(text or ""), 2]
    for r in packing.sequences(packed).collect():
        assert len(r.ids) <= 1024 and r.offsets[0] == 0
        for doc, at, end in zip(r.doc_ids, r.offsets, [*r.offsets[1:], len(r.ids)]):
            assert r.ids[at:end] in parts[doc].values()


def test_ids_are_those_of_the_tokenizer():
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    tokenizer = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    encode = encoding.encoder(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    for text in ["it's 'tis", "a  b\u3000 c", "日本語 テスト", "x\x1c y", "\n\n a", "é à ç " * 20, "<|endoftext|>", "a <|endoftext|>  b<|endoftext|><|endoftext|>\n", "<|endoftext |>", "\n" * 1_000_000 + "<|endoftext|>"]:
        assert encode(text) == tokenizer.encode(text, add_special_tokens=False).ids


def test_languages_of_held_out_documents(spark):
    table = spark.read.parquet(os.path.join(data_dir("sf0.01"), "documents.parquet"))
    found = language.document_languages(spark, data_dir("sf0.01")).join(table, "doc_id").where("held_out and lang is not null")
    right = [r.lang == r.lang_pred for r in found.collect()]
    assert len(right) > 200 and np.mean(right) > 0.98


def test_languages_of_odd_texts(spark):
    model = language.fit_languages(documents(spark, ["the cat and the dog"] * 3), language.default_pieces())
    table = documents(spark, [None, "", "123 ¿?", "the", "x" * 5000, "語"])
    found = {r.doc_id: (r.lang_pred, r.score) for r in language.identify_languages(table, model).collect()}
    assert found == {0: ("und", 0), 1: ("und", 0), 2: ("und", 0), 3: ("en", 1), 4: ("en", 1), 5: ("en", 1)}
    nothing = language.fit_languages(table.limit(0), language.default_pieces())
    assert {r.lang_pred for r in language.identify_languages(table, nothing).collect()} == {"und"}


def test_every_labelled_language_is_learned(spark):
    pick = random.Random(2)
    rows = []
    for i in range(130):  # made-up languages, each with words of its own
        text = " ".join("".join(pick.choices("abcdefghijklmnopqrstuvwxyz", k=6)) for _ in range(30))
        rows.append((i, text, f"l{i}", "s", len(text)))
    table = spark.createDataFrame(rows, DOCUMENTS)
    found = language.identify_languages(table, language.fit_languages(table, language.default_pieces())).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {i: f"l{i}" for i in range(130)}


def test_quality_of_held_out_documents(spark):
    labels = spark.read.parquet(os.path.join(data_dir("sf0.1"), "labels.parquet"))
    found = quality.document_quality(spark, data_dir("sf0.1")).join(labels, "doc_id").where("held_out").collect()
    for label in (0, 1):
        assert np.mean([r.predicted == label for r in found if r.quality == label]) > 0.95
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in found)


def test_quality_of_odd_texts(spark):
    labels = spark.createDataFrame([(i, i % 2) for i in range(20)] + [(3, None), (4, 7)], "doc_id long, quality int")
    table = documents(spark, ["a b c !!! $$$", "plain words here"] * 10 + [None, "", "x" * 5000])
    found = quality.score_quality(table, quality.fit_quality(table, labels), keep=["doc_id", "source"]).collect()
    assert len(found) == 23 and all(0 <= r.score <= 1 for r in found)


def test_token_counts_of_odd_texts(spark):
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents(spark, [None, "", " ", "the", "the the"]), language.default_pieces()).collect()}
    assert found == {0: (0, 0), 1: (0, 0), 2: (0, 0), 3: (1, 1), 4: (2, 2)}


def test_long_words_are_counted_whole(spark):
    vocabulary, rank = lattice.sentencepiece_vocabulary(language.default_pieces())
    price = dict(zip(vocabulary.pieces, token_counts.piece_costs(rank)))

    def plain(word: str) -> int:
        text = b" " + word.encode()
        best = [(0.0, 0)]
        for end in range(1, len(text) + 1):
            best.append(min((round(best[i][0] + price[text[i:end]], 9), best[i][1] + 1) for i in range(end) if text[i:end] in price))
        return best[-1][1]

    texts = ["https://www.example.com/some/long/path/to/an/interesting/page", "日本語の文には空白がないので、一つの文が一つの語になります。" * 3, "x" * 31, "y" * 32, "internationalization" * 9]
    texts.append(" the ".join([*texts, texts[0]]))
    found = {r.doc_id: (r.n_words, r.n_tokens) for r in token_counts.count_tokens(documents(spark, texts), language.default_pieces()).collect()}
    assert found == {i: (len(t.split()), sum(map(plain, t.split()))) for i, t in enumerate(texts)}


def test_licence_notices(spark):
    plain = [" ".join(t.split()[:30]) for t in made_up_texts(60)[:60]]
    texts = plain + [
        "first line\nReleased under the MIT License.", "Licensed under CC BY-NC 4.0.\nLicensed under the Apache License, Version 2.0.",
        "The driver was licensed and the general was released.", None, "", "license mit the under released",
    ]
    table = documents(spark, texts)
    found = {r.doc_id: r for r in licences.find_licences(table, *licences.fit_licences(table)).collect()}
    assert len(found) == len(texts)
    assert (found[60].licence, found[60].paragraph) == ("MIT", 1)
    assert found[61].licences == ["Apache", "CC BY-NC"]
    assert [i for i, r in found.items() if r.licence is not None] == [60, 61] or {i for i, r in found.items() if r.licence} == {60, 61}


def test_licences_are_learned_from_all_paragraphs(spark):
    texts = [f"the work is here\nand in the {'work' if i % 2 else 'source'} {i}\nReleased under the MIT License." for i in range(1500)]
    plain = licences.plain_paragraphs(documents(spark, texts), "doc_id").collect()
    assert sum(r.learned + r.held for r in plain) == 3000
    assert sorted(r.learned + r.held for r in plain) == [750, 750, 1500]


def odd_vectors(spark, n: int = 700):
    x = np.random.default_rng(0).normal(size=(n, 12)).astype(np.float32)
    x[200:260] = x[200]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(1000, None), (1020, [0.0] * 12), (1040, [float("nan")] * 12), (1060, [None] * 12), (1080, [float("inf")] * 12)]
    return x, spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>")


def test_nearest_vectors(spark):
    x, table = odd_vectors(spark)
    found = defaultdict(list)
    for r in nearest.nearest(table, nearest.F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert set(found) == set(range(0, 700, 20))
    shared = []
    for query, got in found.items():
        scores = (x.astype(float) * x[query]).sum(axis=1)
        scores[query] = -np.inf
        best = np.lexsort((np.arange(700), -scores))[:20]
        assert len(got) == 20 and all(score == pytest.approx(scores[i], abs=1e-12) for i, score in got)
        shared.append(len(set(best) & {i for i, _ in got}) / 20)
    assert np.mean(shared) > 0.95


def test_exact_matches(spark):
    x, table = odd_vectors(spark)
    whole = np.floor(64 * np.vstack([x, np.zeros((1, 12))]).astype(float))
    ids = np.append(np.arange(700), 1020)
    found = defaultdict(list)
    for r in exact_search.exact_nearest(table, exact_search.F.col("id") % 20 == 0).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    for query, own in zip(ids, whole):
        if query % 20 == 0:
            scores = whole @ own
            scores[ids == query] = -np.inf
            best = np.lexsort((ids, -scores))[:20]
            assert found[query] == [(ids[i], scores[i]) for i in best]


def test_searches_of_few_vectors(spark):
    few = spark.createDataFrame([(0, [1.0, 2.0]), (1, [0.5, 0.0]), (2, None)], "vec_id long, embedding array<float>")
    for search in (nearest.nearest, exact_search.exact_nearest):
        assert [(r.query_id, r.rank, r.vec_id) for r in search(few, nearest.F.col("id") % 20 == 0).collect()] == [(0, 1, 1)]
        assert search(few.limit(0), nearest.F.col("id") % 20 == 0).count() == 0
