"""Drawing documents by weight, and the radix sort behind it, against plain versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

from goldleaf.llm import resampling
from tests.llm.test_operators import documents

LONGS = (1 << 63) - 1


def words_in(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def drawn_plainly(rows, target) -> dict:
    """{id: (n_features, weight, score, rank)}."""
    bucket = lambda word: zlib.crc32(word.encode()) % 10_000
    corpus, wanted = (Counter(bucket(w) for text in texts for w in words_in(text)) for texts in ([t for _, t in rows], target))
    s_all, t_all = sum(corpus.values()), sum(wanted.values())
    out = {}
    for i, text in rows:
        words = words_in(text)
        weight = sum(math.floor(1000 * math.log((wanted[b] + 1) * (s_all + 10_000) / ((corpus[b] + 1) * (t_all + 10_000)))) for b in map(bucket, words))
        drawn = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        out[i] = [len(words), weight, weight + math.floor(-1000 * math.log(-math.log((drawn + 0.5) / 4294967296))), None]
    fit = sorted((i for i in out if out[i][0] >= 20), key=lambda i: (-out[i][2], i))
    for rank, i in enumerate(fit[: len(fit) * 10 // 100], 1):
        out[i][3] = rank
    return {i: tuple(row) for i, row in out.items()}


def test_draw_matches_the_plain_version(spark):
    pick = random.Random(6)
    known = ["Apple", "pear", "FIG", "w1", "été", "日本", "don't", "x_y", "3.14"] + [f"word{i}" for i in range(300)]
    texts = [" ".join(pick.choices(known, k=pick.choice([5, 25, 60]))) for _ in range(400)] + [None, "", "...", "x" * 5000, "a " * 5000]
    target = [" ".join(pick.choices(known[:40], k=30)) for _ in range(50)] + [None]
    table = documents(spark, texts, start=-7).withColumnRenamed("source", "rank")
    found = resampling.resample(table.repartition(6), documents(spark, target)).collect()
    assert {r.doc_id: tuple(r)[1:] for r in found} == drawn_plainly([(i - 7, t) for i, t in enumerate(texts)], target)


def test_repeated_rows_are_drawn_one_by_one(spark):
    rows = [(5, "a " * 30)] * 60 + [(None, "b " * 30)] * 60
    table = spark.createDataFrame(rows, "doc_id long, text string")
    found = resampling.resample(table, table).collect()
    assert len(found) == 120 and sorted(r["rank"] for r in found if r["rank"]) == list(range(1, 13))
    assert resampling.resample(table.limit(0), table).count() == 0


def test_radix_sort_puts_rows_in_order(spark):
    pick = random.Random(7)
    rows = [(pick.choice([-3, 0, 70_000]), pick.choice([-LONGS - 1, LONGS, 0, pick.randrange(-LONGS, LONGS)])) for _ in range(700)]
    table = spark.createDataFrame(rows, "one long, two long").repartition(5)
    found = resampling.radix_sort(table, ["one", "two"], digit_bits=16).collect()
    assert sorted(r.at for r in found) == list(range(700))
    assert [(r.one, r.two) for r in sorted(found, key=lambda r: r.at)] == sorted(rows)
