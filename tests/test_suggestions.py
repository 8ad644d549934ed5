"""Near spellings, weighted synonyms and suggestions against plain versions."""

from __future__ import annotations

import random
import re

import pytest

from goldleaf.operators.spelling import near_spellings
from goldleaf.plans import suggestions


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        before, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            before, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, before + (x != y))
    return row[-1]


@pytest.mark.parametrize("most", [1, 2, 3])
def test_near_spellings_match_brute_force(spark, most):
    pick = random.Random(most)

    def word() -> str:
        return "".join(pick.choices("abé語", k=pick.choice([0, 1, 2, 3, 5, 8, 12])))

    names = {i: word() for i in range(150)}
    labels = {word() for _ in range(150)}
    for name in list(names.values())[:60]:
        text = list(name)
        for _ in range(pick.randrange(5)):
            at = pick.randrange(len(text) + 1)
            text[at : at + pick.randrange(2)] = pick.choice(["", "x", "a"])
        labels.add("".join(text))
    found = near_spellings(spark.createDataFrame([(x,) for x in labels], "label string"), spark.createDataFrame(list(names.items()), "id long, name string"), most)
    want = {(x, i): edits(x, name) for x in labels for i, name in names.items() if edits(x, name) <= most}
    assert {(r.label, r.id): r.distance for r in found.collect()} == want
