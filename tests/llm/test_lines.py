"""Dropping shared lines, against a plain version and on odd rows."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

import pytest

from goldleaf.llm import lines
from tests.llm.test_operators import documents

BLANKS = " \t\n\x0b\f\r"


def key_of(line: str) -> str:
    return "".join(c.lower() if c < "\x80" else c for c in line.strip(BLANKS))


def without_shared_lines(rows, least_documents=2, least_characters=10):
    """(id, kept, lines, dropped) of each row, in a plain way."""
    last = float("inf")
    holders = defaultdict(set)
    for i, text in rows:
        for line in (text or "").split("\n"):
            holders[key_of(line)].add(last if i is None else i)
    out = []
    for i, text in rows:
        all_lines = (text or "").split("\n")
        kept = []
        for line in all_lines:
            key = key_of(line)
            shared = len(key) >= least_characters and len(holders[key]) >= least_documents
            if not shared or min(holders[key]) == (last if i is None else i):
                kept.append(line)
        out.append((i, "\n".join(kept), len(all_lines), len(all_lines) - len(kept)))
    return out


def made_up_rows():
    """Random lines in several spellings, and odd rows."""
    pick = random.Random(2)
    common = ["Home | About | Contact", "ALL RIGHTS RESERVED É", "all rights reserved é", "short", "123456789", "1234567890", "日本語の行はここにあります", ""]
    rows = []
    for i in range(150):
        some = [pick.choice([" ", "\t", "", "\r"]) + pick.choice(common) + pick.choice(["", "  ", "\x0b"]) for _ in range(pick.randrange(6))]
        rows.append((i, "\n".join(some + [f"a line of document {pick.randrange(200)}"])))
    return rows + [(200, None), (201, ""), (202, "\n\n"), (3, rows[3][1]), (3, "another text\nhome | about | contact"), (None, "Home | About | Contact\nonly without id"), (None, "only without id")]


@pytest.mark.parametrize("least_documents", [2, 5])
def test_lines_match_the_plain_version(spark, least_documents):
    rows = made_up_rows()
    table = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id long, text string, lines int")
    found = lines.drop_shared_lines(table.repartition(5), least_documents).collect()
    assert Counter(map(tuple, found)) == Counter(without_shared_lines(rows, least_documents))


def test_a_line_in_every_long_text(spark):
    texts = ["\n".join(["Subscribe to our letter"] * 3 + [f"text {i} line {j}" for j in range(20_000)]) for i in range(3)]
    found = {r.doc_id: (r.n_lines, r.n_dropped) for r in lines.drop_shared_lines(documents(spark, texts)).collect()}
    assert found == {0: (20_003, 0), 1: (20_003, 3), 2: (20_003, 3)}


def test_no_documents(spark):
    assert lines.drop_shared_lines(documents(spark, [])).count() == 0
