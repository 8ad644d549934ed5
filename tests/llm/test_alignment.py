"""Token alignment of two vocabularies against a plain version that compares all token pairs."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter, defaultdict

import pytest
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from goldleaf.llm import alignment
from tests.conftest import data_dir

FOLDER = os.environ["TOKENIZER_DIR"]
RANKS, PIECES = os.path.join(FOLDER, "byte_bpe_50k.tiktoken"), os.path.join(FOLDER, "piece_bpe_32k.model")


def byte_characters() -> dict[str, int]:
    """The character that byte-level vocabularies write for each byte."""
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(others)}


def spans(tokens: list[bytes]) -> list[tuple[int, int]]:
    ends = [0]
    for token in tokens:
        ends.append(ends[-1] + len(token))
    return list(zip(ends, ends[1:]))


def plainly(texts: list[str | None]) -> list[tuple]:
    """Every column after the id, from all pairs of tokens."""
    first = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second, table = SentencePieceProcessor(model_file=PIECES), byte_characters()
    rows, counts = [], Counter()
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        b = second.encode(text or "")
        a_bytes = [bytes(table[c] for c in token) for token in a.tokens]
        b_bytes = [bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode() for i, p in ((i, second.id_to_piece(i)) for i in b)]
        whole = b" " + (text or "").encode()
        if not text or b"".join(a_bytes) != whole or b"".join(b_bytes) != whole:
            rows.append(None)
            continue
        a_spans, b_spans = spans(a_bytes), spans(b_bytes)
        links = [(x, y) for x, (s, e) in zip(a.ids, a_spans) for y, (t, f) in zip(b, b_spans) if s < f and t < e]
        groups, start = [], 0
        for end in sorted({e for _, e in a_spans} & {e for _, e in b_spans}):
            part = [[i for i, (s, e) in zip(ids, own) if start <= s and e <= end] for ids, own in ((a.ids, a_spans), (b, b_spans))]
            groups.append("|".join(",".join(map(str, ids)) for ids in part))
            start = end
        rows.append((len(a.ids), len(b), groups, links))
        counts.update(set(links))
    most = defaultdict(int)
    for (x, _), n in counts.items():
        most[x] = max(most[x], n)
    out = []
    for row in rows:
        if row is None:
            out.append((0, 0, 0, 0, 0, 0, ""))
            continue
        n_a, n_b, groups, links = row
        best = sum(counts[link] == most[link[0]] for link in links)
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out.append((n_a, n_b, len(groups), len(links), best, sum(counts[link] for link in links), digest))
    return out


def odd_texts() -> list[str | None]:
    """Real texts, random characters of many scripts, and texts that one vocabulary cannot give back."""
    pick = random.Random(4)
    letters = "ab  \n\tÉé日本語ภาษา😀<>|s'tre1234 ,.\x00\u00a0\u3000"
    texts = ["".join(pick.choices(letters, k=pick.randrange(1, 60))) for _ in range(80)]
    return texts + [None, "", " ", "\n", "a", "▁ is the mark", "<s> <|endoftext|> </s> <0x41>", "same text", "same text", "x" * 3000, " " * 3000]


@pytest.mark.parametrize("share", [alignment.COMMON_SHARE, 0.01])
def test_alignment_matches_all_pairs(spark, monkeypatch, share):
    monkeypatch.setattr(alignment, "COMMON_SHARE", share)
    folder = data_dir("sf0.001")
    texts = odd_texts() + [r.text for r in spark.read.parquet(f"{folder}/documents.parquet").where("length(text) < 1500").limit(60).collect()]
    table = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, links int")
    found = {r.doc_id: tuple(r)[1:] for r in alignment.score_alignment(table.repartition(4), RANKS, PIECES).collect()}
    assert found == dict(enumerate(plainly(texts)))
    assert sum(not row[0] for row in found.values()) < 30


def test_groups_are_written_out(spark):
    table = spark.createDataFrame([(1, "Hello, unbelievable world"), (2, None)], "doc_id long, text string")
    rows = {r.doc_id: r for r in alignment.align_tokens(table, RANKS, PIECES).collect()}
    pairs = [group.split("|") for group in rows[1].groups.split(";")]
    assert sum(len(a.split(",")) for a, _ in pairs) == rows[1].n_a and sum(len(b.split(",")) for _, b in pairs) == rows[1].n_b
    assert sum(rows[1].times) == rows[1].n_links and rows[2].groups == "" and rows[2].links is None


def test_no_documents(spark):
    table = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.score_alignment(table, RANKS, PIECES).count() == 0
