"""The stages of the corpus pipeline on rows whose ids are null or repeated."""

from __future__ import annotations

from collections import Counter

import corpus_pipeline
from goldleaf.llm import mixing, quality
from tests.conftest import data_dir
from tests.llm.test_operators import DOCUMENTS, made_up_texts

LARGE = (1 << 60) + 1


def test_one_row_of_each_group_stays(spark):
    one, two, three, four = made_up_texts(4)[:4]
    rows = [(5, one), (5, one), (7, two), (7, three), (3, three), (None, four), (None, four), (None, one), (LARGE, None), (LARGE, None)]
    table = spark.createDataFrame([(i, t, "en", "s", 0) for i, t in rows], DOCUMENTS)
    found = corpus_pipeline.one_of_each(spark, table, "")
    assert found.columns == table.columns
    assert Counter((r.doc_id, r.text) for r in found.collect()) == Counter([(5, one), (7, two), (3, three), (None, four), (LARGE, None), (LARGE, None)])


def test_mixed_sources_meet_their_targets_whatever_the_ids(spark):
    rows = [(None if i % 3 == 0 else i % 50, f"w{i} " * (1 + i % 7), "en", "ab"[i % 5 == 0], 0) for i in range(600)]
    table = spark.createDataFrame(rows, DOCUMENTS)
    targets = {r.source: r.target for r in mixing.mix_sources(table).select("source", "target").distinct().collect()}
    words, texts = Counter(), Counter()
    for r in corpus_pipeline.mixed_sources(spark, table, "").collect():
        words[r.source] += len(r.text.split())
        texts[r.text] += 1
    assert set(words) == set(targets) and all(abs(words[s] - t) <= max(3, 0.01 * t) for s, t in targets.items())
    assert max(texts.values()) <= mixing.CAP


def test_null_and_repeated_ids_pass_all_stages(spark):
    folder = data_dir("sf0.01")
    docs = spark.read.parquet(f"{folder}/documents.parquet").where("lang is not null").orderBy("doc_id").limit(400)
    changed = "case when doc_id % 4 = 0 then null when doc_id % 4 = 1 then 1 else doc_id + (1L << 60) end"
    table = docs.withColumn("doc_id", corpus_pipeline.F.expr(changed)).checkpoint()
    known = {r.doc_id for r in table.collect()}
    for _, stage in corpus_pipeline.STAGES:
        table = stage(spark, table, folder).checkpoint()
        found = {r.doc_id for r in table.collect()}
        assert {None, 1} < found <= known


def test_odd_tables_pass_all_stages(spark, tmp_path):
    """Columns named like those that stages add, a million blanks, no labels, and no documents at all."""
    words = [" ".join(f"word{i * j % 97}" for j in range(30)) for i in range(40)]
    rows = [(i, text, "en", "s", 0, f"own {i}", i, i, i, i) for i, text in enumerate([*words, "a" + " " * 1_000_000 + "b", "\n" * 1_000_000 + "end"])]
    table = spark.createDataFrame(rows, DOCUMENTS + ", score string, copy long, copies long, quality long, count long")
    spark.createDataFrame([], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for docs in (table, table.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            docs = stage(spark, docs, str(tmp_path)).checkpoint()
            assert docs.columns == table.columns
            assert all(r.score == f"own {r.doc_id}" and r.copy == r.copies == r.quality == r["count"] == r.doc_id for r in docs.collect())
        pieces = corpus_pipeline.packed_sequences(spark, docs, "").collect()
        assert {r.doc_id for r in pieces} == {r.doc_id for r in docs.collect()} and (len(pieces) > 900) == (len(pieces) > 0)


def test_quality_of_no_documents(spark):
    empty = spark.createDataFrame([], DOCUMENTS)
    network = quality.fit_quality(empty, spark.createDataFrame([(1, 1)], "doc_id long, quality int"))
    assert quality.score_quality(empty, network).count() == 0
    assert quality.score_quality(spark.createDataFrame([(1, "text")], "doc_id long, text string"), network).first().score == 0.5
