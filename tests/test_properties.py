"""Properties of jobs whose exact result no reference SQL states."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from goldleaf.functions.text import embedded_code
from goldleaf.operators.files import batch_register
from goldleaf.plans import attributes, jobs, matching
from tests.conftest import data_dir

DATASETS = ["sf0.001", "odd"]
KEY = ["file_id", "line_no", "attr_cd"]


def test_master_does_not_depend_on_partitioning(spark):
    root = data_dir("sf0.01")
    prev = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(jobs.master_build_run(spark, root).collect())
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(jobs.master_build_run(spark, root).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", prev)
    assert a == b and len(a) > 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_product_master_ids_are_dense_and_cover_the_master(spark, dataset):
    root = data_dir(dataset)
    upsert = jobs.product_master_upsert(spark, root)
    master = jobs.master_build_run(spark, root)
    ids = sorted(r.g_product_id for r in upsert.select("g_product_id").collect())
    assert ids == list(range(1, len(ids) + 1))
    assert upsert.count() == master.count()
    assert upsert.select("company_cd", "source_product_cd").distinct().count() == upsert.count()


def test_batch_register_replay_adds_nothing(spark):
    listing = spark.read.parquet(f"{data_dir('odd')}/feed_files.parquet")
    first = batch_register(listing)
    assert first.count() > 0
    assert batch_register(listing, registered=first).count() == 0


@pytest.mark.parametrize("dataset", DATASETS)
def test_model_attribute_merge_starts_with_insert(spark, dataset):
    out = attributes.model_eav_merge(spark, data_dir(dataset))
    assert {r.action for r in out.select("action").distinct().collect()} <= {"INSERT", "UPDATE", "SKIP", "REACTIVATE", "DEACTIVATE"}
    key = ["company_cd", "source_product_management_cd", "attr_cd", "attr_seq"]
    firsts = out.filter(F.col("action") != "DEACTIVATE").groupBy(*key).agg(F.min_by("action", "file_id").alias("a"))
    assert firsts.filter(F.col("a") != "INSERT").count() == 0


def test_embedded_code(spark):
    # made up for the test: brand cells sent as JSON objects or plain codes
    rows = [('{"g_brand_cd":"B1","brand_cd":"x"}',), ('{"brand_cd":"B2"}',), (" B3 ",), ("{}",), (None,), ("　",)]
    got = [r.c for r in spark.createDataFrame(rows, "v string").select(embedded_code("v", "brand").alias("c")).collect()]
    assert got == ["B1", "B2", "B3", None, None, None]
