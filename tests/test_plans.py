"""Plan shape: feed scans use every core, and feed records never become a broadcast side."""

from __future__ import annotations

from goldleaf.operators.ingest import event_records, product_records
from goldleaf.sources.tables import Tables, spread
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_under_split_scan_is_spread_over_every_core(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "one_file")
    spark.range(0, 5000).selectExpr("id AS file_id", "CAST(id % 7 AS INT) AS line_no").coalesce(1).write.parquet(path)
    scan = spark.read.parquet(path)
    out = spread(scan, ("file_id", "line_no"))
    assert out.rdd.getNumPartitions() == cores
    sizes = out.rdd.glom().map(len).collect()
    assert sum(sizes) == 5000 and min(sizes) > 0
    assert sorted(out.collect()) == sorted(scan.collect())


def test_scan_with_a_partition_per_core_is_left_alone(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    path = str(tmp_path / "many_files")
    spark.range(0, 100 * cores).selectExpr("id AS file_id", "1 AS line_no").repartition(cores).write.parquet(path)
    scan = spark.read.parquet(path)
    assert scan.rdd.getNumPartitions() >= cores
    assert spread(scan, ("file_id", "line_no")) is scan


def test_feed_records_join_the_listing_as_the_broadcast_side(spark):
    t = Tables(spark, data_dir("sf0.01"))
    for records in (product_records(t, True), product_records(t, False), event_records(t, True)):
        plan = _plan(records)
        assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
        # the broadcast subtree reads the listing, never a feed table
        for part in plan.split("BroadcastExchange")[1:]:
            first_scan = part[part.index("FileScan"):].split("\n")[0] if "FileScan" in part else ""
            assert "product_feed" not in first_scan and "stock_event_feed" not in first_scan
