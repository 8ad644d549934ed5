"""The end-to-end run: ingest, cleanse and merge one landing folder into output tables.

``run_pipeline`` writes, under ``out``:

- ``batch_run``: one row per file key (path and modification time) with its
  file id and the status and counts of each stage (ingest, cleanse, upsert).
- ``record_error``: every rejected file, record, attribute and identity, keyed
  by ``error_id``.
- ``staged_attr`` and ``staged_event``: staged product attributes and events,
  partitioned by batch (``file_id``).
- ``cleansed_attr``: graded attribute rows, kept by ``AttributeStore``: a run cleanses what is still pending.
- ``product_ident``: the identity map; ids are dense and start after the
  highest id already written.
- ``masters/version=T``: the product, attribute and model masters after the
  run that began to write them at time T, and the summaries they merge from. ``current_master`` reads the
  newest version that was written to the end.

Append-only tables take only keys they do not hold yet. The masters of a run
are those of the version before it merged with the run's files, so landing
folders may be processed one after another and running again over the same
folder changes nothing. A failed run leaves the version before it in place.
"""

from __future__ import annotations

import os
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import files as files_ops
from goldleaf.operators import ingest
from goldleaf.plans import summaries
from goldleaf.plans.attributes import AttributeMasters, merge_counts
from goldleaf.plans.graded import graded_values
from goldleaf.plans.jobs import open_tables
from goldleaf.plans.master import IDENTITY, ProductRun, number_identities
from goldleaf.plans.stored import ruled_feed, ruled_rejects
from goldleaf.plans.stored_attributes import AttributeStore
from goldleaf.session import materialize
from goldleaf.sources.versions import complete, complete_versions, version_folder


def _existing(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _append_new(spark: SparkSession, df: DataFrame, path: str, key: list[str], partition_by: str | None = None) -> int:
    """Append the rows of ``df`` whose key ``path`` does not hold yet; returns rows appended."""
    current = _existing(spark, path)
    fresh = df if current is None else df.join(current.select(*key).distinct(), key, "left_anti")
    fresh = fresh.dropDuplicates(key).cache()
    n = fresh.count()
    if n or current is None:
        writer = fresh.write.mode("append")
        if partition_by:
            writer = writer.partitionBy(partition_by)
        writer.parquet(path)
    fresh.unpersist()
    return n


def current_master(spark: SparkSession, out: str, name: str) -> DataFrame:
    """``product_master``, ``product_eav`` or ``model_master`` as the last finished run left it."""
    masters = os.path.join(out, "masters")
    return spark.read.parquet(os.path.join(version_folder(masters, complete_versions(spark, masters)[-1]), name))


def write_masters(spark: SparkSession, out: str, run: ProductRun, values: DataFrame, ident_path: str) -> int:
    """Merge a run into the current masters and write the next version; returns new identities."""
    masters = os.path.join(out, "masters")
    merged = summaries.summarize(run, values)
    if complete_versions(spark, masters):
        merged = summaries.merge({name: current_master(spark, out, name) for name in merged}, merged)
    folder = version_folder(masters)
    for name, table in merged.items():
        table.write.parquet(os.path.join(folder, name))
    merged = {name: spark.read.parquet(os.path.join(folder, name)) for name in merged}
    idents = number_identities(summaries.accepted_identities(merged), _existing(spark, ident_path))
    added = _append_new(spark, idents, ident_path, IDENTITY)
    ids = spark.read.parquet(ident_path).select(*IDENTITY, "g_product_id", "g_product_cd")
    for name, table in summaries.masters(merged, ids).items():
        table.write.parquet(os.path.join(folder, name))
    complete(spark, folder)
    return added


def run_pipeline(spark: SparkSession, root: str, out: str, by_column_rules: bool = False) -> dict[str, int]:
    """Run ingest, cleanse and merge over the landing folder ``root``; write tables under ``out``.

    With ``by_column_rules`` the product feed is read as each company's column
    rules say, and what they reject is written with the other errors.
    """
    t = open_tables(spark, root)
    rejects = []
    if by_column_rules:
        line = F.concat(F.lit("line:"), F.col("line_no"))
        rejects = [materialize(ruled_rejects(t)).select(
            F.concat_ws(":", F.col("file_id").cast("string"), F.lit("COLUMN_RULES"), line).alias("error_id"), "file_id", F.lit("INGEST").alias("step"),
            line.alias("record_ref"), "error_cd", F.concat_ws(",", "attributes").alias("raw_fragment"),
        )]
        t = t.with_frames(product_feed=materialize(ruled_feed(t)))
    p = {name: os.path.join(out, name) for name in (
        "batch_run", "record_error", "staged_attr", "staged_event", "cleansed_attr", "product_ident",
    )}
    written: dict[str, int] = {}

    # ingest: staged rows (append once, partitioned by batch) and errors
    written["staged_attr"] = _append_new(
        spark, ingest.staged_attributes(t), p["staged_attr"], ["file_id", "line_no", "attr_cd", "attr_seq"], "file_id"
    )
    written["staged_event"] = _append_new(
        spark, ingest.staged_events(t).drop("modified_at"), p["staged_event"], ["idem_key"], "file_id"
    )

    # cleanse
    store = AttributeStore(spark, p["cleansed_attr"])
    written["cleansed_attr"] = store.run(t)
    cleansed = store.table().join(t.files.select("file_id"), "file_id", "left_semi")

    # merge
    masters = AttributeMasters(t)
    run = masters.run
    written["product_ident"] = write_masters(spark, out, run, graded_values(cleansed, t), p["product_ident"])

    # errors of every stage, keyed by error_id
    cleanse_errors = cleansed.filter(F.col("quality_status") != "OK").select(
        F.concat_ws(":", F.col("file_id").cast("string"), F.lit("CLEANSE"),
                    F.concat(F.lit("line:"), F.col("line_no")), "attr_cd", F.col("attr_seq").cast("string")).alias("error_id"),
        "file_id", F.lit("CLEANSE").alias("step"), F.concat(F.lit("line:"), F.col("line_no")).alias("record_ref"),
        F.col("reason_cd").alias("error_cd"), F.coalesce("source_label", "source_id").alias("raw_fragment"),
    )
    upsert_errors = run.product_insert().filter(F.col("status") == "NG").select(
        F.concat_ws(":", F.col("first_file_id").cast("string"), F.lit("UPSERT"), *IDENTITY).alias("error_id"),
        F.col("first_file_id").alias("file_id"), F.lit("UPSERT").alias("step"),
        F.concat_ws(":", *IDENTITY).alias("record_ref"), "error_cd", F.lit(None).cast("string").alias("raw_fragment"),
    )
    errors = reduce(DataFrame.unionByName, [ingest.error_quarantine(t), cleanse_errors, upsert_errors, *rejects])
    written["record_error"] = _append_new(spark, errors, p["record_error"], ["error_id"])

    # batches with a status per stage
    audit = ingest.batch_audit_report(t).select(
        "file_id", F.col("read").alias("ingest_read"), F.col("ok").alias("ingest_ok"), F.col("ng").alias("ingest_ng"),
        F.col("status").alias("ingest_status"),
    )
    g = F.col("quality_status")
    cl = cleansed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("cleanse_read"), F.count_if(g == "OK").alias("cleanse_ok"),
        F.count_if(g == "WARN").alias("cleanse_warn"), F.count_if(g == "NG").alias("cleanse_ng"),
    ).withColumn(
        "cleanse_status",
        F.when((F.col("cleanse_warn") == 0) & (F.col("cleanse_ng") == 0), F.lit("SUCCESS"))
        .when(F.col("cleanse_ok") > 0, F.lit("PARTIAL")).otherwise(F.lit("FAILED")),
    )
    up = merge_counts(t, masters).select(
        "file_id", *[F.col(c).alias(f"upsert_{c}") for c in ("inserts", "updates", "skips", "errors", "status")]
    )
    keys = files_ops.batch_register(t.files)
    batches = keys.join(audit, "file_id", "left").join(cl, "file_id", "left").join(up, "file_id", "left")
    written["batch_run"] = _append_new(spark, batches, p["batch_run"], ["batch_key"])
    return written

