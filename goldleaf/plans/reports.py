"""Inspection reports: newest batches, products, attribute values and errors.

Each is a top-k with a total order; Spark plans ``orderBy().limit(k)`` as a
per-partition top-k followed by one small merge, so no task sees more than
k rows per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.operators import files as files_ops
from goldleaf.operators import ingest
from goldleaf.plans.attributes import eav_typed_rows
from goldleaf.plans.jobs import open_tables, product_key_extract


def recent_batches(spark: SparkSession, root: str, k: int = 3) -> DataFrame:
    """The most recently modified files with their gate status."""
    t = open_tables(spark, root)
    audit = files_ops.file_audit(t)
    return (
        audit.select("file_id", "modified_at", F.coalesce("error_cd", F.lit("OK")).alias("status"))
        .orderBy(F.desc("modified_at"), "file_id")
        .limit(k)
    )


def recent_products(spark: SparkSession, root: str, k: int = 5) -> DataFrame:
    """The newest identities by the earliest modification time of their files."""
    t = open_tables(spark, root)
    keys = product_key_extract(spark, root).filter(F.col("status") == "OK")
    files = files_ops.accepted_files(t, "PRODUCT").select("file_id", "modified_at")
    firsts = keys.join(t.listing(files), "file_id").groupBy("company_cd", "source_product_cd").agg(
        F.min("modified_at").alias("first_seen_at")
    )
    return firsts.orderBy(F.desc("first_seen_at"), "company_cd", "source_product_cd").limit(k)


def recent_attr_values(spark: SparkSession, root: str, k: int = 10) -> DataFrame:
    """The newest typed attribute values, showing text, else number, else code."""
    rows = eav_typed_rows(open_tables(spark, root))
    shown = F.coalesce(F.col("value_text"), F.col("value_num").cast("string"), F.col("value_cd"))
    return (
        rows.orderBy(F.desc("modified_at"), "file_id", "line_no", "attr_cd")
        .limit(k)
        .select("file_id", "line_no", "attr_cd", shown.alias("shown"))
    )


def recent_errors(spark: SparkSession, root: str, k: int = 10, file_id: int | None = None) -> DataFrame:
    """The newest quarantined errors, of one batch or overall."""
    t = open_tables(spark, root)
    errors = ingest.error_quarantine(t)
    if file_id is not None:
        errors = errors.filter(F.col("file_id") == F.lit(file_id))
    files = t.files.select("file_id", "modified_at")
    return (
        errors.join(t.listing(files), "file_id", "left")
        .orderBy(F.desc("modified_at"), "error_id")
        .limit(k)
        .select("error_id", "error_cd", F.substring("raw_fragment", 1, 200).alias("detail"))
    )
