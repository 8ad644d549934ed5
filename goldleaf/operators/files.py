"""File-level gates: company, reading profile, readability and batch keys.

A landed file is accepted or rejected as a whole before any of its records is
read. All of these jobs work on the file listing (one row per file) joined to
the small company dictionary, so they never touch feed rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.text import is_blank, utrim
from goldleaf.sources.layout import MIN_COLUMNS
from goldleaf.sources.tables import Tables

# Error codes of the ingest stage.
MISSING_COLUMN = "MISSING_COLUMN"
MAPPING_NOT_FOUND = "MAPPING_NOT_FOUND"
INVALID_INPUT = "INVALID_INPUT"
INVALID_ENCODING = "INVALID_ENCODING"
PARSE_FAILED = "PARSE_FAILED"

BATCH_TS_FORMAT = "yyyy-MM-dd HH:mm:ss.SSSSSS"


def normalized_charset(c):
    """Charset name upper-cased with '_' as '-' (null stays null)."""
    return F.regexp_replace(F.upper(c), "_", "-")


def profile_charset(c):
    """The charset a profile reads with: spelling variants of Shift_JIS are one."""
    n = F.coalesce(normalized_charset(c), F.lit("UTF-8"))
    return F.when(n.isin("SHIFT-JIS", "WINDOWS-31J"), F.lit("SHIFT_JIS")).otherwise(n)


def active_companies(t: Tables) -> DataFrame:
    return t.small("companies").filter(F.col("is_active"))


def file_company(files: DataFrame) -> DataFrame:
    """Files with their trimmed company code and upper-cased entity."""
    return files.withColumn("company_cd", utrim("group_company_cd")).withColumn(
        "entity", F.upper("target_entity")
    )


def company_gate(t: Tables) -> DataFrame:
    """Check each file's company code against the company dictionary."""
    files = file_company(t.files)
    comp = t.small("companies").select(
        F.col("group_company_cd").alias("company_cd"),
        "group_company_id",
        F.col("is_active").alias("c_active"),
        F.col("group_company_nm").alias("c_name"),
    )
    j = files.join(comp, "company_cd", "left")
    known = F.col("c_active") & F.col("c_name").isNotNull()
    status = (
        F.when(is_blank("company_cd"), F.lit(MISSING_COLUMN))
        .when(F.coalesce(known, F.lit(False)), F.lit("OK"))
        .otherwise(F.lit(MAPPING_NOT_FOUND))
    )
    return j.select(
        "file_id",
        F.when(status == "OK", F.col("group_company_id")).alias("group_company_id"),
        status.alias("status"),
    )


def profile_select(t: Tables) -> DataFrame:
    """Attach to each file the reading profile of its company."""
    files = file_company(t.files)
    prof = active_companies(t).select(
        F.col("group_company_cd").alias("company_cd"),
        profile_charset(F.col("import_charset")).alias("charset"),
        "delimiter",
        "header_row_index",
        F.lit(True).alias("found"),
    )
    j = files.join(prof, "company_cd", "left")
    return j.select(
        "file_id",
        "charset",
        "delimiter",
        F.col("header_row_index").cast("int").alias("header_row_index"),
        F.when(F.col("found"), F.lit("OK")).otherwise(F.lit(MAPPING_NOT_FOUND)).alias("status"),
    )


def file_audit(t: Tables) -> DataFrame:
    """Every file with its verdict: accepted, or the first failing reason.

    Checks in order: blank company; unknown, inactive or nameless company;
    entity other than PRODUCT or EVENT; byte-order mark that contradicts the
    profile (a UTF-16 mark, or a UTF-8 mark on a non-UTF-8 company); blank
    first line or empty file; header narrower than the entity's layout.
    """
    files = file_company(t.files)
    comp = t.small("companies").select(
        F.col("group_company_cd").alias("company_cd"),
        "group_company_id",
        F.col("is_active").alias("c_active"),
        F.col("group_company_nm").alias("c_name"),
        normalized_charset(F.col("import_charset")).alias("c_charset"),
    )
    j = files.join(comp, "company_cd", "left")
    head = F.upper(F.coalesce(F.col("head_hex"), F.lit("")))
    known = F.coalesce(F.col("c_active") & F.col("c_name").isNotNull(), F.lit(False))
    utf8_profile = F.col("c_charset").isNull() | (F.col("c_charset") == "UTF-8")
    min_cols = (
        F.when(F.col("entity") == "PRODUCT", F.lit(MIN_COLUMNS["PRODUCT"]))
        .when(F.col("entity") == "EVENT", F.lit(MIN_COLUMNS["EVENT"]))
    )
    error_cd = (
        F.when(is_blank("company_cd"), F.lit(MISSING_COLUMN))
        .when(~known, F.lit(MAPPING_NOT_FOUND))
        .when(~F.col("entity").isin("PRODUCT", "EVENT"), F.lit(INVALID_INPUT))
        .when(
            head.startswith("FFFE") | (head.startswith("EFBBBF") & ~utf8_profile),
            F.lit(INVALID_ENCODING),
        )
        .when(F.col("first_line_blank") | (F.col("size_bytes") == 0), F.lit(PARSE_FAILED))
        .when(F.col("column_count") < min_cols, F.lit(MISSING_COLUMN))
    )
    return j.select(
        "file_id",
        "file_path",
        "company_cd",
        "entity",
        "modified_at",
        "listed_at",
        F.when(error_cd.isNull(), F.col("group_company_id")).alias("group_company_id"),
        error_cd.isNull().alias("accepted"),
        error_cd.alias("error_cd"),
    )


def feed_file_audit(t: Tables) -> DataFrame:
    return file_audit(t).select("file_id", "accepted", "error_cd")


def accepted_files(t: Tables, entity: str) -> DataFrame:
    """Accepted files of one entity with their company and apply order columns."""
    return file_audit(t).filter(F.col("accepted") & (F.col("entity") == entity))


def batch_key(path, modified_at):
    return F.concat_ws("|", path, F.date_format(modified_at, BATCH_TS_FORMAT))


def batch_register(listing: DataFrame, registered: DataFrame | None = None) -> DataFrame:
    """Open one RUNNING batch per new (path, modification time) key.

    ``registered`` holds the batch keys already opened; those are skipped, so
    appending the result to it and running again adds nothing.
    """
    keyed = listing.select(
        batch_key(F.col("file_path"), F.col("modified_at")).alias("batch_key"),
        "file_id",
        "file_path",
        "modified_at",
    )
    batches = keyed.groupBy("batch_key", "file_path", "modified_at").agg(
        F.min("file_id").alias("file_id")
    )
    if registered is not None:
        batches = batches.join(registered.select("batch_key"), "batch_key", "left_anti")
    return batches.select(
        "batch_key", "file_id", "file_path", "modified_at", F.lit("RUNNING").alias("status")
    )


def relanded_file_check(t: Tables) -> DataFrame:
    """Files landed again under a path already seen, and whether records changed.

    Each PRODUCT file's records are summarised by an order-independent
    multiset fingerprint (count plus sums of two independent row hashes), so
    the comparison is a join of per-file rows, not of records.
    """
    files = t.files.filter(F.upper("target_entity") == "PRODUCT").select(
        "file_id", "file_path", "modified_at"
    )
    # One row per (path, modification time) with the lowest file id; the
    # previous file of a path is the row before in modification order. The
    # window holds one row per landing of a path, never pairs of landings.
    landings = files.groupBy("file_path", "modified_at").agg(F.min("file_id").alias("_rep"))
    w = Window.partitionBy("file_path").orderBy("modified_at")
    landings = landings.withColumn("previous_file_id", F.lag("_rep").over(w))
    cand = files.join(landings.select("file_path", "modified_at", "previous_file_id"), ["file_path", "modified_at"]).filter(
        F.col("previous_file_id").isNotNull()
    ).select("file_id", "previous_file_id")
    feed = t.product_feed
    cells = [c for c in feed.columns if c != "file_id"]
    row = F.concat_ws("\u0001", *[F.coalesce(F.col(c).cast("string"), F.lit("\u0002")) for c in cells])
    fp = feed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(row).cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash(row).cast("decimal(38,0)")).alias("h2"),
    )
    a = fp.select(F.col("file_id"), F.struct("n", "h1", "h2").alias("fa"))
    b = fp.select(F.col("file_id").alias("previous_file_id"), F.struct("n", "h1", "h2").alias("fb"))
    out = cand.join(a, "file_id", "left").join(b, "previous_file_id", "left")
    empty = F.struct(F.lit(0).cast("bigint").alias("n"), F.lit(None).cast("decimal(38,0)").alias("h1"), F.lit(None).cast("decimal(38,0)").alias("h2"))
    fa = F.coalesce(F.col("fa"), empty)
    fb = F.coalesce(F.col("fb"), empty)
    return out.select("file_id", "previous_file_id", fa.eqNullSafe(fb).alias("identical"))
