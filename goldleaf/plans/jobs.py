"""Runnable jobs: each takes a session and a landing folder and returns a DataFrame.

These are the entry points a scheduler or a notebook calls. Each opens the
folder's tables, composes the operators and selects the job's published
columns; nothing is collected except tiny rule rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.text import blank_to_null, clean, reformat_date, standardize, upper_invariant, utrim
from goldleaf.functions.values import date_grade, number_grade, text_grade
from goldleaf.operators import files as files_ops
from goldleaf.operators import ingest
from goldleaf.operators.lookups import (
    LIST_ATTRIBUTES,
    REF_NOT_FOUND,
    category_donors,
    leaf_category,
    resolve_brand,
    resolve_categories,
    resolve_company_code,
    resolve_currency,
    resolve_list,
)
from goldleaf.plans.master import IDENTITY, MODEL, ProductRun, golden_pivot_rows, keyed
from goldleaf.sources.tables import Tables
from goldleaf.session import apply_job_conf


def open_tables(spark: SparkSession, root: str) -> Tables:
    apply_job_conf(spark)
    return Tables(spark, root)


# ---------------------------------------------------------------- file gates


def feed_file_audit(spark: SparkSession, root: str) -> DataFrame:
    """Accept or reject each landed file, with the first failing reason."""
    return files_ops.feed_file_audit(open_tables(spark, root))


def company_gate(spark: SparkSession, root: str) -> DataFrame:
    """Each file's company checked against the company dictionary."""
    return files_ops.company_gate(open_tables(spark, root))


def profile_select(spark: SparkSession, root: str) -> DataFrame:
    """Each file's reading profile: charset, delimiter, header position."""
    return files_ops.profile_select(open_tables(spark, root))


def batch_register(spark: SparkSession, root: str) -> DataFrame:
    """One RUNNING batch per (path, modification time) among the listings."""
    t = open_tables(spark, root)
    return files_ops.batch_register(t.feed_files)


def relanded_file_check(spark: SparkSession, root: str) -> DataFrame:
    """Files landed again under a known path, and whether their records changed."""
    return files_ops.relanded_file_check(open_tables(spark, root))


# ---------------------------------------------------------------- ingest


def product_stage(spark: SparkSession, root: str) -> DataFrame:
    """Product records projected to staging columns with the file's company."""
    return ingest.product_stage(open_tables(spark, root))


def row_required_check(spark: SparkSession, root: str) -> DataFrame:
    """Reject product records with no fields."""
    return ingest.row_required_check(open_tables(spark, root).product_feed)


def cell_lineage(spark: SparkSession, root: str) -> DataFrame:
    """Per record, a trace of every non-null cell."""
    return ingest.cell_lineage(open_tables(spark, root).product_feed)


def attr_unpivot(spark: SparkSession, root: str) -> DataFrame:
    """Wide product records as long attribute rows."""
    t = open_tables(spark, root)
    return ingest.attr_unpivot(t.product_feed, t)


def attr_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """The earliest non-blank cell of each attribute."""
    return ingest.attr_first_wins(open_tables(spark, root).product_feed)


def attr_pair_id_label(spark: SparkSession, root: str) -> DataFrame:
    """Source id and label of each paired attribute."""
    return ingest.attr_pairs(open_tables(spark, root).product_feed, only_pairs=True)


def product_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged attribute rows of accepted product files."""
    return ingest.staged_attributes(open_tables(spark, root))


def event_stage(spark: SparkSession, root: str) -> DataFrame:
    """Raw event cells with idempotency keys."""
    return ingest.event_stage(open_tables(spark, root))


def event_quantity_check(spark: SparkSession, root: str) -> DataFrame:
    """Quantity and product-code check of every distinct event record."""
    t = open_tables(spark, root)
    ev = t.stock_event_feed.dropDuplicates(["file_id", "line_no"])
    return ingest.event_quantity_check(ev).select("file_id", "line_no", "status", "qty_num")


def event_feed_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Staged events of accepted event files, rejects removed."""
    return ingest.staged_events(open_tables(spark, root)).select(
        "file_id", "line_no", "idem_key", "company_cd", "product_cd", "store_id", "store_nm",
        "new_used_kbn", "event_ts_raw", "event_kind_raw", "qty_raw",
    )


def error_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """All ingest rejects in one error table."""
    return ingest.error_quarantine(open_tables(spark, root))


def batch_audit_report(spark: SparkSession, root: str) -> DataFrame:
    """Per-file read, ok and ng counts with the batch status."""
    return ingest.batch_audit_report(open_tables(spark, root))


# ---------------------------------------------------------------- lookups


def _all_records(t: Tables) -> DataFrame:
    return ingest.product_records(t, accepted_only=False)


def ref_lookup_two_hop(spark: SparkSession, root: str) -> DataFrame:
    """Company brand codes resolved to canonical brands."""
    t = open_tables(spark, root)
    r = resolve_brand(_all_records(t), t).filter(F.col("brand_present"))
    hit = F.col("g_brand_id").isNotNull()
    return r.select(
        "file_id", "line_no", "g_brand_id", "g_brand_cd", "g_brand_nm",
        F.when(hit, F.lit("OK")).otherwise(F.lit("WARN")).alias("grade"),
        F.when(~hit, F.lit(REF_NOT_FOUND)).alias("reason"),
    )


def ref_lookup_one_hop(spark: SparkSession, root: str) -> DataFrame:
    """A record's explicit company code cell resolved against the company dictionary."""
    t = open_tables(spark, root)
    r = t.product_feed.filter(clean("gp_cd").isNotNull())
    r = resolve_company_code(r, t, clean("gp_cd"), "gpco")
    hit = F.col("gpco_cd").isNotNull()
    return r.select(
        "file_id", "line_no", F.col("gpco_cd").alias("value_cd"),
        F.when(hit, F.lit("OK")).otherwise(F.lit("WARN")).alias("grade"),
        F.when(~hit, F.lit(REF_NOT_FOUND)).alias("reason"),
    )


def source_id_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Company category ids per level mapped to canonical category ids."""
    t = open_tables(spark, root)
    r = resolve_categories(_all_records(t), t)
    levels = F.array(
        *[F.struct(F.lit(n).alias("level"), F.col(f"category_{n}_present").alias("present"), F.col(f"cat_{n}").alias("g_category_id")) for n in (1, 2, 3)]
    )
    return r.select("file_id", "line_no", F.inline(levels)).filter(F.col("present")).drop("present")


def derive_coalesce(spark: SparkSession, root: str) -> DataFrame:
    """Each record's leaf category from its deepest resolved level."""
    t = open_tables(spark, root)
    r = resolve_categories(_all_records(t), t)
    value, donor = leaf_category(category_donors(t))
    return r.select(
        "file_id", "line_no", value.alias("g_category_id"), donor.alias("donor_attr_cd"),
        F.when(value.isNull(), F.lit("WARN")).otherwise(F.lit("OK")).alias("grade"),
    )


def master_id_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Master brand and category ids of every record, from lookups only."""
    t = open_tables(spark, root)
    r = resolve_categories(resolve_brand(_all_records(t), t), t)
    value, _ = leaf_category(["CATEGORY_3", "CATEGORY_2", "CATEGORY_1"])
    return r.select("file_id", "line_no", "g_brand_id", value.alias("g_category_id"))


def scope_propagate(spark: SparkSession, root: str) -> DataFrame:
    """Each record's resolved brand code and top-level category code."""
    t = open_tables(spark, root)
    r = resolve_categories(resolve_brand(_all_records(t), t), t)
    dim = t.small("category_dim").select(F.col("g_category_id").alias("_c1"), F.col("g_category_cd").alias("scope_category_cd"))
    r = r.join(dim, r.cat_1 == dim._c1, "left")
    return r.select("file_id", "line_no", F.col("g_brand_cd").alias("scope_brand_cd"), "scope_category_cd")


def list_lookup(spark: SparkSession, root: str) -> DataFrame:
    """List attributes resolved through the company crosswalk to canonical items."""
    return list_lookup_rows(open_tables(spark, root)).drop("raw_id")


def list_lookup_rows(t: Tables) -> DataFrame:
    """List lookups of every record and list attribute, with the raw id cell kept."""
    rec = _all_records(t)
    parts = []
    for attr, (id_col, label_col) in LIST_ATTRIBUTES.items():
        idv = clean(id_col) if id_col else F.lit(None).cast("string")
        lbv = clean(label_col) if label_col else F.lit(None).cast("string")
        r = rec.filter(idv.isNotNull() | lbv.isNotNull())
        r = resolve_list(r, t, F.lit(attr), idv, lbv, "li")
        parts.append(
            r.select(
                "file_id", "line_no", F.lit(attr).alias("attr_cd"),
                F.when(F.col("li_grade") == "OK", F.col("li_item_cd")).alias("g_item_cd"),
                F.when(F.col("li_grade") == "OK", F.col("li_item_label")).alias("g_item_label"),
                F.col("li_grade").alias("grade"), F.col("li_reason").alias("reason"),
                F.col(id_col).alias("raw_id"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_attr_report(spark: SparkSession, root: str) -> DataFrame:
    """NG list values of NEW_USED_KBN with their raw cell and reason."""
    return list_lookup_rows(open_tables(spark, root)).filter(
        (F.col("attr_cd") == "NEW_USED_KBN") & (F.col("grade") == "NG")
    ).select("file_id", "line_no", F.col("raw_id").alias("raw_value"), "reason")


def derive_from_company(spark: SparkSession, root: str) -> DataFrame:
    """Each record's currency from its company's default currency."""
    t = open_tables(spark, root)
    r = resolve_currency(_all_records(t), t)
    return r.select(
        "file_id", "line_no", "currency_cd", F.col("currency_grade").alias("grade"),
    )


def row_company_resolve(spark: SparkSession, root: str) -> DataFrame:
    """A record's own company code overriding its file's company when known."""
    t = open_tables(spark, root)
    r = _all_records(t).withColumn("_gp", clean("gp_cd"))
    r = resolve_company_code(r, t, F.col("_gp"), "gpco")
    code = F.when(F.col("_gp").isNull(), F.col("company_cd")).otherwise(F.col("gpco_cd"))
    r = r.withColumn("_code", code)
    r = resolve_company_code(r, t, F.col("_code"), "co")
    ok = F.col("_gp").isNull() | F.col("gpco_cd").isNotNull()
    return r.select(
        "file_id", "line_no", F.col("_code").alias("company_cd"), F.col("co_id").alias("group_company_id"),
        F.when(ok, F.lit("OK")).otherwise(F.lit("MAPPING_NOT_FOUND")).alias("status"),
    )


def product_key_extract(spark: SparkSession, root: str) -> DataFrame:
    """Each record's product and model keys; a blank product code is a skip."""
    t = open_tables(spark, root)
    r = keyed(_all_records(t))
    return r.select(
        "file_id", "line_no", "company_cd", "source_product_cd", "source_product_management_cd",
        F.when(F.col("source_product_cd").isNull(), F.lit("UPSERT_KEY_MISSING")).otherwise(F.lit("OK")).alias("status"),
    )


# ---------------------------------------------------------------- value standardisation


def normalize_text(spark: SparkSession, root: str) -> DataFrame:
    """Catalogue descriptions trimmed into the text slot and graded."""
    feed = open_tables(spark, root).product_feed
    v, g, _ = text_grade("catalog_desc")
    return feed.select("file_id", "line_no", v.alias("value_text"), g.alias("grade"))


def normalize_number(spark: SparkSession, root: str) -> DataFrame:
    """Display prices parsed into decimal(18,4) and graded."""
    feed = open_tables(spark, root).product_feed
    v, g, _ = number_grade("display_price_incl_tax")
    return feed.select("file_id", "line_no", v.alias("value_num"), g.alias("grade"))


def normalize_date(spark: SparkSession, root: str) -> DataFrame:
    """Purchase dates parsed from several layouts and graded."""
    feed = open_tables(spark, root).product_feed
    v, g, _ = date_grade("purchase_date")
    return feed.select("file_id", "line_no", v.alias("value_date"), g.alias("grade"))


def quality_detail(spark: SparkSession, root: str) -> DataFrame:
    """A structured quality record for every graded price."""
    feed = open_tables(spark, root).product_feed
    v, g, reason = number_grade("display_price_incl_tax")
    detail = F.struct(
        g.alias("result"),
        F.when(reason.isNull(), F.array().cast("array<string>")).otherwise(F.array(reason)).alias("reason_cds"),
        F.struct(F.col("display_price_incl_tax").alias("source_raw"), v.alias("value_num")).alias("evidence"),
    )
    return feed.select("file_id", "line_no", detail.alias("detail"))


# Standardisation steps per feed column: (step, argument) in order.
FEED_COLUMN_STEPS = {
    "product_cd": [("trim", None), ("blank_to_null", None)],
    "product_management_cd": [("trim", None), ("upper", None), ("blank_to_null", None)],
    "brand_nm": [("trim", None), ("upper", None)],
    "purchase_date": [("trim", None), ("reformat_date", "yyyy/MM/dd")],
    "catalog_desc": [],
}


def columns_standardize(spark: SparkSession, root: str, steps: dict | None = None) -> DataFrame:
    """Feed text cells with each column's configured steps applied in one projection."""
    feed = open_tables(spark, root).product_feed
    steps = FEED_COLUMN_STEPS if steps is None else steps
    return feed.select("file_id", "line_no", *[standardize(c, s).alias(c) for c, s in steps.items()])


def columns_trim(spark: SparkSession, root: str) -> DataFrame:
    """Text cells with Unicode white space stripped from both ends."""
    feed = open_tables(spark, root).product_feed
    return feed.select("file_id", "line_no", *[utrim(c).alias(c) for c in ("product_cd", "catalog_desc", "sales_rank_nm")])


def columns_upper(spark: SparkSession, root: str) -> DataFrame:
    """Text cells upper-cased without locale."""
    feed = open_tables(spark, root).product_feed
    return feed.select(
        "file_id", "line_no", *[upper_invariant(c).alias(c) for c in ("product_management_cd", "category_1_id", "brand_nm")]
    )


def columns_blank_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Blank cells as nulls, other cells unchanged."""
    feed = open_tables(spark, root).product_feed
    return feed.select(
        "file_id", "line_no", *[blank_to_null(c).alias(c) for c in ("product_cd", "display_price_incl_tax", "gp_cd")]
    )


def columns_reformat_date(spark: SparkSession, root: str) -> DataFrame:
    """Purchase dates written as yyyy年MM月dd日 reformatted to yyyy-MM-dd."""
    feed = open_tables(spark, root).product_feed
    return feed.select("file_id", "line_no", reformat_date("purchase_date", "yyyy年MM月dd日").alias("purchase_date_out"))


# ---------------------------------------------------------------- masters


def master_build_run(spark: SparkSession, root: str) -> DataFrame:
    """The product master after applying every accepted product file in order."""
    run = ProductRun(open_tables(spark, root))
    return run.master().select(
        F.col("company_cd").alias("group_company_cd"), "source_product_cd", "g_brand_id", "g_category_id",
        "display_price_incl_tax",
    )


def product_insert(spark: SparkSession, root: str) -> DataFrame:
    """Insert or reject each identity from its first record."""
    run = ProductRun(open_tables(spark, root))
    return run.product_insert().select(
        *IDENTITY, "status", "unit_no", "g_brand_id", "g_category_id", "display_price_incl_tax",
        "new_used_kbn_cd", "product_status_cd",
    )


def identity_resolve(spark: SparkSession, root: str) -> DataFrame:
    """Dense, ordered internal ids for accepted product identities."""
    return ProductRun(open_tables(spark, root)).identities()


def product_update_diff(spark: SparkSession, root: str) -> DataFrame:
    """Later records of known products compared with the master state."""
    return ProductRun(open_tables(spark, root)).update_diff().select("file_id", "line_no", "action", "changed")


def product_all_or_nothing(spark: SparkSession, root: str) -> DataFrame:
    """Identities whose insert failed: no identity, row or attributes land."""
    run = ProductRun(open_tables(spark, root))
    return run.product_insert().filter(F.col("status") == "NG").select(
        *IDENTITY, F.lit("INSERT").alias("failed_step")
    )


def price_change_log(spark: SparkSession, root: str) -> DataFrame:
    """Every price change of each product across resends."""
    return ProductRun(open_tables(spark, root)).price_changes()


def golden_pivot(spark: SparkSession, root: str) -> DataFrame:
    """Promoted attributes of every keyed record as master columns."""
    return golden_pivot_rows(open_tables(spark, root))


def model_master_build(spark: SparkSession, root: str) -> DataFrame:
    """Model masters rolled up from products carrying a model code."""
    m = ProductRun(open_tables(spark, root)).model_master()
    return m.select(F.col("company_cd").alias("group_company_cd"), *MODEL[1:], "g_brand_id", "g_category_id",
                    "description_text", "founding_product_cd", "product_count")


def model_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per file, the model insert, update or skip actions."""
    return ProductRun(open_tables(spark, root)).model_merge()


def provenance_overlay(spark: SparkSession, root: str) -> DataFrame:
    """Model provenance maps overlaid key by key in record order."""
    return ProductRun(open_tables(spark, root)).provenance_overlay()


def product_master_upsert(spark: SparkSession, root: str) -> DataFrame:
    """The product master after a full run: one row per accepted identity with its internal id.

    Identity ids are allocated densely in (company, code) order; the fixed
    columns are the last non-null values across the identity's records and
    the status columns come from the insert.
    """
    run = ProductRun(open_tables(spark, root))
    return product_master_rows(run, run.identities())


PRODUCT_MASTER_COLUMNS = (
    "g_product_id", "g_product_cd", *IDENTITY, "unit_no", "g_brand_id", "g_category_id",
    "display_price_incl_tax", "new_used_kbn_cd", "product_status_cd", "stock_existence_cd", "sale_status_cd",
)


def product_master_rows(run: ProductRun, ids: DataFrame) -> DataFrame:
    """Master rows of a run: identity ids, last non-null fixed columns, status columns of the insert."""
    ins = run.product_insert().filter(F.col("status") == "OK").select(
        *IDENTITY, "unit_no", "new_used_kbn_cd", "product_status_cd", "stock_existence_cd", "sale_status_cd"
    )
    return ids.join(run.master(), IDENTITY).join(ins, IDENTITY).select(*PRODUCT_MASTER_COLUMNS)


def brand_resolution_rate(spark: SparkSession, root: str) -> DataFrame:
    """Per company of product files: records with a brand and the share that resolves."""
    t = open_tables(spark, root)
    files = files_ops.file_company(t.files).filter(F.col("entity") == "PRODUCT").select("file_id", "company_cd")
    rec = t.product_feed.join(t.listing(files), "file_id")
    r = resolve_brand(rec, t).filter(F.col("brand_present"))
    counts = r.groupBy("company_cd").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(F.col("g_brand_id").isNotNull()).alias("resolved")
    )
    out = files.select("company_cd").distinct().join(counts, "company_cd", "left")
    records = F.coalesce(F.col("records"), F.lit(0)).cast("bigint")
    resolved = F.coalesce(F.col("resolved"), F.lit(0)).cast("bigint")
    return out.select(
        "company_cd", records.alias("records"), resolved.alias("resolved"),
        F.when(records > 0, resolved.cast("double") / records.cast("double")).alias("rate"),
    )
