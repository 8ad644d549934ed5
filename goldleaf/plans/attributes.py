"""Attribute jobs: typed slots and the attribute masters of products and models.

The attribute masters are merged per entity over the entity's ordered
batches with ranking windows keyed by (entity, attribute); each window holds
one row per batch that carried the attribute, never raw feed rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from goldleaf.functions.text import clean, embedded_code
from goldleaf.functions.values import master_price, parse_number, parse_timestamp
from goldleaf.operators import files as files_ops
from goldleaf.operators import ingest
from goldleaf.plans.jobs import open_tables
from goldleaf.plans.master import IDENTITY, MODEL, ProductRun, keyed
from goldleaf.sources.tables import Tables

SLOTS = ["value_text", "value_num", "value_date", "value_cd", "unit_cd"]
DATE_TYPES = ("DATE", "TIMESTAMPTZ")


# ---------------------------------------------------------------- typed slots


def eav_typed_rows(t: Tables) -> DataFrame:
    """Each record's golden-EAV attribute values in their typed slots.

    The attribute's first non-blank cell (layout order) supplies the value.
    Attributes without an active ``is_golden_eav`` definition are skipped.
    The file's company, path and modification time ride along for merges and
    provenance.
    """
    feed = keyed(t.product_feed).join(
        t.listing(files_ops.file_company(t.files).select("file_id", "company_cd", "file_path", "modified_at")),
        "file_id",
        "left",
    )
    first = ingest.attr_first_wins(
        feed, keep=("company_cd", "file_path", "modified_at", "source_product_cd")
    )
    defs = ingest.one_definition(t, F.col("is_active") & F.col("is_golden_eav")).select(
        "attr_cd", F.upper("data_type").alias("_dt"), F.col("product_unit_cd").alias("unit_cd")
    )
    j = first.join(defs, "attr_cd")
    dt = F.col("_dt")
    v = F.col("value")
    rows = j.select(
        "file_id",
        "line_no",
        "attr_cd",
        F.lit(1).cast("smallint").alias("attr_seq"),
        F.when(dt.isin("TEXT", "LIST", "REF"), v).alias("value_text"),
        F.when(dt == "NUM", master_price(parse_number(v))).alias("value_num"),
        F.when(dt.isin(*DATE_TYPES), parse_timestamp(v)).alias("value_date"),
        F.when(dt.isin("LIST", "REF"), v).alias("value_cd"),
        "unit_cd",
        "company_cd",
        "file_path",
        "modified_at",
        "source_product_cd",
    )
    return rows


def eav_typed_slots(spark: SparkSession, root: str) -> DataFrame:
    """Kept attribute values placed in their typed slots for the attribute master."""
    return eav_typed_rows(open_tables(spark, root)).select(
        "file_id", "line_no", "attr_cd", "attr_seq", *SLOTS
    )


def provenance_append(spark: SparkSession, root: str) -> DataFrame:
    """Each typed attribute row with its lineage: an ingest entry and, if it has a product, an upsert entry."""
    rows = eav_typed_rows(open_tables(spark, root))
    ingest_entry = F.struct(
        F.lit("INGEST").alias("stage"),
        F.concat_ws(":", F.coalesce("file_path", F.lit("")), F.col("line_no").cast("string")).alias("ref"),
    )
    upsert_entry = F.struct(
        F.lit("UPSERT").alias("stage"),
        F.concat_ws(
            ":",
            F.col("file_id").cast("string"),
            F.coalesce("company_cd", F.lit("")),
            F.coalesce("source_product_cd", F.lit("")),
            "attr_cd",
            F.col("attr_seq").cast("string"),
        ).alias("ref"),
    )
    # A record without a product code never reaches the merge.
    entries = F.array_compact(F.array(ingest_entry, F.when(F.col("source_product_cd").isNotNull(), upsert_entry)))
    history = F.coalesce(F.lit(None).cast("array<struct<stage:string,ref:string>>"), F.array())
    appended = F.concat(history, entries)
    return rows.select("file_id", "line_no", "attr_cd", appended.alias("history"))


# ---------------------------------------------------------------- attribute merges


def _batch_sequence(records: DataFrame, entity: list[str]) -> DataFrame:
    """One row per (entity, file): the file's last record of the entity and the batch index.

    Files are applied in (modified_at, file_path) order; the window holds one
    row per file that carries the entity.
    """
    per_file = records.groupBy(*entity, "file_id", "modified_at", "file_path").agg(
        F.max("line_no").alias("line_no")
    )
    w = Window.partitionBy(*entity).orderBy("modified_at", "file_path", "file_id")
    return per_file.withColumn("batch_idx", F.row_number().over(w))


def attribute_merge(batches: DataFrame, values: DataFrame, entity: list[str]) -> tuple[DataFrame, DataFrame]:
    """(actions, deactivations) of an entity's attribute set across its batches.

    ``batches`` has one row per (entity, file) with ``batch_idx`` and the
    record that counts; ``values`` holds typed rows keyed by (file_id,
    line_no). Before batch i an attribute key is stored when an earlier batch
    carried it and active when batch i-1 carried it, so:
    INSERT (never stored), UPDATE / SKIP (active; slots compared null-safely,
    text case-sensitive, numbers by value), REACTIVATE (stored but inactive).
    A key carried by batch i and not by the entity's batch i+1 is
    deactivated by batch i+1.
    """
    incoming = batches.join(values.select("file_id", "line_no", "attr_cd", "attr_seq", *SLOTS), ["file_id", "line_no"])
    key = [*entity, "attr_cd", "attr_seq"]
    w = Window.partitionBy(*key).orderBy("batch_idx")
    seq = incoming.select(
        "file_id",
        "batch_idx",
        *key,
        *SLOTS,
        F.lag("batch_idx").over(w).alias("_prev_idx"),
        F.lead("batch_idx").over(w).alias("_next_idx"),
        *[F.lag(s).over(w).alias(f"_prev_{s}") for s in SLOTS],
    )
    same = reduce(lambda a, b: a & b, [F.col(s).eqNullSafe(F.col(f"_prev_{s}")) for s in SLOTS])
    action = (
        F.when(F.col("_prev_idx").isNull(), F.lit("INSERT"))
        .when(F.col("_prev_idx") == F.col("batch_idx") - 1, F.when(same, F.lit("SKIP")).otherwise(F.lit("UPDATE")))
        .otherwise(F.lit("REACTIVATE"))
    )
    actions = seq.select("file_id", *key, action.alias("action"))
    gone = seq.filter(F.col("_next_idx").isNull() | (F.col("_next_idx") != F.col("batch_idx") + 1)).select(
        *key, (F.col("batch_idx") + 1).alias("_gone_idx")
    )
    nxt = batches.select(*entity, F.col("batch_idx").alias("_gone_idx"), F.col("file_id"))
    deactivations = gone.join(nxt, [*entity, "_gone_idx"]).select("file_id", *key)
    return actions, deactivations


class AttributeMasters:
    """Product and model attribute merges over one landing folder."""

    def __init__(self, t: Tables):
        self.t = t
        self.run = ProductRun(t, persist=True)

    def values(self) -> DataFrame:
        return eav_typed_rows(self.t).select("file_id", "line_no", "attr_cd", "attr_seq", *SLOTS)

    def product_batches(self) -> DataFrame:
        ok = self.run.firsts.filter(~F.col("rejected")).select(*IDENTITY)
        rec = self.run.keyed_records.join(ok, IDENTITY, "left_semi")
        return _batch_sequence(rec.select(*IDENTITY, "file_id", "line_no", "modified_at", "file_path"), IDENTITY)

    def product_merge(self) -> tuple[DataFrame, DataFrame]:
        return attribute_merge(self.product_batches(), self.values(), IDENTITY)

    def model_batches(self) -> DataFrame:
        rec = self.run.model_records.select(*MODEL, "file_id", "line_no", "modified_at", "file_path")
        return _batch_sequence(rec, MODEL)

    def model_merge(self) -> tuple[DataFrame, DataFrame]:
        return attribute_merge(self.model_batches(), self.values(), MODEL)


def product_eav_merge(spark: SparkSession, root: str) -> DataFrame:
    """Per batch and product, the insert, update, skip or reactivate action of each attribute."""
    actions, _ = AttributeMasters(open_tables(spark, root)).product_merge()
    return actions.select("file_id", "company_cd", "source_product_cd", "attr_cd", "attr_seq", "action")


def eav_deactivate_missing(spark: SparkSession, root: str) -> DataFrame:
    """Stored attributes of a batch's products that the batch no longer sends."""
    _, gone = AttributeMasters(open_tables(spark, root)).product_merge()
    return gone.select("file_id", "company_cd", "source_product_cd", "attr_cd", "attr_seq")


def model_eav_merge(spark: SparkSession, root: str) -> DataFrame:
    """Model attributes merged from each batch's last product of the model.

    The model's attribute set is replaced by the last product's: keys it
    does not carry are deactivated (action DEACTIVATE).
    """
    actions, gone = AttributeMasters(open_tables(spark, root)).model_merge()
    return actions.unionByName(gone.withColumn("action", F.lit("DEACTIVATE"))).select(
        "file_id", "company_cd", "source_product_management_cd", "attr_cd", "attr_seq", "action"
    )


def upsert_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per accepted product file: inserts, updates, skips and errors of the merge, and the status."""
    t = open_tables(spark, root)
    return merge_counts(t, AttributeMasters(t))


def merge_counts(t: Tables, masters: AttributeMasters) -> DataFrame:
    """Upsert counts and status per accepted product file, from the merges of ``masters``."""
    run = masters.run
    eav_actions, eav_gone = masters.product_merge()
    ins = run.product_insert()
    events = [
        ins.filter(F.col("status") == "OK").select(F.col("first_file_id").alias("file_id"), F.lit("insert").alias("kind")),
        ins.filter(F.col("status") == "NG").select(F.col("first_file_id").alias("file_id"), F.lit("error").alias("kind")),
        run.update_diff().select("file_id", F.lower("action").alias("kind")),
        eav_actions.select(
            "file_id",
            F.when(F.col("action") == "REACTIVATE", F.lit("update")).otherwise(F.lower("action")).alias("kind"),
        ),
        eav_gone.select("file_id", F.lit("update").alias("kind")),
        run.model_merge().select("file_id", F.lower("action").alias("kind")),
        run.records.filter(F.col("source_product_cd").isNull()).select("file_id", F.lit("skip").alias("kind")),
    ]
    allk = reduce(lambda a, b: a.unionByName(b), events)
    counts = allk.groupBy("file_id").agg(
        *[F.count_if(F.col("kind") == k).alias(f"{k}s") for k in ("insert", "update", "skip", "error")]
    )
    files = files_ops.accepted_files(t, "PRODUCT").select("file_id")
    j = files.join(counts, "file_id", "left")
    c = {k: F.coalesce(F.col(f"{k}s"), F.lit(0)).cast("bigint") for k in ("insert", "update", "skip", "error")}
    status = (
        F.when((c["error"] > 0) & (c["insert"] + c["update"] == 0), F.lit("FAILED"))
        .when(c["error"] > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("COMPLETED"))
    )
    return j.select(
        "file_id",
        c["insert"].alias("inserts"),
        c["update"].alias("updates"),
        c["skip"].alias("skips"),
        c["error"].alias("errors"),
        status.alias("status"),
    )


# ---------------------------------------------------------------- values in cells


def embedded_code_extract(spark: SparkSession, root: str) -> DataFrame:
    """Codes pulled out of brand and category cells that may hold a JSON object.

    A cell holding a JSON object yields its ``g_*_cd`` member, else its plain
    ``*_cd`` member; plain text passes through trimmed.
    """
    feed = open_tables(spark, root).product_feed
    specs = (("BRAND", "brand_id", "brand"), ("CATEGORY_1", "category_1_id", "category"))
    parts = []
    for attr, cell, kind in specs:
        v = clean(cell)
        is_json = v.startswith("{")
        code = embedded_code(cell, kind)
        parts.append(
            feed.filter(v.isNotNull()).select(
                "file_id", "line_no", F.lit(attr).alias("attr_cd"), v.alias("raw_value"), code.alias("code"),
                is_json.alias("from_json"),
            )
        )
    return reduce(lambda a, b: a.unionByName(b), parts)
