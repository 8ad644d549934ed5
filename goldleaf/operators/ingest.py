"""Ingest: staged product records, record checks, cell lineage and attribute rows.

Wide product records become long attribute rows in one projection and one
``inline`` driven by the feed layout, so the number of column rules never
multiplies joins or passes over the data. Event records are staged with an
idempotency key and their quantity checked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.text import clean, fold_digits, is_blank, product_code
from goldleaf.operators.files import (
    MISSING_COLUMN,
    PARSE_FAILED,
    accepted_files,
    file_audit,
    file_company,
)
from goldleaf.sources.layout import EVENT_CELLS, PRODUCT_CELLS, PRODUCT_LAYOUT, attributes, mapped, pair
from goldleaf.sources.tables import Tables

MAP_NOT_FOUND = "MAP_NOT_FOUND"

# Staged product columns: target name and source cell.
STAGE_COLUMNS = {
    "source_product_cd": "product_cd",
    "source_product_management_cd": "product_management_cd",
    "source_brand_id": "brand_id",
    "source_category_1_id": "category_1_id",
    "source_display_price_incl_tax": "display_price_incl_tax",
}


# ---------------------------------------------------------------- records


def product_records(t: Tables, accepted_only: bool = True) -> DataFrame:
    """Product feed rows with their file's company and apply-order columns.

    With ``accepted_only`` only records of accepted PRODUCT files remain.
    The file listing is small per record and is broadcast after its size check.
    """
    if accepted_only:
        files = accepted_files(t, "PRODUCT").select(
            "file_id", "company_cd", "file_path", "modified_at", "group_company_id"
        )
        return t.product_feed.join(t.listing(files), "file_id")
    files = file_company(t.files).select("file_id", "company_cd", "file_path", "modified_at", "entity")
    return t.product_feed.join(t.listing(files), "file_id", "left")


def event_records(t: Tables, accepted_only: bool = True) -> DataFrame:
    """Distinct event feed rows (redelivered copies collapse) with their file's company."""
    ev = t.stock_event_feed.dropDuplicates(["file_id", "line_no"])
    if accepted_only:
        files = accepted_files(t, "EVENT").select("file_id", "company_cd", "file_path", "modified_at")
        return ev.join(t.listing(files), "file_id")
    files = file_company(t.files).select(
        "file_id", "company_cd", F.col("group_company_cd").alias("source_company_cd"), "modified_at"
    )
    return ev.join(t.listing(files), "file_id", "left")


def apply_order(*extra: str) -> list[Column]:
    """Order in which records are applied: file time, file path, line."""
    return [F.col("modified_at"), F.col("file_path"), F.col("line_no"), *[F.col(e) for e in extra]]


# ---------------------------------------------------------------- staging


def product_stage(t: Tables) -> DataFrame:
    """Project product records into staging columns; the file's company is injected."""
    rec = t.product_feed.join(
        t.listing(file_company(t.files).filter(F.col("entity") == "PRODUCT").select("file_id", "company_cd")), "file_id"
    )
    cols = [
        (product_code(src) if target == "source_product_cd" else clean(src)).alias(target)
        for target, src in STAGE_COLUMNS.items()
    ]
    return rec.select("file_id", "line_no", "company_cd", *cols)


def row_required_check(feed: DataFrame) -> DataFrame:
    """PARSE_FAILED when all 26 cells are blank; lists blank key cells of the others."""
    all_blank = F.lit(True)
    for c in PRODUCT_CELLS:
        all_blank = all_blank & is_blank(c)
    status = F.when(all_blank, F.lit(PARSE_FAILED)).otherwise(F.lit("OK"))
    offenders = F.array_compact(
        F.array(*[F.when(is_blank(c), F.lit(c)) for c in ("product_cd", "product_management_cd")])
    )
    return feed.select(
        "file_id",
        "line_no",
        status.alias("status"),
        F.when(~all_blank, offenders).otherwise(F.array().cast("array<string>")).alias("offenders"),
    )


def cell_lineage(feed: DataFrame, layout=PRODUCT_LAYOUT) -> DataFrame:
    """A trace per non-null cell: position, header, raw and transformed value, attribute."""
    cells = F.array(
        *[
            F.struct(
                F.lit(r.position).alias("position"),
                F.lit(r.column).alias("header"),
                F.col(r.column).alias("raw_value"),
                clean(r.column).alias("value"),
                F.lit(r.attr_cd).cast("string").alias("attr_cd"),
            )
            for r in layout
        ]
    )
    return (
        feed.select("file_id", "line_no", F.inline(cells))
        .filter(F.col("raw_value").isNotNull())
    )


def attr_cells(feed: DataFrame, layout=PRODUCT_LAYOUT) -> DataFrame:
    """One row per non-blank mapped cell: position, column, attribute, role and trimmed value."""
    cells = F.array(
        *[
            F.struct(
                F.lit(r.position).alias("position"),
                F.lit(r.column).alias("column_name"),
                F.lit(r.attr_cd).alias("attr_cd"),
                F.lit(r.role).alias("role"),
                clean(r.column).alias("value"),
            )
            for r in mapped(layout)
        ]
    )
    return feed.select("file_id", "line_no", F.inline(cells)).filter(F.col("value").isNotNull())


def one_definition(t: Tables, kept: Column) -> DataFrame:
    """The attribute definitions that meet ``kept``; of several for one attribute, that with the lowest id."""
    rows = t.read("attr_definitions").filter(kept)
    columns = [c for c in rows.columns if c != "attr_cd"]
    first = rows.groupBy("attr_cd").agg(F.min_by(F.struct(*columns), F.col("attr_id")).alias("_first"))
    return t.hint(first.select("attr_cd", "_first.*"), "attr_definitions")


def attr_unpivot(feed: DataFrame, t: Tables, layout=PRODUCT_LAYOUT) -> DataFrame:
    """Wide to long: one row per non-blank mapped cell, with the attribute's data type."""
    defs = one_definition(t, F.col("is_active")).select("attr_cd", "data_type")
    return (
        attr_cells(feed, layout)
        .join(defs, "attr_cd", "left")
        .select(
            "file_id",
            "line_no",
            "column_name",
            "attr_cd",
            F.lit(1).cast("smallint").alias("attr_seq"),
            "data_type",
            "value",
        )
    )


def attr_first_wins(feed: DataFrame, layout=PRODUCT_LAYOUT, keep: tuple[str, ...] = ()) -> DataFrame:
    """When several cells feed one attribute, keep the earliest non-blank one.

    Cells of a record are all in one row, so the earliest non-blank cell per
    attribute is a ``coalesce`` in layout order: no window, no shuffle.
    ``keep`` names record columns carried onto every attribute row.
    """
    structs = []
    for attr in attributes(layout):
        rules = [r for r in layout if r.attr_cd == attr]
        chosen = F.coalesce(
            *[F.when(clean(r.column).isNotNull(), F.struct(F.lit(r.column).alias("column_name"), clean(r.column).alias("value"))) for r in rules]
        )
        structs.append(F.struct(F.lit(attr).alias("attr_cd"), chosen.alias("c")))
    return (
        feed.select("file_id", "line_no", *keep, F.inline(F.array(*structs)))
        .filter(F.col("c").isNotNull())
        .select("file_id", "line_no", *keep, "attr_cd", F.col("c.column_name").alias("column_name"), F.col("c.value").alias("value"))
    )


def attr_pairs(feed: DataFrame, layout=PRODUCT_LAYOUT, only_pairs: bool = False) -> DataFrame:
    """Each attribute's (source_id, source_label) from its cells by role.

    A pair gives both; a single cell is the label, except a code cell such as
    new_used_kbn, which is the id. Rows where both are blank are dropped.
    """
    structs = []
    for attr in attributes(layout):
        id_col, label_col = pair(attr, layout)
        if only_pairs and not (id_col and label_col):
            continue
        sid = clean(id_col) if id_col else F.lit(None).cast("string")
        slb = clean(label_col) if label_col else F.lit(None).cast("string")
        structs.append(
            F.struct(F.lit(attr).alias("attr_cd"), sid.alias("source_id"), slb.alias("source_label"))
        )
    return (
        feed.select("file_id", "line_no", F.inline(F.array(*structs)))
        .filter(F.col("source_id").isNotNull() | F.col("source_label").isNotNull())
    )


def staged_attributes(t: Tables, layout=PRODUCT_LAYOUT) -> DataFrame:
    """Staged attribute rows of accepted PRODUCT files: one per non-blank attribute."""
    feed = product_records(t, accepted_only=True)
    return attr_pairs(feed, layout).select(
        "file_id",
        "line_no",
        "attr_cd",
        F.lit(1).cast("smallint").alias("attr_seq"),
        "source_id",
        "source_label",
    )


def attr_unmapped_warn(t: Tables) -> DataFrame:
    """Staged attributes; those that no column rule of their company maps are graded WARN / MAP_NOT_FOUND.

    Their raw value (the label, else the id) is kept in ``source_id``, so later
    stages can still read it.
    """
    rules = t.read("column_rules").select(F.col("group_company_cd").alias("company_cd"), "attr_cd").distinct()
    rules = t.hint(rules.withColumn("_mapped", F.lit(True)), "column_rules")
    records = product_records(t, True)
    companies = t.listing(accepted_files(t, "PRODUCT").select("file_id", "company_cd"))
    j = attr_pairs(records).join(companies, "file_id").join(rules, ["company_cd", "attr_cd"], "left")
    unmapped = F.col("_mapped").isNull()
    return j.select(
        "file_id",
        "line_no",
        "attr_cd",
        "source_label",
        F.when(unmapped, F.coalesce("source_label", "source_id")).otherwise(F.col("source_id")).alias("source_id"),
        F.when(unmapped, F.lit("WARN")).alias("quality_status"),
        F.when(unmapped, F.lit(MAP_NOT_FOUND)).alias("reason"),
    )


# ---------------------------------------------------------------- events


def idem_key(file_id: Column | str = "file_id", line_no: Column | str = "line_no") -> Column:
    return F.concat_ws(":", F.col(file_id) if isinstance(file_id, str) else file_id, F.col(line_no) if isinstance(line_no, str) else line_no)


def event_stage(t: Tables) -> DataFrame:
    """Raw event cells routed to staging columns, blank as null, untrimmed."""
    ev = event_records(t, accepted_only=False)

    def keep(c: str) -> Column:
        return F.when(~is_blank(c), F.col(c))

    return ev.select(
        "file_id",
        "line_no",
        idem_key().alias("idem_key"),
        "source_company_cd",
        keep("product_cd").alias("product_cd_raw"),
        keep("store_id").alias("store_id_raw"),
        keep("event_ts").alias("event_ts_raw"),
        keep("event_kind").alias("event_kind_raw"),
        keep("qty").alias("qty_raw"),
    )


def quantity(c: Column | str) -> Column:
    """An event quantity: trimmed, commas removed, full-width digits folded, as decimal."""
    t = F.regexp_replace(fold_digits(clean(c)), ",", "")
    return F.when(t.rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), t).try_cast("decimal(18,4)")


def event_quantity_check(events: DataFrame) -> DataFrame:
    """Status per event record: first failure wins, else OK with the parsed quantity."""
    # The parsed quantity is a column of its own, so that it is worked out once for all that depends on it.
    events, q = events.withColumn("_quantity", quantity("qty")), F.col("_quantity")
    status = (
        F.when(is_blank("product_cd"), F.lit(MISSING_COLUMN))
        .when(is_blank("qty"), F.lit(MISSING_COLUMN))
        .when(q.isNull(), F.lit(PARSE_FAILED))
        .when(q < 0, F.lit(PARSE_FAILED))
        .otherwise(F.lit("OK"))
    )
    return events.withColumn("status", status).withColumn(
        "qty_num", F.when(F.col("status") == "OK", q)
    ).withColumn(
        "raw_fragment",
        F.when(is_blank("product_cd"), F.col("product_cd")).when(F.col("status") != "OK", F.col("qty")),
    ).drop("_quantity")


def staged_events(t: Tables) -> DataFrame:
    """Accepted event records passing the quantity check, trimmed, with idempotency keys."""
    # Trimmed before copies are dropped: what is worked out after that step reads finished cells.
    trimmed = t.with_frames(stock_event_feed=t.stock_event_feed.withColumns({c: clean(c) for c in EVENT_CELLS}))
    ev = event_quantity_check(event_records(trimmed, accepted_only=True)).filter(F.col("status") == "OK")
    return ev.select(
        "file_id",
        "line_no",
        idem_key().alias("idem_key"),
        "company_cd",
        "product_cd",
        "store_id",
        "store_nm",
        "new_used_kbn",
        F.col("event_ts").alias("event_ts_raw"),
        F.col("event_kind").alias("event_kind_raw"),
        F.col("qty").alias("qty_raw"),
        "qty_num",
        "modified_at",
    )


# ---------------------------------------------------------------- rejects and counts


def error_quarantine(t: Tables) -> DataFrame:
    """One error row per rejected file and per rejected record of an accepted file."""
    audit = file_audit(t)
    files = audit.filter(~F.col("accepted")).select(
        "file_id",
        F.lit("FILE").alias("step"),
        F.lit("file").alias("record_ref"),
        "error_cd",
        F.lit(None).cast("string").alias("raw_fragment"),
    )
    rows = (
        row_required_check(product_records(t, True))
        .filter(F.col("status") != "OK")
        .select(
            "file_id",
            F.lit("ROW").alias("step"),
            F.concat(F.lit("line:"), F.col("line_no")).alias("record_ref"),
            F.col("status").alias("error_cd"),
            F.lit(None).cast("string").alias("raw_fragment"),
        )
    )
    qty = (
        event_quantity_check(event_records(t, True))
        .filter(F.col("status") != "OK")
        .select(
            "file_id",
            F.lit("QTY").alias("step"),
            F.concat(F.lit("line:"), F.col("line_no")).alias("record_ref"),
            F.col("status").alias("error_cd"),
            "raw_fragment",
        )
    )
    out = files.unionByName(rows).unionByName(qty)
    return out.select(
        F.concat_ws(":", F.col("file_id").cast("string"), "step", "record_ref").alias("error_id"),
        "file_id",
        "step",
        "record_ref",
        "error_cd",
        "raw_fragment",
    )


def batch_audit_report(t: Tables) -> DataFrame:
    """Per file: records read, accepted and rejected, and the batch status.

    Each feed table is scanned once; the per-file counts are partial
    aggregates, so a file holding most records does not make a hot task.
    """
    audit = file_audit(t)
    prod = (
        row_required_check(t.product_feed)
        .groupBy("file_id", "line_no")
        .agg(F.max((F.col("status") != "OK").cast("int")).alias("_ng"))
    )
    ev = (
        event_quantity_check(t.stock_event_feed)
        .groupBy("file_id", "line_no")
        .agg(F.max((F.col("status") != "OK").cast("int")).alias("_ng"))
    )
    counts = (
        prod.unionByName(ev)
        .groupBy("file_id")
        .agg(F.count(F.lit(1)).alias("read"), F.sum("_ng").alias("ng_rows"))
    )
    j = audit.join(counts, "file_id", "left")
    read = F.coalesce(F.col("read"), F.lit(0)).cast("bigint")
    ng = F.when(~F.col("accepted"), read).otherwise(F.coalesce(F.col("ng_rows"), F.lit(0))).cast("bigint")
    status = (
        F.when(~F.col("accepted"), F.lit("FAILED"))
        .when(ng > 0, F.lit("PARTIAL"))
        .otherwise(F.lit("SUCCESS"))
    )
    return j.select("file_id", read.alias("read"), (read - ng).alias("ok"), ng.alias("ng"), status.alias("status"))
