"""The product and model masters built from accepted product files.

Records of accepted PRODUCT files are applied in (file modification time,
file path, line) order. Every record is resolved once (brand, category,
price, list codes) in a single pipelined pass of broadcast lookups; the
masters then come from per-identity aggregates (``min_by`` / ``max_by``,
which aggregate partially before the shuffle, so a hot identity does not
make a hot task) and from the ordered helpers in ``operators.sequence``.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from goldleaf.functions.text import clean, product_code
from goldleaf.functions.values import master_price, number_grade, parse_number, parse_timestamp, price_overflows
from goldleaf.operators.ingest import product_records
from goldleaf.operators.lookups import (
    category_donors,
    leaf_category,
    resolve_brand,
    resolve_categories,
    resolve_currency,
    resolve_list,
)
from goldleaf.operators.sequence import carry_forward, dense_number
from goldleaf.session import materialize
from goldleaf.sources.layout import cells_of
from goldleaf.sources.tables import Tables

FIXED_COL_UPDATE_FAILED = "FIXED_COL_UPDATE_FAILED"
UPSERT_KEY_MISSING = "UPSERT_KEY_MISSING"
G_PRODUCT_CD_BASE = 10**12

IDENTITY = ["company_cd", "source_product_cd"]
MODEL = ["company_cd", "source_product_management_cd"]
MASTER_COLUMNS = ["g_brand_id", "g_category_id", "display_price_incl_tax"]
# What the masters need of a resolved record.
RESOLVED_COLUMNS = [
    "file_id", "line_no", *IDENTITY, "source_product_management_cd", "modified_at", "file_path", "g_brand_id",
    "leaf_category_id", "price", "price_overflow", "value_num", "nu_item_cd", "catalog_desc",
]
# Master column and the resolved record column it takes its value from.
MASTER_SOURCES = {"g_brand_id": "g_brand_id", "g_category_id": "leaf_category_id", "display_price_incl_tax": "price"}


def merge_partials(partials: DataFrame) -> DataFrame:
    """Merge identity summaries of several record sets into one per identity.

    The earliest ``first`` wins; each column keeps the value whose order key
    is latest among the non-null ones. The merge is associative, so summaries
    may be merged in any grouping.
    """
    return partials.groupBy(*IDENTITY).agg(
        F.min_by("first", F.col("first.ord")).alias("first"),
        *[F.max_by(c, F.when(F.col(f"{c}.v").isNotNull(), F.col(f"{c}.ord"))).alias(c) for c in MASTER_COLUMNS],
    )


def master_from_partials(partials: DataFrame) -> DataFrame:
    """Product master rows from merged identity summaries; rejected identities are absent."""
    return partials.filter(~F.col("first.rejected")).select(
        *IDENTITY, *[F.col(f"{c}.v").alias(c) for c in MASTER_COLUMNS]
    )


def number_identities(keys: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Identity map rows for the keys not in ``existing``, numbered on from its highest id."""
    start = 0
    if existing is not None:
        keys = keys.join(existing.select(*IDENTITY), IDENTITY, "left_anti")
        start = existing.agg(F.coalesce(F.max("g_product_id"), F.lit(0))).first()[0]
    numbered = dense_number(keys, IDENTITY, "g_product_id", start_after=start)
    return numbered.select(
        *IDENTITY,
        "g_product_id",
        (F.col("g_product_id") + F.lit(G_PRODUCT_CD_BASE)).cast("string").alias("g_product_cd"),
        F.lit("AUTO").alias("ident_kind"),
        F.lit(1).cast("decimal(5,2)").alias("confidence"),
        F.lit(True).alias("is_primary"),
    )


def order_key() -> F.Column:
    """Apply order of a record as one sortable value."""
    return F.struct(F.col("modified_at"), F.col("file_path"), F.col("line_no"))


def last_non_null(c: str, order: str = "ord") -> F.Column:
    """Aggregate: the value of ``c`` in the latest row (by ``order``) where it is not null."""
    return F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order)))


def keyed(records: DataFrame) -> DataFrame:
    """Records with their product and model keys (trimmed; product digits folded)."""
    return records.withColumn("source_product_cd", product_code("product_cd")).withColumn(
        "source_product_management_cd", clean("product_management_cd")
    )


def resolve_record_values(records: DataFrame, t: Tables) -> DataFrame:
    """Brand, leaf category, price and new/used code of every record, in one pass."""
    r = resolve_brand(records, t)
    r = resolve_categories(r, t)
    leaf, donor = leaf_category(category_donors(t))
    value_num, price_grade, _ = number_grade("display_price_incl_tax")
    r = (
        r.withColumn("leaf_category_id", leaf)
        .withColumn("leaf_donor", donor)
        .withColumn("value_num", value_num)
        .withColumn("price", master_price(F.col("value_num")))
        .withColumn("price_overflow", price_overflows(F.col("value_num")))
    )
    r = resolve_list(r, t, F.lit("NEW_USED_KBN"), clean("new_used_kbn"), F.lit(None).cast("string"), "nu")
    return r


class ProductRun:
    """One full run over a landing folder's tables: the product-side results."""

    def __init__(self, t: Tables, persist: bool = False):
        """``persist`` stores the resolved records once for jobs that derive several
        outputs from them: their keys and values, without the feed's text cells."""
        self.t = t
        self.persist = persist

    # ------------------------------------------------------------ records

    @cached_property
    def records(self) -> DataFrame:
        """Keyed records of accepted PRODUCT files with their resolved values."""
        rec = resolve_record_values(keyed(product_records(self.t, True)), self.t)
        return materialize(rec.select(*RESOLVED_COLUMNS)) if self.persist else rec

    @cached_property
    def keyed_records(self) -> DataFrame:
        """Records with a product key (blank product codes are skipped)."""
        return self.records.filter(F.col("source_product_cd").isNotNull()).withColumn("ord", order_key())

    @cached_property
    def firsts(self) -> DataFrame:
        """Per identity, the first record's values, and whether the identity is rejected."""
        first = F.min_by(
            F.struct(
                "file_id",
                "line_no",
                "modified_at",
                "leaf_category_id",
                "g_brand_id",
                "price",
                "price_overflow",
                "nu_item_cd",
            ),
            F.col("ord"),
        )
        agg = self.keyed_records.groupBy(*IDENTITY).agg(first.alias("f"))
        rejected = F.col("f.leaf_category_id").isNull() | F.col("f.price_overflow")
        return agg.select(*IDENTITY, "f", rejected.alias("rejected"))

    # ------------------------------------------------------------ product master

    def identity_partials(self) -> DataFrame:
        """Per identity, a mergeable summary of its records.

        ``first`` is the earliest record's order key and rejection flag; each
        master column keeps its latest non-null value with that value's order
        key. Summaries of disjoint record sets merge with ``merge_partials``
        into the summary of their union, so the master can be kept
        incrementally, batch by batch.
        """
        rec = self.keyed_records
        return rec.groupBy(*IDENTITY).agg(
            F.min_by(
                F.struct(
                    F.col("ord").alias("ord"),
                    (F.col("leaf_category_id").isNull() | F.col("price_overflow")).alias("rejected"),
                    F.coalesce(F.col("nu_item_cd"), F.lit("NEW_USED_UNKNOWN")).alias("new_used_kbn_cd"),
                ),
                F.col("ord"),
            ).alias("first"),
            *[
                F.max_by(F.struct(F.col("ord").alias("ord"), F.col(src).alias("v")), F.when(F.col(src).isNotNull(), F.col("ord"))).alias(dst)
                for dst, src in MASTER_SOURCES.items()
            ],
        )

    def master(self) -> DataFrame:
        """The product master: per identity, each column's last non-null value."""
        return master_from_partials(self.identity_partials())

    def product_insert(self) -> DataFrame:
        """Insert rows for new identities from their first record, or NG rejects."""
        f = self.firsts
        ok = ~F.col("rejected")
        return f.select(
            *IDENTITY,
            F.when(ok, F.lit("OK")).otherwise(F.lit("NG")).alias("status"),
            F.when(ok, F.lit(1)).alias("unit_no"),
            F.when(ok, F.col("f.g_brand_id")).alias("g_brand_id"),
            F.when(ok, F.col("f.leaf_category_id")).alias("g_category_id"),
            F.when(ok, F.col("f.price")).alias("display_price_incl_tax"),
            F.when(ok, F.coalesce(F.col("f.nu_item_cd"), F.lit("NEW_USED_UNKNOWN"))).alias("new_used_kbn_cd"),
            F.when(ok, F.lit("PRODUCT_UNKNOWN")).alias("product_status_cd"),
            F.when(ok, F.lit("STOCK_UNKNOWN")).alias("stock_existence_cd"),
            F.when(ok, F.lit("SALE_UNKNOWN")).alias("sale_status_cd"),
            F.when(~ok, F.lit(FIXED_COL_UPDATE_FAILED)).alias("error_cd"),
            F.col("f.file_id").alias("first_file_id"),
        )

    def identities(self, existing: DataFrame | None = None) -> DataFrame:
        """Dense ids for accepted identities, in (company, code) order, after existing ids."""
        return number_identities(self.firsts.filter(~F.col("rejected")).select(*IDENTITY), existing)

    def update_diff(self) -> DataFrame:
        """Each later record of a known product against the state the previous one left."""
        rec = self.keyed_records.select(
            "file_id", "line_no", *IDENTITY, "ord",
            F.col("g_brand_id"), F.col("leaf_category_id").alias("g_category_id"),
            F.col("price").alias("display_price_incl_tax"), F.lit(1).alias("_seen"),
        )
        ok = self.firsts.filter(~F.col("rejected")).select(*IDENTITY)
        rec = rec.join(ok, IDENTITY, "left_semi")
        prev = carry_forward(rec, IDENTITY, ["ord"], MASTER_COLUMNS + ["_seen"])
        later = prev.filter(F.col("prev__seen").isNotNull())
        diffs = [
            F.when(F.col(c).isNotNull() & ~F.col(c).eqNullSafe(F.col(f"prev_{c}")), F.lit(c))
            for c in MASTER_COLUMNS
        ]
        changed = F.array_compact(F.array(*diffs))
        return later.select(
            "file_id",
            "line_no",
            *IDENTITY,
            F.when(F.size(changed) > 0, F.lit("UPDATE")).otherwise(F.lit("SKIP")).alias("action"),
            changed.alias("changed"),
        )

    def price_changes(self) -> DataFrame:
        """Every change of a product's parsed price across its records."""
        rec = self.keyed_records.select("file_id", "line_no", *IDENTITY, "ord", "value_num")
        prev = carry_forward(rec, IDENTITY, ["ord"], ["value_num"])
        return prev.filter(
            F.col("value_num").isNotNull()
            & F.col("prev_value_num").isNotNull()
            & (F.col("value_num") != F.col("prev_value_num"))
        ).select(
            "file_id",
            "line_no",
            *IDENTITY,
            F.col("prev_value_num").alias("old_price"),
            F.col("value_num").alias("new_price"),
        )

    # ------------------------------------------------------------ models

    @cached_property
    def model_records(self) -> DataFrame:
        return self.keyed_records.filter(F.col("source_product_management_cd").isNotNull()).withColumn(
            "description_text", clean("catalog_desc")
        )

    def model_master(self) -> DataFrame:
        """Per (company, model): values of the model's last record, founder and product count."""
        m = self.model_records
        last = F.max_by(F.struct("g_brand_id", "leaf_category_id", "description_text"), F.col("ord"))
        agg = m.groupBy(*MODEL).agg(
            last.alias("l"),
            F.min_by("source_product_cd", F.col("ord")).alias("founding_product_cd"),
            F.countDistinct("source_product_cd").alias("product_count"),
        )
        return agg.select(
            *MODEL,
            F.col("l.g_brand_id").alias("g_brand_id"),
            F.col("l.leaf_category_id").alias("g_category_id"),
            F.col("l.description_text").alias("description_text"),
            "founding_product_cd",
            "product_count",
        )

    def model_merge(self) -> DataFrame:
        """Per file and model: INSERT when new, UPDATE when the last record's values changed, else SKIP."""
        m = self.model_records
        per_file = m.groupBy("file_id", "modified_at", "file_path", *MODEL).agg(
            F.max_by(F.struct("g_brand_id", "leaf_category_id", "description_text"), F.col("line_no")).alias("v")
        )
        # one row per file that carries the model, so this window is bounded by file count
        w = Window.partitionBy(*MODEL).orderBy("modified_at", "file_path", "file_id")
        prev = per_file.withColumn("pv", F.lag("v").over(w)).withColumn(
            "is_new", F.row_number().over(w) == 1
        )
        action = (
            F.when(F.col("is_new"), F.lit("INSERT"))
            .when(~F.col("v").eqNullSafe(F.col("pv")), F.lit("UPDATE"))
            .otherwise(F.lit("SKIP"))
        )
        return prev.select("file_id", *MODEL, action.alias("action"))

    def provenance_overlay(self) -> DataFrame:
        """Per model, provenance keys overlaid in record order, newer values winning."""
        m = self.model_records.withColumn("desc_from", F.when(F.col("description_text").isNotNull(), F.col("file_path")))
        agg = m.groupBy(*MODEL).agg(
            F.max_by("file_path", F.col("ord")).alias("file"),
            F.max_by(F.col("line_no").cast("string"), F.col("ord")).alias("line"),
            F.max_by("desc_from", F.when(F.col("desc_from").isNotNull(), F.col("ord"))).alias("desc_from"),
        )
        entries = F.array(
            F.struct(F.lit("file").alias("k"), F.col("file").alias("v")),
            F.struct(F.lit("line").alias("k"), F.col("line").alias("v")),
            F.struct(F.lit("desc_from").alias("k"), F.col("desc_from").alias("v")),
        )
        kept = F.filter(entries, lambda e: e["v"].isNotNull())
        return agg.select(*MODEL, F.map_from_entries(kept).alias("provenance"))


# Master columns whose value is resolved, with the expression; others take their attribute's own value.
RESOLVED_TARGETS = {
    "source_product_cd": "source_product_cd",
    "source_product_management_cd": "source_product_management_cd",
    "g_brand_id": "g_brand_id",
    "g_category_id": "leaf_category_id",
    "display_price_incl_tax": "price",
    "new_used_kbn_cd": "if(nu_grade = 'OK', nu_item_cd, null)",
    "currency_cd": "currency_cd",
}


def own_value(attr_cd: str, data_type: str) -> F.Column:
    """An attribute's first non-blank cell, as the type of its definition."""
    cells = [clean(r.column) for r in cells_of(attr_cd)]
    value = F.coalesce(*cells) if cells else F.lit(None).cast("string")
    if data_type.upper() == "NUM":
        return master_price(parse_number(value))
    return parse_timestamp(value) if data_type.upper() in ("DATE", "TIMESTAMPTZ") else value


def golden_pivot_rows(t: Tables) -> DataFrame:
    """Promoted attributes of every keyed record as master columns.

    The columns are those that active definitions name as their target, in
    display order, so a new definition row adds a column.
    """
    rec = keyed(product_records(t, accepted_only=False)).filter(F.col("source_product_cd").isNotNull())
    rec = resolve_currency(resolve_record_values(rec, t), t)
    promoted = t.read("attr_definitions").filter("is_active and is_golden_product and target_column is not null").orderBy("attr_sort_no", "attr_id")
    columns = {}
    for d in promoted.select("target_column", "attr_cd", "data_type").collect():
        resolved = RESOLVED_TARGETS.get(d.target_column)
        columns.setdefault(d.target_column, F.expr(resolved) if resolved else own_value(d.attr_cd, d.data_type))
    return rec.select("file_id", "line_no", *[value.alias(name) for name, value in columns.items()])


__all__ = ["ProductRun", "golden_pivot_rows", "parse_number", "UPSERT_KEY_MISSING"]
