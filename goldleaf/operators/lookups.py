"""Dictionary lookups: brands, categories, list items, companies and currency.

Each lookup first reduces its crosswalk to at most one row per join key (the
lowest ``map_id`` among active rows), so a lookup never adds rows, and then
joins it to the feed records with a size-checked broadcast. Feed rows are
never shuffled by a lookup.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from goldleaf.functions.text import clean, upper_invariant
from goldleaf.sources.tables import Tables

REF_NOT_FOUND = "REF_NOT_FOUND"
LIST_GROUP_NOT_FOUND = "LIST_GROUP_NOT_FOUND"

# List attributes resolved through the company crosswalk: (id cell, label cell).
LIST_ATTRIBUTES = {
    "NEW_USED_KBN": ("new_used_kbn", None),
    "GENDER": ("gender_1", "gender_2"),
    "PURCHASE_RANK": ("purchase_rank", "purchase_rank_nm"),
    "SALES_RANK": ("sales_rank", "sales_rank_nm"),
}


def _lowest(df: DataFrame, keys: list[str], order: str, cols: list[str]) -> DataFrame:
    """One row per key: the row with the lowest ``order`` value."""
    picked = df.groupBy(*keys).agg(
        F.min_by(F.struct(*[F.col(c) for c in cols]), F.col(order)).alias("_p")
    )
    return picked.select(*keys, *[F.col(f"_p.{c}").alias(c) for c in cols])


# ---------------------------------------------------------------- brands


def brand_dictionary(t: Tables) -> tuple[DataFrame, DataFrame]:
    """(by source id, by source name) lookups from company brand codes to brands.

    Only active crosswalk rows pointing at active brands take part; among
    duplicates the lowest ``map_id`` wins.
    """
    xw = t.small("brand_crosswalk").filter(F.col("is_active"))
    dim = t.small("brand_dim").filter(F.col("is_active")).select("g_brand_id", "g_brand_cd", "g_brand_nm")
    j = xw.join(dim, "g_brand_id")
    cols = ["map_id", "g_brand_id", "g_brand_cd", "g_brand_nm"]
    by_id = _lowest(j, ["group_company_cd", "source_brand_id"], "map_id", cols)
    by_nm = _lowest(
        j.filter(F.col("source_brand_nm").isNotNull()),
        ["group_company_cd", "source_brand_nm"],
        "map_id",
        cols,
    )
    return (
        t.hint(by_id, "brand_crosswalk", "brand_dim"),
        t.hint(by_nm, "brand_crosswalk", "brand_dim"),
    )


def resolve_brand(records: DataFrame, t: Tables, id_col: str = "brand_id", nm_col: str = "brand_nm") -> DataFrame:
    """Add ``g_brand_id``, ``g_brand_cd``, ``g_brand_nm`` and ``brand_hit``.

    The brand id cell is looked up by company; only when it is blank the
    brand name cell is looked up instead. Both compare exactly after trim.
    """
    by_id, by_nm = brand_dictionary(t)
    r = records.withColumn("_bid", clean(id_col)).withColumn("_bnm", clean(nm_col))
    a = by_id.select(
        F.col("group_company_cd").alias("_a_co"),
        F.col("source_brand_id").alias("_a_key"),
        F.struct("g_brand_id", "g_brand_cd", "g_brand_nm").alias("_a"),
    )
    b = by_nm.select(
        F.col("group_company_cd").alias("_b_co"),
        F.col("source_brand_nm").alias("_b_key"),
        F.struct("g_brand_id", "g_brand_cd", "g_brand_nm").alias("_b"),
    )
    r = r.join(a, (r.company_cd == a._a_co) & (r._bid == a._a_key), "left")
    r = r.join(b, (r.company_cd == b._b_co) & r._bid.isNull() & (r._bnm == b._b_key), "left")
    hit = F.when(F.col("_bid").isNotNull(), F.col("_a")).otherwise(F.col("_b"))
    return (
        r.withColumn("_hit", hit)
        .withColumn("g_brand_id", F.col("_hit.g_brand_id"))
        .withColumn("g_brand_cd", F.col("_hit.g_brand_cd"))
        .withColumn("g_brand_nm", F.col("_hit.g_brand_nm"))
        .withColumn("brand_present", F.col("_bid").isNotNull() | F.col("_bnm").isNotNull())
        .drop("_bid", "_bnm", "_a_co", "_a_key", "_a", "_b_co", "_b_key", "_b", "_hit")
    )


# ---------------------------------------------------------------- categories


def category_dictionary(t: Tables) -> dict[int, DataFrame]:
    """Per level, company category paths to canonical category ids.

    A crosswalk row maps the path down to its deepest non-null source id.
    The lowest ``map_id`` per path wins; its target counts only when it is an
    active category, otherwise the path resolves to null.
    """
    xw = t.small("category_crosswalk").filter(F.col("is_active"))
    level = (
        F.when(F.col("source_category_3_id").isNotNull(), F.lit(3))
        .when(F.col("source_category_2_id").isNotNull(), F.lit(2))
        .otherwise(F.lit(1))
    )
    xw = xw.withColumn("level", level).select(
        "group_company_cd",
        "level",
        upper_invariant("source_category_1_id").alias("k1"),
        upper_invariant("source_category_2_id").alias("k2"),
        upper_invariant("source_category_3_id").alias("k3"),
        "map_id",
        "g_category_id",
    )
    dim = t.small("category_dim").filter(F.col("is_active")).select(
        F.col("g_category_id").alias("_cid"), F.lit(True).alias("_active")
    )
    out = {}
    for n in (1, 2, 3):
        keys = ["group_company_cd"] + [f"k{i}" for i in range(1, n + 1)]
        lv = _lowest(xw.filter(F.col("level") == n), keys, "map_id", ["map_id", "g_category_id"])
        lv = lv.join(dim, lv.g_category_id == dim._cid, "left").select(
            *keys, F.when(F.col("_active"), F.col("g_category_id")).alias("g_category_id")
        )
        out[n] = t.hint(lv, "category_crosswalk", "category_dim")
    return out


def resolve_categories(records: DataFrame, t: Tables) -> DataFrame:
    """Add ``category_{1,2,3}_present`` and ``cat_{1,2,3}`` (canonical ids per level).

    A level is looked up when its trimmed id cell is not blank, by the path of
    trimmed ids down to that level, ignoring case.
    """
    lookups = category_dictionary(t)
    r = records
    for i in (1, 2, 3):
        r = r.withColumn(f"_k{i}", upper_invariant(clean(f"category_{i}_id")))
    for n in (1, 2, 3):
        lv = lookups[n]
        sel = [F.col("group_company_cd").alias(f"_c{n}_co")] + [
            F.col(f"k{i}").alias(f"_c{n}_k{i}") for i in range(1, n + 1)
        ] + [F.col("g_category_id").alias(f"cat_{n}")]
        lv = lv.select(*sel)
        cond = r.company_cd == lv[f"_c{n}_co"]
        for i in range(1, n + 1):
            cond = cond & (r[f"_k{i}"] == lv[f"_c{n}_k{i}"])
        cond = cond & r[f"_k{n}"].isNotNull()
        r = r.join(lv, cond, "left").drop(f"_c{n}_co", *[f"_c{n}_k{i}" for i in range(1, n + 1)])
    for n in (1, 2, 3):
        r = r.withColumn(f"category_{n}_present", F.col(f"_k{n}").isNotNull())
    return r.drop("_k1", "_k2", "_k3")


def leaf_category(donors: list[str]) -> tuple[Column, Column]:
    """(g_category_id, donor attribute) from the first donor level that resolved."""
    cols = [(d, F.col(f"cat_{int(d.rsplit('_', 1)[1])}")) for d in donors]
    value = F.coalesce(*[c for _, c in cols])
    donor = F.coalesce(*[F.when(c.isNotNull(), F.lit(d)) for d, c in cols])
    return value, donor


def category_donors(t: Tables, attr_cd: str = "CATEGORY_LEAF") -> list[str]:
    """Donor attributes of the active derive policy, in order (a tiny rule read)."""
    rows = (
        t.read("cleanse_policies")
        .filter(F.col("is_active") & (F.col("attr_cd") == attr_cd) & (F.col("matcher_kind") == "DERIVE_COALESCE"))
        .orderBy(F.when(F.col("step_no") == 0, 1).otherwise(0), "step_no", "policy_id")
        .select("derive_from_attr_cds")
        .limit(1)
        .collect()
    )
    if rows and rows[0][0]:
        return [d for d in rows[0][0] if d.startswith("CATEGORY_")]
    return ["CATEGORY_3", "CATEGORY_2", "CATEGORY_1"]


# ---------------------------------------------------------------- list items


def list_dictionary(t: Tables) -> DataFrame:
    """By company, group and key: for each kind of match the crosswalk row with the lowest map_id, with its item.

    A row matches by its mode: ID on the id, NAME on the label, BOTH on both,
    AUTO on the id when the record has one and on the label otherwise.
    """
    sid, snm = clean("source_attr_id"), clean("source_attr_nm")
    mode = F.upper("match_mode")
    items = t.small("list_items").filter(F.col("is_active")).select("g_list_item_id", "g_item_cd", "g_item_label", F.lit(True).alias("active"))
    rows = t.small("attr_crosswalk").filter(F.col("is_active")).join(items, "g_list_item_id", "left")
    hit = F.struct("map_id", F.col("g_item_cd").alias("item_cd"), F.col("g_item_label").alias("item_label"), F.coalesce("active", F.lit(False)).alias("active"))
    keys = F.array(
        F.when(mode == "ID", F.struct(F.lit("ID").alias("kind"), sid.alias("key"))).when(mode == "AUTO", F.struct(F.lit("AUTO_ID").alias("kind"), sid.alias("key"))),
        F.when(mode == "NAME", F.struct(F.lit("NAME").alias("kind"), snm.alias("key"))).when(mode == "AUTO", F.struct(F.lit("AUTO_NAME").alias("kind"), snm.alias("key"))),
        F.when(mode == "BOTH", F.struct(F.lit("BOTH").alias("kind"), F.concat_ws("\u0001", sid, snm).alias("key"))),
    )
    keyed = rows.select("group_company_cd", "g_list_group_cd", hit.alias("hit"), F.explode(keys).alias("m")).filter("m.key is not null")
    return keyed.groupBy("group_company_cd", "g_list_group_cd", F.col("m.key").alias("key")).agg(
        *[F.min_by("hit", F.when(F.col("m.kind") == kind, F.col("hit.map_id"))).alias(kind) for kind in ("ID", "AUTO_ID", "NAME", "AUTO_NAME", "BOTH")]
    )


def resolve_list(records: DataFrame, t: Tables, group: Column, id_value: Column, label_value: Column, prefix: str) -> DataFrame:
    """Resolve one list attribute: adds ``{prefix}_map_id``, ``_item_cd``, ``_item_label``, ``_grade``.

    Three broadcast joins, by id, by label and by both, then the lowest matching
    map_id; no shuffle of the feed rows.
    """
    d = t.hint(list_dictionary(t), "attr_crosswalk")
    r = records.withColumn("_lg", group).withColumn("_li", id_value).withColumn("_ll", label_value)
    r = r.withColumn("_lb", F.when(F.col("_li").isNotNull() & F.col("_ll").isNotNull(), F.concat_ws("\u0001", "_li", "_ll")))
    hits = []
    for i, (value, kinds) in enumerate({"_li": ("ID", "AUTO_ID"), "_ll": ("NAME", "AUTO_NAME"), "_lb": ("BOTH",)}.items()):
        found = d.select(F.col("group_company_cd").alias(f"_co{i}"), F.col("g_list_group_cd").alias(f"_g{i}"), F.col("key").alias(f"_k{i}"), *[F.col(k).alias(f"_{k}") for k in kinds])
        found = found.filter(F.coalesce(*[F.col(f"_{k}") for k in kinds]).isNotNull())
        r = r.join(found, (F.col("company_cd") == F.col(f"_co{i}")) & (F.col("_lg") == F.col(f"_g{i}")) & (F.col(value) == F.col(f"_k{i}")), "left").drop(f"_co{i}", f"_g{i}", f"_k{i}")
        hits += [F.when(F.col("_li").isNull(), F.col("_AUTO_NAME")) if k == "AUTO_NAME" else F.col(f"_{k}") for k in kinds]
    r = r.withColumn("_hit", F.array_min(F.array(*hits)))
    grade = F.when(F.col("_hit").isNull(), F.lit("NG")).when(~F.col("_hit.active"), F.lit("WARN")).otherwise(F.lit("OK"))
    return (
        r.withColumn(f"{prefix}_map_id", F.col("_hit.map_id"))
        .withColumn(f"{prefix}_item_cd", F.col("_hit.item_cd"))
        .withColumn(f"{prefix}_item_label", F.col("_hit.item_label"))
        .withColumn(f"{prefix}_grade", grade)
        .withColumn(f"{prefix}_reason", F.when(grade != "OK", F.lit(LIST_GROUP_NOT_FOUND)))
        .drop("_lg", "_li", "_ll", "_lb", "_hit", "_ID", "_AUTO_ID", "_NAME", "_AUTO_NAME", "_BOTH")
    )


# ---------------------------------------------------------------- companies


def resolve_company_code(records: DataFrame, t: Tables, code: Column, prefix: str) -> DataFrame:
    """Look a company code up among active companies (exact): adds ``{prefix}_cd`` and ``_id``.

    Of companies that share a code, the one with the lowest id counts.
    """
    first = F.min_by(F.struct("group_company_id", "default_currency_cd"), F.col("group_company_id")).alias("_first")
    comp = t.hint(t.read("companies").filter(F.col("is_active")).groupBy("group_company_cd").agg(first), "companies").select(
        F.col("group_company_cd").alias(f"{prefix}_cd"),
        F.col("_first.group_company_id").alias(f"{prefix}_id"),
        F.col("_first.default_currency_cd").alias(f"{prefix}_currency"),
    )
    r = records.withColumn(f"_{prefix}_key", code)
    return r.join(comp, r[f"_{prefix}_key"] == comp[f"{prefix}_cd"], "left").drop(f"_{prefix}_key")


def resolve_currency(records: DataFrame, t: Tables) -> DataFrame:
    """Add ``currency_cd`` and ``currency_grade`` from the file company's default currency."""
    r = resolve_company_code(records, t, F.col("company_cd"), "_cur")
    items = t.small("list_items").filter(F.col("is_active") & (F.col("g_list_group_cd") == "CURRENCY")).select(
        F.col("g_item_cd").alias("_ccd")
    ).distinct()
    r = r.join(items, upper_invariant(clean("_cur_currency")) == items._ccd, "left")
    return (
        r.withColumn("currency_cd", F.col("_ccd"))
        .withColumn("currency_grade", F.when(F.col("_ccd").isNull(), F.lit("NG")).otherwise(F.lit("OK")))
        .drop("_ccd", "_cur_cd", "_cur_id", "_cur_currency")
    )
