"""Spellings resolved through the synonym table, and suggestions for values that no crosswalk resolves."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.text import clean
from goldleaf.operators.lookups import LIST_ATTRIBUTES
from goldleaf.operators.matching import fold_label
from goldleaf.operators.spelling import near_spellings
from goldleaf.plans.jobs import open_tables
from goldleaf.plans.stored import crosswalk_gap_report
from goldleaf.session import materialize
from goldleaf.sources.tables import Tables

# How many edits a suggested brand name may be away.
EDITS = 2


def targets(t: Tables) -> DataFrame:
    """(attr_cd, target_id, code, name) of everything a spelling can stand for: active brands and list items."""
    brands = t.read("brand_dim").filter("is_active").select(F.lit("BRAND").alias("attr_cd"), F.col("g_brand_id").alias("target_id"), "g_brand_cd", "g_brand_nm")
    items = t.read("list_items").filter("is_active").select("g_list_group_cd", "g_list_item_id", "g_item_cd", "g_item_label")
    return brands.union(items).toDF("attr_cd", "target_id", "code", "name")


def synonyms_by_spelling(t: Tables) -> DataFrame:
    """Per attribute and folded spelling: the surest target (then the lowest id), its weight, and how many targets share it.

    Inactive synonyms and those whose target does not exist or is inactive do
    not count.
    """
    rows = t.read("synonyms").filter("is_active").select(fold_label("variant").alias("spelling"), "weight_hint", "g_brand_id", "g_list_item_id")
    brand = F.when(F.col("g_brand_id").isNotNull(), F.struct(F.lit(True).alias("is_brand"), F.col("g_brand_id").alias("id")))
    item = F.when(F.col("g_list_item_id").isNotNull(), F.struct(F.lit(False).alias("is_brand"), F.col("g_list_item_id").alias("id")))
    named = rows.select("spelling", "weight_hint", F.explode(F.array_compact(F.array(brand, item))).alias("to"))
    known = t.hint(targets(t), "brand_dim", "list_items")
    named = named.join(known, (F.col("to.id") == F.col("target_id")) & (F.col("to.is_brand") == (F.col("attr_cd") == "BRAND")))
    best = F.max_by(F.struct("target_id", "code", "weight_hint"), F.struct("weight_hint", -F.col("target_id")))
    found = named.groupBy("attr_cd", "spelling").agg(best.alias("best"), F.countDistinct("target_id").alias("candidates"))
    return t.hint(found.select("attr_cd", "spelling", "best.*", "candidates"), "synonyms")


def synonym_match(spark: SparkSession, root: str) -> DataFrame:
    """Brand and list labels of every record matched through the weighted synonyms; ``candidates`` above 1 marks an ambiguous spelling."""
    t = open_tables(spark, root)
    cells = {"BRAND": "brand_nm", **{attr: label for attr, (_, label) in LIST_ATTRIBUTES.items() if label}}
    labels = F.array(*[F.struct(F.lit(attr).alias("attr_cd"), clean(cell).alias("label")) for attr, cell in cells.items()])
    rows = t.product_feed.select("file_id", "line_no", F.inline(labels)).filter("label is not null").withColumn("spelling", fold_label("label"))
    return rows.join(synonyms_by_spelling(t), ["attr_cd", "spelling"], "left").select(
        "file_id", "line_no", "attr_cd", "label", F.col("target_id").alias("entry_id"), F.col("code").alias("entry_cd"), F.col("weight_hint").cast("decimal(4,2)").alias("weight"), "candidates"
    )


def nearest_brands(labels: DataFrame, t: Tables, edits: int = EDITS) -> DataFrame:
    """(spelling, target_id, candidates): the brand name nearest to each distinct spelling, if within the edits."""
    names = t.read("brand_dim").filter("is_active").select(F.col("g_brand_id").alias("id"), fold_label("g_brand_nm").alias("name"))
    near = near_spellings(labels.select(F.col("spelling").alias("label")).distinct(), names, edits).groupBy("label", "distance").agg(F.min("id").alias("target_id"), F.count("*").alias("candidates"))
    return near.groupBy(F.col("label").alias("spelling")).agg(F.min_by(F.struct("target_id", "candidates"), "distance").alias("near")).select("spelling", "near.*")


def crosswalk_suggestions(spark: SparkSession, root: str) -> DataFrame:
    """A canonical brand or list item for each source value that no crosswalk resolves, where one suggests itself."""
    t = open_tables(spark, root)
    gaps = crosswalk_gap_report(spark, root).filter(F.col("attr_cd").isin("BRAND", *LIST_ATTRIBUTES))
    gaps = materialize(gaps.select("company_cd", "attr_cd", "source_id", "source_label", "records").withColumn("spelling", fold_label(F.coalesce("source_label", "source_id"))))
    known = gaps.join(synonyms_by_spelling(t).select("attr_cd", "spelling", F.struct("target_id", "candidates").alias("synonym")), ["attr_cd", "spelling"], "left")
    near = nearest_brands(gaps.filter("attr_cd = 'BRAND'"), t).select(F.lit("BRAND").alias("attr_cd"), "spelling", F.struct("target_id", "candidates").alias("edit"))
    found = known.join(near, ["attr_cd", "spelling"], "left").withColumn("chosen", F.coalesce("synonym", "edit"))
    method = F.when(F.col("synonym").isNotNull(), "SYNONYM").when(F.col("edit").isNotNull(), "EDIT")
    return found.select(
        "company_cd", "attr_cd", "source_id", "source_label", method.alias("method"), "chosen.target_id", F.coalesce("chosen.candidates", F.lit(0)).cast("bigint").alias("candidates"), "records"
    )
