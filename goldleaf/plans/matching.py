"""Matching jobs: folded, fuzzy, substring and cascaded matches, colour tokens,
multi-value cells and image lists.

Every matcher works on product feed rows against small dictionaries with
equi-joins on derived keys or with expressions built from rule rows; none
pairs every record with every dictionary entry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.text import clean
from goldleaf.operators import matching
from goldleaf.operators.ingest import product_records
from goldleaf.plans.jobs import open_tables

GRADE_NG = "NG"


def normalized_match(spark: SparkSession, root: str) -> DataFrame:
    """Brand labels matched to canonical brands after width and case folding."""
    t = open_tables(spark, root)
    return matching.normalized_match(t.product_feed, t)


def fuzzy_match(spark: SparkSession, root: str) -> DataFrame:
    """Misspelt brand labels matched to the closest canonical brand within one edit."""
    t = open_tables(spark, root)
    return matching.fuzzy_match(t.product_feed, t)


def substring_match(spark: SparkSession, root: str) -> DataFrame:
    """Material list items whose labels occur inside each free-text material cell."""
    t = open_tables(spark, root)
    return matching.substring_match(t.product_feed, t)


def matcher_cascade(spark: SparkSession, root: str) -> DataFrame:
    """Brand policies tried in step order; the first that finds a brand wins."""
    t = open_tables(spark, root)
    return matching.matcher_cascade(product_records(t, accepted_only=False), t)


def token_route(spark: SparkSession, root: str) -> DataFrame:
    """Run-together colour text split into dictionary tokens, with the unmatched rest."""
    t = open_tables(spark, root)
    out = matching.token_route(product_records(t, accepted_only=False), t)
    return out.select("file_id", "line_no", "token_seq", "g_item_cd", "unmatched", "grade")


def multi_value_split(spark: SparkSession, root: str) -> DataFrame:
    """Material cells split on '/' into numbered values."""
    feed = open_tables(spark, root).product_feed
    return matching.split_values(feed, "material", "/", "attr_seq", "value")


def product_images(spark: SparkSession, root: str) -> DataFrame:
    """Back-quote-separated image lists expanded into numbered image rows."""
    feed = open_tables(spark, root).product_feed
    return matching.split_values(feed, "image_list", "`", "image_seq", "file_name")


def material_values(spark: SparkSession, root: str) -> DataFrame:
    """Material values graded against the file company's MATERIAL crosswalk by label.

    No crosswalk row is NG; a row whose item is missing or inactive is WARN;
    otherwise OK.
    """
    t = open_tables(spark, root)
    rec = product_records(t, accepted_only=False)
    values = matching.split_values(rec.select("file_id", "line_no", "material", "company_cd"), "material", "/", "attr_seq", "value")
    values = values.join(rec.select("file_id", "line_no", "company_cd"), ["file_id", "line_no"])
    xw = t.small("attr_crosswalk").filter(F.col("is_active") & (F.col("g_list_group_cd") == "MATERIAL"))
    xw = xw.groupBy("group_company_cd", "source_attr_nm").agg(F.min_by("g_list_item_id", F.col("map_id")).alias("_item"))
    xw = t.hint(xw, "attr_crosswalk")
    items = t.small("list_items").filter(F.col("is_active")).select(F.col("g_list_item_id").alias("_iid"))
    j = values.join(xw, (values.company_cd == xw.group_company_cd) & (values.value == xw.source_attr_nm), "left")
    j = j.join(items, j._item == items._iid, "left")
    grade = (
        F.when(F.col("group_company_cd").isNull(), F.lit(GRADE_NG))
        .when(F.col("_iid").isNull(), F.lit("WARN"))
        .otherwise(F.lit("OK"))
    )
    return j.select("file_id", "line_no", "attr_seq", "value", grade.alias("grade"))


def single_value_reconcile(spark: SparkSession, root: str) -> DataFrame:
    """One material value elected per record; the other usable values demoted to WARN."""
    return matching.single_value_reconcile(material_values(spark, root))
