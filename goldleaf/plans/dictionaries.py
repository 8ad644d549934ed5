"""Rule and dictionary jobs: catalogues, rule versions, audits and the category tree.

Dictionaries, crosswalks and rule tables are small, fixed-size tables. The
one job here that reads growing data, ``category_product_counts``, reduces
the product master to one row per category before walking the tree.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from goldleaf.operators import audit
from goldleaf.plans.jobs import master_build_run, open_tables
from goldleaf.sources.tables import FEED_TABLES, RULE_TABLES


def attr_catalog(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Active attribute definitions with their promotion flags, in display order."""
    return audit.attr_catalog(open_tables(spark, root).attr_definitions, k)


def latest_rule_set(spark: SparkSession, root: str) -> DataFrame:
    """The most recently released active rule version."""
    return audit.latest_rule_set(open_tables(spark, root).cleanse_policies)


def rule_version_stamp(spark: SparkSession, root: str) -> DataFrame:
    """Each policy stamped with the rule version it belongs to."""
    return audit.rule_version_stamp(open_tables(spark, root).cleanse_policies)


def rules_scan_active(spark: SparkSession, root: str, company_cd: str = "C01") -> DataFrame:
    """Active crosswalk rows of one company across the brand, category and list crosswalks."""
    return audit.rules_scan_active(open_tables(spark, root), company_cd)


def dictionary_dedupe(spark: SparkSession, root: str) -> DataFrame:
    """One canonical brand per code, with the number of repeats of the code."""
    return audit.dictionary_dedupe(open_tables(spark, root).brand_dim)


def attr_map_pick(spark: SparkSession, root: str) -> DataFrame:
    """Per company and source brand key, the crosswalk row that wins among duplicates."""
    return audit.attr_map_pick(open_tables(spark, root).brand_crosswalk)


def dictionary_integrity_audit(spark: SparkSession, root: str) -> DataFrame:
    """Duplicate keys and dangling references in dictionaries and crosswalks."""
    return audit.dictionary_integrity_audit(open_tables(spark, root))


def category_paths(spark: SparkSession, root: str) -> DataFrame:
    """Every category's ancestor path from the root down, and whether the walk broke."""
    return audit.category_paths(open_tables(spark, root).category_dim)


def category_product_counts(spark: SparkSession, root: str) -> DataFrame:
    """Master products per category, directly and rolled up to every ancestor."""
    products = master_build_run(spark, root)
    return audit.category_product_counts(products, category_paths(spark, root))


def table_counts(spark: SparkSession, root: str) -> DataFrame:
    """Row counts of every feed and rule table, duplicates included."""
    return audit.table_counts(open_tables(spark, root), [*FEED_TABLES, *RULE_TABLES])
