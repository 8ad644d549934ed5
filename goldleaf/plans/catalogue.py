"""The group's catalogue: master products with names, category path, price, stock and images."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.text import clean
from goldleaf.operators import audit
from goldleaf.operators.events import cleansed_events
from goldleaf.operators.ingest import product_records
from goldleaf.operators.lookups import resolve_currency
from goldleaf.plans.jobs import open_tables
from goldleaf.plans.master import IDENTITY, ProductRun, keyed, order_key
from goldleaf.sources.tables import Tables


def category_names(t: Tables) -> DataFrame:
    """(g_category_id, category_path): the names from the topmost ancestor down."""
    names = t.read("category_dim").groupBy(F.col("g_category_id").alias("node")).agg(F.min("g_category_nm").alias("name"))
    steps = audit.category_paths(t.read("category_dim")).select("g_category_id", F.posexplode("path").alias("at", "node")).join(names, "node")
    path = F.sort_array(F.collect_set(F.struct("at", "name")))
    return t.hint(steps.groupBy("g_category_id").agg(path.alias("path")).select("g_category_id", F.col("path.name").alias("category_path")), "category_dim")


def last_images(t: Tables) -> DataFrame:
    """(identity, images): the image names of each product's last record that has any."""
    names = F.filter(F.transform(F.split("image_list", "`"), clean), lambda n: n.isNotNull())
    records = keyed(product_records(t, True)).filter("source_product_cd is not null").select(*IDENTITY, order_key().alias("ord"), names.alias("images"))
    return records.filter(F.size("images") > 0).groupBy(*IDENTITY).agg(F.max_by("images", "ord").alias("images"))


def catalogue_export(spark: SparkSession, root: str) -> DataFrame:
    """Every master product with brand name, category path, price, currency, stock on hand and images."""
    t = open_tables(spark, root)
    brands = t.hint(t.read("brand_dim").groupBy("g_brand_id").agg(F.min("g_brand_nm").alias("brand_nm")), "brand_dim")
    companies = t.read("companies").select(F.col("group_company_cd").alias("company_cd")).distinct()
    currencies = t.hint(resolve_currency(companies, t).select("company_cd", "currency_cd"), "companies")
    stock = cleansed_events(t).groupBy("company_cd", F.col("product_cd").alias("source_product_cd")).agg(F.sum("signed_qty").alias("stock"))
    master = ProductRun(t).master().join(stock, IDENTITY, "left").join(last_images(t), IDENTITY, "left")
    return master.join(brands, "g_brand_id", "left").join(category_names(t), "g_category_id", "left").join(currencies, "company_cd", "left").select(
        F.col("company_cd").alias("group_company_cd"), "source_product_cd", "brand_nm", "category_path", "display_price_incl_tax", "currency_cd",
        F.coalesce("stock", F.lit(0)).cast("decimal(38,4)").alias("stock"), F.coalesce("images", F.array().cast("array<string>")).alias("images"),
    )
