"""The product attribute master built from cleansed values: what was graded NG stays out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.functions.values import master_price
from goldleaf.operators import ingest
from goldleaf.plans.attributes import SLOTS, AttributeMasters
from goldleaf.plans.cleansing import cleanse_records
from goldleaf.plans.jobs import open_tables
from goldleaf.plans.master import IDENTITY
from goldleaf.plans.stored import attribute_state
from goldleaf.session import save
from goldleaf.sources.tables import Tables


def graded_values(cleansed: DataFrame, t: Tables) -> DataFrame:
    """Cleansed rows that may enter the attribute master, in its value slots: graded OK or WARN, of golden attributes.

    A text attribute without a value keeps its source label, else its source id.
    """
    defs = ingest.one_definition(t, F.col("is_active") & F.col("is_golden_eav")).select(
        "attr_cd", (F.upper("data_type") == "TEXT").alias("_is_text"), F.col("product_unit_cd").alias("unit_cd")
    )
    text = F.coalesce("value_text", F.when(F.col("_is_text"), F.coalesce("source_label", "source_id")))
    return cleansed.filter(F.col("quality_status").isin("OK", "WARN")).join(defs, "attr_cd").select(
        "file_id", "line_no", "attr_cd", "attr_seq", text.alias("value_text"), master_price(F.col("value_num")).alias("value_num"),
        "value_date", "value_cd", "unit_cd", F.col("quality_status").alias("grade"),
    )


def graded_attr_master(spark: SparkSession, root: str) -> DataFrame:
    """Every product's current and retired cleansed attribute values, with their grade and the file behind each."""
    t = open_tables(spark, root)
    # Stored first: a filter on the grades would otherwise work every grade out a second time.
    values = graded_values(save(cleanse_records(t)), t)
    return attribute_state(AttributeMasters(t).product_batches(), values, IDENTITY, kept=(*SLOTS, "grade"))
