"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from goldleaf.session import materialize


def components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b): the smallest id that it reaches.

    Every id starts as its own label. In each round the labels at both ends of
    a link take the smaller one, and every id takes its label's label, so a
    chain shortens by half or more in a round. Rounds end when both ends of
    every link agree. All links are looked at in every round, since ends that
    agree can part again when one of them finds a smaller label.
    """
    links = materialize(links.select("a", "b").where("a <> b").distinct())
    labels = materialize(links.select(F.col("a").alias("id")).union(links.select("b")).distinct().withColumn("label", F.col("id")))
    while True:
        left, right = labels.toDF("a", "la"), labels.toDF("b", "lb")
        open_links = materialize(links.join(left, "a").join(right, "b").where("la <> lb"))
        if open_links.isEmpty():
            return labels.withColumnRenamed("label", "component")
        smaller = open_links.select(
            F.explode(F.array(*(F.struct(F.col(x).alias("id"), F.least("la", "lb").alias("offer")) for x in ("a", "b", "la", "lb")))).alias("o")
        ).select("o.*")
        offers = smaller.groupBy("id").agg(F.min("offer").alias("offer"))
        hooked = materialize(labels.join(offers, "id", "left").select("id", F.least("label", "offer").alias("label")))
        above = hooked.toDF("label", "next")
        labels = materialize(hooked.join(above, "label").select("id", F.col("next").alias("label")))
