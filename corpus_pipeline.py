"""From raw documents to packed training sequences, stage by stage.

Each stage is a function of (spark, documents, folder of the input tables). All
but the last return the columns of documents; what a stage drops, later stages
never see. Results between stages are Parquet tables.
"""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm import language, mixing, near_duplicates, packing, quality
from goldleaf.llm.tables import read_table
from goldleaf.session import scratch_path

# Documents travel whole in one column, so no column of theirs can meet one that a stage adds.
ROW, DOCUMENT = "_row", "_document"


def packed(docs: DataFrame) -> DataFrame:
    """The documents' text, and all their other columns in one."""
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"])
    return docs.select(rest.alias(DOCUMENT), "text")


def restored(found: DataFrame, docs: DataFrame) -> DataFrame:
    """The columns of ``docs`` from what ``packed`` made of them."""
    return found.select(*[F.col("text") if c == "text" else F.col(f"{DOCUMENT}.`{c}`").alias(c) for c in docs.columns])


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents in a language that can be told; those without a letter go. A missing lang is filled in."""
    model = language.fit_languages(docs, language.default_pieces())
    found = language.identify_languages(packed(docs), model, keep=[DOCUMENT, "text"]).where(F.col("lang_pred") != language.UNKNOWN)
    lang = F.coalesce(f"{DOCUMENT}.lang", "lang_pred")
    return restored(found.withColumn(DOCUMENT, F.col(DOCUMENT).withField("lang", lang)), docs)


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the quality classifier accepts; all of them if no labelled document says what is good."""
    network = quality.fit_quality(docs, read_table(spark, folder, "labels"))
    if network is quality.UNTRAINED:
        return docs
    return restored(quality.score_quality(packed(docs), network, keep=[DOCUMENT, "text"]).where("predicted = 1"), docs)


def numbered(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """The documents, each in one column, stored with a number for each row: doc_id can be null or repeated."""
    path = scratch_path(spark, f"rows-{uuid4().hex}")
    docs.select(F.struct("*").alias(DOCUMENT), F.monotonically_increasing_id().alias(ROW)).write.parquet(path)
    return spark.read.parquet(path)


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One row of each group of near duplicates: the one with the smallest id, or any without id if none has one."""
    rows = numbered(spark, docs)
    groups = near_duplicates.near_duplicates(rows.select(ROW, f"{DOCUMENT}.text"), ROW).select(ROW, "component_id").join(rows.select(ROW, f"{DOCUMENT}.doc_id"), ROW)
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unknown"), "doc_id", ROW)).alias("first")
    return rows.join(groups.groupBy("component_id").agg(first).select(f"first.{ROW}"), ROW, "left_semi").select(f"{DOCUMENT}.*")


def mixed_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each source at its target share: documents are left out or repeated."""
    rows = numbered(spark, docs)
    used = rows.select(ROW, *[f"{DOCUMENT}.{c}" for c in ("doc_id", "text", "source")])
    copies = mixing.mix_sources(used, keep=[ROW]).where("copies > 0").select(ROW, "copies")
    return rows.join(copies, ROW).select(DOCUMENT, F.explode(F.sequence(F.lit(1), F.col("copies")))).select(f"{DOCUMENT}.*")


def packed_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Where each piece of each document lies in sequences of 1024 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("quality classifier", good_quality),
    ("near duplicates", one_of_each),
    ("source mixing", mixed_sources),
    ("packing", packed_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents.

    The tables between stages lie in a new folder below ``spark.checkpoint.dir``
    and stay there.
    """
    docs = read_table(spark, folder, "documents")
    work = scratch_path(spark, f"corpus-{uuid4().hex}")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = f"{work}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
