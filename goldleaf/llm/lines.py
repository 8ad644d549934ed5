"""Removing lines that many documents share, such as menus, notices and footers.

Every line is numbered and reduced to two hashes of its normalised text. Counting
the documents of each hash is an aggregation that Spark combines inside each
task, so a line found everywhere costs one row a task. Its occurrences are then
looked up: lines above a share of all occurrences, of which there can only be a
bounded number, in a broadcast table, all others in a join. What comes back to
a document is the numbers of the lines to drop.
"""

from __future__ import annotations


from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from goldleaf.llm.tables import read_table, stored

LEAST_CHARACTERS = 10
LEAST_DOCUMENTS = 2
BLANK = " \t\n\x0b\f\r"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# A line with more than this share of all lines is looked up in a broadcast table, which so has at most 100,000 rows.
COMMON_SHARE = 1e-5


def lines_of(text: Column) -> Column:
    """A text's lines as an array; a null or empty text has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def folded(text: Column) -> Column:
    """A-Z in lower case, every other letter as it is."""
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, UPPER, UPPER.lower()))


def dropped_lines(documents: DataFrame, id_column: str, least_documents: int, least_characters: int) -> DataFrame:
    """(id, version, gone): the numbers of the lines to drop, for each text that has any.

    ``version`` is a hash of the text, which tells rows of one id apart.
    """
    version = F.xxhash64("text")
    key = F.btrim(F.col("line"), F.lit(BLANK))
    lines = (
        documents.select(F.col(id_column).alias("id"), version.alias("version"), F.posexplode(lines_of(folded(F.col("text")))).alias("at", "line"))
        .withColumn("line", key)
        .where(F.char_length("line") >= least_characters)
        .select("id", "version", "at", F.xxhash64("line").alias("one"), F.xxhash64(F.lit(1), "line").alias("two"))
    )
    lines = stored(lines, "lines")
    # Rows of one document count once; rows without an id count as one document, the last.
    if least_documents == 2:
        documents_of = F.lit(1) + (F.min("id") < F.max("id")).cast("int")
        known = lines.groupBy("one", "two").agg(
            F.count("*").alias("n"), F.min("id").alias("first"), F.coalesce(documents_of, F.lit(0)).alias("docs"), F.max(F.col("id").isNull()).alias("unknown")
        )
    else:
        each = lines.groupBy("one", "two", "id").agg(F.count("*").alias("n"))
        known = each.groupBy("one", "two").agg(
            F.sum("n").alias("n"), F.min("id").alias("first"), F.count("id").alias("docs"), F.max(F.col("id").isNull()).alias("unknown")
        )
    shared = stored(known.where(F.col("docs") + F.col("unknown").cast("int") >= least_documents).select("one", "two", "n", "first"), "shared-lines")
    common = F.col("n") > COMMON_SHARE * lines.count()
    most, others = F.broadcast(shared.where(common).drop("n")), shared.where(~common).drop("n")
    elsewhere = ~F.col("id").eqNullSafe(F.col("first"))
    rare = lines.join(most, ["one", "two"], "left_anti").join(others, ["one", "two"])
    gone = lines.join(most, ["one", "two"]).unionByName(rare).where(elsewhere)
    return gone.groupBy("id", "version").agg(F.collect_set("at").alias("gone"))


def drop_shared_lines(
    documents: DataFrame, least_documents: int = LEAST_DOCUMENTS, least_characters: int = LEAST_CHARACTERS, id_column: str = "doc_id"
) -> DataFrame:
    """(id, kept, n_lines, n_dropped) of every document; ``kept`` is the text without shared lines.

    Lines end at a line feed. They are the same if they are equal without white
    space at both ends and with A-Z in lower case. One of at least
    ``least_characters`` characters that at least ``least_documents`` documents
    hold stays only in the document with the smallest id, with all its repeats.
    A null or empty text is one empty line and stays empty. Repeated rows of one
    id are one document and stay repeated; rows without an id are one document,
    after all others. Other columns are left out.
    """
    gone = dropped_lines(documents, id_column, least_documents, least_characters)
    texts = documents.select(F.col(id_column).alias("_id"), "text", F.xxhash64("text").alias("_version"))
    found = texts.join(gone, F.col("_id").eqNullSafe(F.col("id")) & (F.col("_version") == F.col("version")), "left")
    lines = lines_of(F.col("text"))
    left = F.array_sort(F.array_except(F.sequence(F.lit(0), F.size("lines") - 1), F.col("gone")))
    kept = F.when(F.col("gone").isNull(), F.coalesce("text", F.lit(""))).otherwise(
        F.array_join(F.transform(left, lambda at: F.get("lines", at)), "\n")
    )
    return found.withColumn("lines", lines).select(
        F.col("_id").alias(id_column), kept.alias("kept"), F.size("lines").cast("long").alias("n_lines"), F.coalesce(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped")
    )


def document_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the lines they share: line counts and a digest of what is left."""
    found = drop_shared_lines(read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
