"""Reading the corpus tables, and passing texts through Arrow functions with other columns beside them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from uuid import uuid4

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from goldleaf.session import scratch_path

# What the text is called in the batches that map_texts hands out.
TEXT = "_text"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet``, by whatever file system Spark knows the path from."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def stored(table: DataFrame, name: str) -> DataFrame:
    """The table, written to the shared scratch folder and read again."""
    spark = table.sparkSession
    path = scratch_path(spark, f"{name}-{uuid4().hex}")
    table.write.parquet(path)
    return spark.read.parquet(path)


def map_texts(
    documents: DataFrame,
    keep: Sequence[str],
    function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    added: str,
    **extra: Column,
) -> DataFrame:
    """Columns ``keep`` and those that ``function`` adds; an added column replaces a kept one of its name.

    The function gets the kept columns, the text as TEXT, and each extra column
    with ``_`` before its name; it returns what with_columns makes of them.
    """
    new = StructType.fromDDL(added)
    kept = [c for c in keep if c not in new.names]
    asked = documents.select(*kept, F.col("text").alias(TEXT), *(c.alias(f"_{n}") for n, c in extra.items()))
    return asked.mapInArrow(function, StructType([*documents.select(*kept).schema, *new]))


def with_columns(batch: pa.RecordBatch, added: dict[str, pa.Array]) -> pa.RecordBatch:
    """The batch's columns before the text, and the added ones."""
    kept = batch.schema.names[: batch.schema.names.index(TEXT)]
    return pa.RecordBatch.from_arrays([*(batch.column(c) for c in kept), *added.values()], names=[*kept, *added])
