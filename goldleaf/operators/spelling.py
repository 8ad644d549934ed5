"""Joining spellings that are a few edits apart, without comparing all pairs.

A name is cut into one segment more than the edits allowed. Whatever the edits,
one segment stays as it is and moves by no more places than there are edits. So
names and labels meet in an equi-join on (name length, segment number, segment),
and only those pairs are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SEGMENTS = "array<struct<size:int,number:int,part:string>>"


def _segment(size: Column, number: Column, pieces: int) -> tuple[Column, Column]:
    """(start from 1, length) of a segment of a name of ``size`` characters; the last ones are longer by one if it does not divide."""
    short = F.floor(size / pieces).cast("int")
    first_long = F.lit(pieces) - F.pmod(size, F.lit(pieces))
    longer = F.greatest(number - first_long, F.lit(0))
    return (number * short + longer + 1).cast("int"), short + (number >= first_long).cast("int")


def name_segments(name: Column, edits: int) -> Column:
    size = F.length(name)

    def segment(number: Column) -> Column:
        start, length = _segment(size, number, edits + 1)
        return F.struct(size.alias("size"), number.alias("number"), name.substr(start, length).alias("part"))

    return F.transform(F.sequence(F.lit(0), F.lit(edits)), segment).cast(SEGMENTS)


def label_segments(label: Column, edits: int) -> Column:
    """What a label could share with a name within the edits: for each length and segment, the parts at nearby places."""
    length = F.length(label)

    def of_size(size: Column) -> Column:
        def of_segment(number: Column) -> Column:
            start, width = _segment(size, number, edits + 1)
            first = F.greatest(start - edits, F.lit(1))
            last = F.greatest(F.least(start + edits, length - width + 1), first)
            return F.transform(F.sequence(first, last), lambda at: F.struct(size.alias("size"), number.alias("number"), label.substr(at, width).alias("part")))

        return F.flatten(F.transform(F.sequence(F.lit(0), F.lit(edits)), of_segment))

    return F.array_distinct(F.flatten(F.transform(F.sequence(F.greatest(length - edits, F.lit(0)), length + edits), of_size)).cast(SEGMENTS))


def near_spellings(labels: DataFrame, names: DataFrame, edits: int) -> DataFrame:
    """(label, id, distance) of every label and name at most ``edits`` edits apart.

    ``labels`` has distinct values in ``label``; ``names`` has ``id`` and
    ``name``. Null spellings match nothing.
    """
    asked = labels.select("label", F.explode(label_segments(F.col("label"), edits)).alias("segment"))
    known = names.select("id", "name", F.explode(name_segments(F.col("name"), edits)).alias("segment"))
    pairs = asked.join(known, "segment").select("label", "id", "name").distinct()
    near = pairs.withColumn("distance", F.levenshtein("label", "name", edits)).filter("distance >= 0")
    return near.groupBy("label", "id").agg(F.min("distance").alias("distance"))
