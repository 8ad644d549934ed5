"""Reading the landed tables and the rule dictionaries.

``Tables`` opens each table of a folder lazily as a Parquet scan, so Catalyst
prunes columns and pushes filters into the scan. Dictionaries and rule tables
are small by nature; ``Tables.small`` gives them a broadcast hint only after
counting them against a row bound, and otherwise leaves the join strategy to
the planner (sort-merge or adaptive broadcast).
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Row bound under which a rule or dictionary table is broadcast. Their rows are short, below 500 bytes.
BROADCAST_MAX_ROWS = 500_000

FEED_TABLES = ("feed_files", "product_feed", "stock_event_feed")
RULE_TABLES = (
    "companies",
    "brand_dim",
    "brand_crosswalk",
    "category_dim",
    "category_crosswalk",
    "list_items",
    "attr_crosswalk",
    "attr_definitions",
    "cleanse_policies",
)


# Columns that identify one record of a feed table.
RECORD_KEYS = {"product_feed": ("file_id", "line_no"), "stock_event_feed": ("file_id", "line_no")}


# A feed of at least so many splits is left as it is on any cluster.
SPREAD_SPLITS = 32


def spread(scan: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """A feed of a few splits, spread over more tasks.

    Parquet splits a file only at row-group bounds, so a feed written as a few
    large row groups reads as a few tasks, and every record-level stage after
    it (the attribute unpivot multiplies rows by the number of attributes)
    would run on those tasks alone. Such a feed is small, and hash-partitioning
    it on the record key costs little; it gives the same partitions when a task
    is retried. A large landing folder gets no shuffle. Filters and column
    pruning reach the scan either way.
    """
    tasks = min(SPREAD_SPLITS, scan.sparkSession.sparkContext.defaultParallelism)
    if scan.rdd.getNumPartitions() >= tasks:
        return scan
    return scan.repartition(tasks, *keys)


class Tables:
    """The tables of one landing folder, read as ``<root>/<name>.parquet``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self._frames: dict[str, DataFrame] = {}
        self._bounded: dict[str, bool] = {}

    def with_frames(self, **frames: DataFrame) -> "Tables":
        """The same folder with some tables replaced by given DataFrames.

        Incremental runs use this to run the batch operators over one
        micro-batch of the file listing or of the feed.
        """
        other = Tables(self.spark, self.root)
        other._frames.update(self._frames)
        other._frames.update(frames)
        other._bounded.update(self._bounded)
        return other

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def read(self, name: str) -> DataFrame:
        if name not in self._frames:
            path = self.path(name)
            if name in RECORD_KEYS:
                self._frames[name] = spread(self.spark.read.parquet(path), RECORD_KEYS[name])
            else:
                self._frames[name] = self.spark.read.parquet(path)
        return self._frames[name]

    def optional(self, name: str) -> DataFrame | None:
        """A table that a folder need not have; None if it is missing."""
        try:
            return self.read(name)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def __getattr__(self, name: str) -> DataFrame:
        if name in FEED_TABLES or name in RULE_TABLES:
            return self.read(name)
        raise AttributeError(name)

    def is_small(self, *names: str) -> bool:
        """True when every named table is within the broadcast row bound.

        Counting a Parquet table reads only file footers.
        """
        for name in names:
            if name not in self._bounded:
                self._bounded[name] = self.read(name).count() <= BROADCAST_MAX_ROWS
        return all(self._bounded[n] for n in names)

    def small(self, name: str) -> DataFrame:
        """A rule table, broadcast-hinted when its row count is within the bound."""
        df = self.read(name)
        return F.broadcast(df) if self.is_small(name) else df

    def hint(self, derived: DataFrame, *sources: str) -> DataFrame:
        """Broadcast-hint a lookup derived from rule tables no larger than its sources."""
        return F.broadcast(derived) if self.is_small(*sources) else derived

    def bounded(self, derived: DataFrame) -> DataFrame:
        """Broadcast-hint a lookup after counting its own rows, for one that can outgrow its sources."""
        return F.broadcast(derived) if derived.count() <= BROADCAST_MAX_ROWS else derived

    def listing(self, derived: DataFrame) -> DataFrame:
        """Broadcast-hint rows derived from the file listing for a join with feed records.

        The listing holds one row per landed file, so even a very large
        landing folder gives a listing far smaller than its records; its row
        count is still checked. The hint also keeps adaptive planning from
        broadcasting the feed side when a small feed is joined.
        """
        return self.hint(derived, "feed_files")

    @cached_property
    def files(self) -> DataFrame:
        """One row per file listing (listing duplicates are identical copies)."""
        return self.read("feed_files").dropDuplicates(["file_id"])

