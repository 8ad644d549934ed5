"""Spark session settings and lineage cutting.

Jobs receive a ``SparkSession``; this module only builds one for local runs
and tests, and gives the checkpoint helpers that every multi-output stage
uses to cut lineage into the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Settings every goldleaf job relies on. ANSI mode stays on; parsers use try_*.
JOB_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Shift_JIS, windows-31j, EUC-JP and GBK feeds need the JVM's charsets.
    "spark.sql.legacy.javaCharsets": "true",
}


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "goldleaf") -> SparkSession:
    """A local session for tests and benchmarks, with the web UI off."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
    )
    for k, v in JOB_CONF.items():
        builder = builder.config(k, v)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    ensure_checkpoint_dir(spark)
    return spark


def apply_job_conf(spark: SparkSession) -> None:
    for k, v in JOB_CONF.items():
        spark.conf.set(k, v)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    The cluster's setting is always used when present. Only a local session
    without one gets a fresh private folder; executors on other machines could
    not read it, so a cluster without the setting is an error.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not sc.master.startswith("local"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="goldleaf-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def materialize(df: DataFrame) -> DataFrame:
    """Cut lineage with a reliable checkpoint in the shared checkpoint folder.

    Used where one stage feeds several outputs, or where row numbering must
    see exactly the same partitions twice.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def save(df: DataFrame) -> DataFrame:
    """Cut lineage with a Parquet table below the shared checkpoint folder.

    For tables of many rows: compressed columns take a small part of the space
    of a checkpoint. Rows come back in any order.
    """
    folder = scratch_path(df.sparkSession, f"table-{uuid.uuid4().hex}")
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def compiled_apart(column: Column) -> Column:
    """The column as it is, in a projection that Spark compiles by itself.

    Spark makes one method of a chain of joins and projections, and the JVM runs
    methods of more than 8000 bytes of code uncompiled, many times slower. A
    projection with a higher-order function is left out of the chain and split
    into small methods. Meant for one cheap column of a projection that does much.
    """
    return F.get(F.transform(F.array(column), lambda value: value), F.lit(0))


def scratch_path(spark: SparkSession, name: str) -> str:
    """A folder below the shared checkpoint folder for tables a job writes itself."""
    base = ensure_checkpoint_dir(spark)
    return os.path.join(base, "goldleaf", name)
