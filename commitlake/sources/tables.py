"""Reading the input tables and resolving shared working folders."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

BRONZE = "raw_events"
ARCHIVE = "archive_lines"
OLDER = "older_events"
PRIOR_CONTRIBUTIONS = "prior_contributions"


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table stored as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(table_path(data_dir, name))


def read_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """The bronze table, spread over ``spark.commitlake.parsePartitions`` partitions if set.

    Parsing JSON is CPU-bound, and a Parquet file is split by row group. Where a
    table has few large row groups, the setting lets more cores parse, at the
    price of a shuffle of the raw text. By default rows stay where they are read.
    """
    df = read_table(spark, data_dir, BRONZE)
    partitions = spark.conf.get("spark.commitlake.parsePartitions", None)
    return df.repartition(int(partitions)) if partitions else df


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Work tables and lineage cuts go there so any executor can read them after
    another one is lost. A local session that names no folder gets a fresh
    local one; a cluster without a shared folder is an error, since each
    executor would write to its own disk.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local") or sc.master.startswith("local-cluster"):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        configured = tempfile.mkdtemp(prefix="commitlake-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared folder for one run's outputs."""
    base = shared_dir(spark)
    return f"{base.rstrip('/')}/commitlake/{purpose}-{uuid.uuid4().hex}"


SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def store_once(df: DataFrame, purpose: str) -> DataFrame:
    """Write rows that several later steps read to the shared folder, and read them back.

    Later steps prune columns on reading and survive lost executors. The
    stored rows replace the shuffle files that made them, which are removed.
    """
    spark = df.sparkSession
    path = fresh_work_dir(spark, purpose)
    before = spark.conf.get(SHUFFLE_CLEANUP, None)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP)
        else:
            spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)
