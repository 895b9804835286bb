"""Session settings the library relies on, and where it keeps its files.

Every timestamp in the warehouse is zoneless wall time read as UTC, so the session
time zone must be UTC. Adaptive query execution re-plans joins and partition counts
at run time and splits skewed join partitions.

Rows of a few ids take little space in a shuffle and many times that in a task's hash tables
and sorts. Shuffles therefore start in many partitions, which are joined only up to a small size.
A task that deals rows out to so many partitions holds them in memory, so files are read in small
parts too.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

SESSION_DEFAULTS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.initialPartitionNum": "1000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16m",
    "spark.sql.files.maxPartitionBytes": "16m",
}


def configure(spark: SparkSession) -> SparkSession:
    """Apply the settings the warehouse's semantics depend on (UTC wall time, AQE)."""
    for key, value in SESSION_DEFAULTS.items():
        spark.conf.set(key, value)
    return spark


def warehouse_root(spark: SparkSession) -> str:
    """The shared folder where published tables live: the session's warehouse dir."""
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder used to cut lineage with ``DataFrame.checkpoint``.

    The cluster names it in ``spark.checkpoint.dir``. When the session has none, one
    is placed under the warehouse folder, which is shared storage on a cluster.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = warehouse_root(spark) + "/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured
