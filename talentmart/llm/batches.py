"""How many texts Spark hands to Python at a time."""

from __future__ import annotations

from pyspark.sql import SparkSession

TEXTS_AT_ONCE = 512


def bound_batches(spark: SparkSession, rows: int = TEXTS_AT_ONCE) -> None:
    """Have the session pass at most ``rows`` rows to Python in one Arrow batch.

    Spark's default of 10,000 rows suits numbers. With whole texts, a batch of that size is
    held several times over by the executor and its Python workers. A smaller limit that the
    session already has stays.
    """
    key = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(key)) <= rows:
        spark.conf.set(key, rows)
