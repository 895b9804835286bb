"""Places in a global or per-group order, for any number of rows and ties.

Rows are first reduced to one count per value, so ties cost one row. The values are cut into
ranges, and each range only needs to know how many rows lie in the ranges before it. No task
ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentmart.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's number in the low 33 bits


def counted_values(df: DataFrame, value: str, group: str | None = None, descending: bool = False) -> DataFrame:
    """One row per distinct value (and group) with its place in the order.

    Columns: ``group`` if given, ``value``, ``rows`` that have the value, rows ``before`` it and
    the ``total`` of the group. NULL values take no part; a NULL group is a group of its own.
    ``before + 1`` is the value's rank with gaps.
    """
    checkpoint_dir(df.sparkSession)
    keys = [F.col(group).alias("_group")] if group else [F.lit(0).alias("_group")]
    counts = df.where(F.col(value).isNotNull()).groupBy(*keys, F.col(value).alias("_value")).agg(F.count("*").alias("rows"))
    order = [F.col("_group"), F.col("_value").desc() if descending else F.col("_value")]
    # Stored, so that the ranges stay as they are if a task runs again.
    ranged = (counts.repartitionByRange(*order).sortWithinPartitions(*order)
              .withColumn("_range", F.shiftright(F.monotonically_increasing_id(), _ROW_BITS)).checkpoint())
    # One row per range and group: as many as there are ranges and groups together.
    sums = ranged.groupBy("_group", "_range").agg(F.sum("rows").alias("_sum"))
    own, earlier = Window.partitionBy("_group"), Window.partitionBy("_group").orderBy("_range")
    sums = sums.select(F.col("_group").alias("_g"), F.col("_range").alias("_r"), F.sum("_sum").over(own).alias("total"),
                       (F.sum("_sum").over(earlier) - F.col("_sum")).alias("_offset"))
    within = Window.partitionBy("_group", "_range").orderBy(order[1])
    placed = ranged.withColumn("_upto", F.sum("rows").over(within)).join(
        sums, F.col("_group").eqNullSafe(F.col("_g")) & (F.col("_range") == F.col("_r")))
    return placed.select(*([F.col("_group").alias(group)] if group else []), F.col("_value").alias(value), "rows",
                         (F.col("_offset") + F.col("_upto") - F.col("rows")).alias("before"), "total")


def exact_medians(df: DataFrame, value: str, group: str | None = None, name: str = "median") -> DataFrame:
    """The exact median of the non-NULL values, as ``median`` gives it, in fixed memory.

    One row per group that has a value; one row, NULL if there is no value, without ``group``. Spark's
    own ``median`` keeps all distinct values of a group in one task; this does not.
    """
    placed = counted_values(df, value, group)
    middle = [F.floor((F.col("total") - 1) / 2), F.floor(F.col("total") / 2)]
    hits = [(F.col("before") <= m) & (m < F.col("before") + F.col("rows")) for m in middle]
    halves = [F.max(F.when(hit, F.col(value))) for hit in hits]
    return placed.where(hits[0] | hits[1]).groupBy(*([group] if group else [])).agg(((halves[0] + halves[1]) / 2).alias(name))


def first_rows(df: DataFrame, order: list[Column], k: int, number: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order``, numbered from 1.

    Every task keeps its own first ``k`` rows and only those are brought together, whatever
    ``k`` is. ``order`` must leave no ties.
    """
    return df.orderBy(*order).limit(k).withColumn(number, F.row_number().over(Window.orderBy(*order)))
