"""Ordered window computations that stay distributed when a key is hot.

A window over one title, or over one large company, would put every row of that
key in one task. These operators split the order into day buckets: each bucket is
computed in its own task, and a small per-bucket table (one row per key and day,
bounded by the calendar rather than by the data) carries the totals or boundary
values across buckets.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def running_totals(df: DataFrame, ts: str, value: str,
                   sum_col: str = "running_sum", count_col: str = "running_count") -> DataFrame:
    """Add the sum and count of ``value`` over all rows at or before each row's ``ts``.

    Order is ``ts`` ascending with NULL last; rows with equal ``ts`` (or both NULL)
    are peers and share one value, as a RANGE frame from the start to the current
    row gives. ``value`` must be non-NULL on every row.

    Rows are first reduced to one (sum, count) per distinct timestamp, so a timestamp
    shared by many rows costs one row. Timestamps are accumulated within their day,
    days are accumulated in a table of at most one row per calendar day, and the day
    offset is added back.
    """
    per_ts = (df.groupBy(ts)
              .agg(F.sum(value).alias("_ts_sum"), F.count(F.lit(1)).alias("_ts_n"))
              .withColumn("_day", F.to_date(F.col(ts))))
    per_day = per_ts.groupBy("_day").agg(F.sum("_ts_sum").alias("_d_sum"), F.sum("_ts_n").alias("_d_n"))
    within_day = Window.partitionBy("_day").orderBy(F.col(ts).asc_nulls_last())
    per_ts = per_ts.select(
        ts, "_day",
        F.sum("_ts_sum").over(within_day).alias("_in_sum"),
        F.sum("_ts_n").over(within_day).alias("_in_n"))
    before = Window.orderBy(F.col("_day").asc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    # One row per calendar day (plus one for undated rows): small by construction.
    day_offsets = per_day.select(
        "_day",
        F.coalesce(F.sum("_d_sum").over(before), F.lit(0.0)).alias("_off_sum"),
        F.coalesce(F.sum("_d_n").over(before), F.lit(0)).alias("_off_n"))
    totals = (per_ts.join(F.broadcast(day_offsets),
                          per_ts["_day"].eqNullSafe(day_offsets["_day"]))
              .select(F.col(ts).alias("_ts_key"),
                      (F.col("_off_sum") + F.col("_in_sum")).alias(sum_col),
                      (F.col("_off_n") + F.col("_in_n")).alias(count_col)))
    return (df.join(totals, df[ts].eqNullSafe(totals["_ts_key"]))
            .drop("_ts_key"))


def company_neighbour(df: DataFrame, part: str, ts: str, tiebreak: str, value: str,
                      out: str, direction: str = "previous") -> DataFrame:
    """Add the ``value`` of the previous or next row within ``part``.

    Order within ``part`` is ``ts`` ascending with NULL last, then ``tiebreak``
    ascending; NULL ``part`` is a group of its own. ``value`` must be non-NULL.

    Rows are windowed per (part, day of ts), so one large ``part`` is spread over
    many tasks. The first (or last) row of a day takes its neighbour from the
    nearest non-empty day of the same ``part``, found in a per-day table.
    """
    if direction not in ("previous", "next"):
        raise ValueError("direction must be 'previous' or 'next'")
    rows = df.withColumn("_day", F.to_date(F.col(ts)))
    in_day = Window.partitionBy(part, "_day").orderBy(F.col(ts).asc_nulls_last(),
                                                      F.col(tiebreak).asc())
    step = F.lag if direction == "previous" else F.lead
    rows = rows.withColumn("_in_day", step(F.col(value)).over(in_day))
    order_key = F.struct(F.col(ts), F.col(tiebreak))
    edge = (F.max_by(value, order_key) if direction == "previous"
            else F.min_by(value, order_key))
    # At most one row per (part, calendar day): bounded by the calendar per part.
    days = rows.groupBy(part, "_day").agg(edge.alias("_edge"))
    across = Window.partitionBy(part).orderBy(F.col("_day").asc_nulls_last())
    days = days.select(F.col(part).alias("_p"), F.col("_day").alias("_d"),
                       step(F.col("_edge")).over(across).alias("_from_other_day"))
    joined = rows.join(days, rows[part].eqNullSafe(days["_p"])
                       & rows["_day"].eqNullSafe(days["_d"]), "left")
    return (joined.withColumn(out, F.coalesce(F.col("_in_day"), F.col("_from_other_day")))
            .drop("_p", "_d", "_day", "_in_day", "_from_other_day"))
