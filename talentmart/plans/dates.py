"""Posting counts over calendar time and the parts of each posting time.

Posting times are zoneless wall times read as UTC. Year filters are written as
timestamp ranges so they reach the Parquet scan as pushed filters.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.functions import at_fixed_offset, time_text, truncate
from talentmart.sources.tables import Sources, distinct_postings

TS = "job_posted_date"


def monthly_postings(src: Sources, title: str = "Data Engineer") -> DataFrame:
    """One title's postings counted by calendar year and month number."""
    posts = distinct_postings(src.jobs.filter(F.col("job_title_short") == F.lit(title))
                              .select("job_id", TS))
    return (posts.groupBy(F.year(TS).alias("job_posted_year"),
                          F.month(TS).alias("job_posted_month"))
            .agg(F.count(F.lit(1)).alias("job_count")))


def monthly_trend(src: Sources, title: str = "Data Engineer", year: int = 2024) -> DataFrame:
    """One title's postings per month (as the month's first day) within one year."""
    start, end = dt.datetime(year, 1, 1), dt.datetime(year + 1, 1, 1)
    ts = F.col(TS)
    posts = distinct_postings(
        src.jobs.filter((F.col("job_title_short") == F.lit(title))
                        & (ts >= F.lit(start).cast("timestamp_ntz"))
                        & (ts < F.lit(end).cast("timestamp_ntz")))
        .select("job_id", TS))
    return (posts.groupBy(F.trunc(F.to_date(TS), "month").alias("job_posted_month"))
            .agg(F.count(F.lit(1)).alias("job_count")))


def posting_hours(src: Sources, location: str = "New York, NY", offset: int = -5) -> DataFrame:
    """Postings at one location counted by local hour of day at a fixed UTC offset."""
    posts = distinct_postings(src.jobs.filter(F.col("job_location") == F.lit(location))
                              .select("job_id", TS))
    return (posts.groupBy(F.hour(at_fixed_offset(TS, offset)).alias("job_posted_hour"))
            .agg(F.count(F.lit(1)).alias("job_count")))


def posting_date_parts(src: Sources, offset: int = -5) -> DataFrame:
    """Each posting time as date, time text, fixed-offset local time and truncations."""
    posts = distinct_postings(src.jobs.select("job_id", TS))
    return posts.select(
        "job_id", TS,
        F.to_date(TS).alias("posted_day"),
        time_text(TS).alias("posted_time"),
        at_fixed_offset(TS, offset).alias("posted_est"),
        *[truncate(unit, TS).alias(f"truncated_{unit}")
          for unit in ("year", "quarter", "month", "week", "day", "hour")])


_POSTS = "(SELECT DISTINCT * FROM job_postings_fact)"

MONTHLY_POSTINGS_SQL = f"""
SELECT CAST(year(job_posted_date) AS INTEGER) AS job_posted_year,
       CAST(month(job_posted_date) AS INTEGER) AS job_posted_month,
       CAST(count(*) AS BIGINT) AS job_count
FROM {_POSTS} WHERE job_title_short = 'Data Engineer' GROUP BY 1, 2
"""

MONTHLY_TREND_SQL = f"""
SELECT CAST(date_trunc('month', job_posted_date) AS DATE) AS job_posted_month,
       CAST(count(*) AS BIGINT) AS job_count
FROM {_POSTS} WHERE job_title_short = 'Data Engineer' AND year(job_posted_date) = 2024
GROUP BY 1
"""

POSTING_HOURS_SQL = f"""
SELECT CAST(hour(job_posted_date - INTERVAL 5 HOUR) AS INTEGER) AS job_posted_hour,
       CAST(count(*) AS BIGINT) AS job_count
FROM {_POSTS} WHERE job_location = 'New York, NY' GROUP BY 1
"""

POSTING_DATE_PARTS_SQL = f"""
SELECT job_id, job_posted_date, CAST(job_posted_date AS DATE) AS posted_day,
       strftime(job_posted_date, '%H:%M:%S') AS posted_time,
       job_posted_date - INTERVAL 5 HOUR AS posted_est,
       date_trunc('year', job_posted_date)::TIMESTAMP AS truncated_year,
       date_trunc('quarter', job_posted_date)::TIMESTAMP AS truncated_quarter,
       date_trunc('month', job_posted_date)::TIMESTAMP AS truncated_month,
       date_trunc('week', job_posted_date)::TIMESTAMP AS truncated_week,
       date_trunc('day', job_posted_date)::TIMESTAMP AS truncated_day,
       date_trunc('hour', job_posted_date)::TIMESTAMP AS truncated_hour
FROM {_POSTS}
"""
