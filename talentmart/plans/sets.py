"""Set operations between the 2023 and 2024 postings.

Each year is the bag of its distinct postings projected to every column except
job_id and job_posted_date. Spark's set operators compare whole rows with NULL equal
to NULL and run as shuffled aggregations on the row, so no task needs a whole year.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.operators.rows import repeat_rows
from talentmart.schemas import FACT_COLUMNS
from talentmart.sources.tables import Sources, distinct_postings

YEAR_COLUMNS = [c for c in FACT_COLUMNS if c not in ("job_id", "job_posted_date")]


def postings_of_year(src: Sources, year: int) -> DataFrame:
    """Distinct postings of one calendar year, without job_id and job_posted_date."""
    ts = F.col("job_posted_date")
    start = F.lit(dt.datetime(year, 1, 1)).cast("timestamp_ntz")
    end = F.lit(dt.datetime(year + 1, 1, 1)).cast("timestamp_ntz")
    return distinct_postings(src.jobs.filter((ts >= start) & (ts < end))).select(YEAR_COLUMNS)


def _years(src: Sources, first: int, second: int) -> tuple[DataFrame, DataFrame]:
    return postings_of_year(src, first), postings_of_year(src, second)


def union_all_years(src: Sources, first: int = 2023, second: int = 2024) -> DataFrame:
    a, b = _years(src, first, second)
    return a.unionAll(b)


def union_years(src: Sources, first: int = 2023, second: int = 2024) -> DataFrame:
    a, b = _years(src, first, second)
    return a.union(b).distinct()


def except_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Rows of ``a`` minus rows of ``b`` copy for copy: max(m - n, 0) copies of each.

    Each row is counted once per side in a single shuffled aggregation (+1 for
    ``a``, -1 for ``b``, NULLs grouped as equal) and the surplus is replicated in
    chunks spread over tasks.
    """
    cols = a.columns
    tagged = (a.withColumn("_w", F.lit(1))
              .unionByName(b.select(*cols).withColumn("_w", F.lit(-1))))
    surplus = (tagged.groupBy(*cols).agg(F.sum("_w").alias("_n"))
               .filter(F.col("_n") > 0))
    return repeat_rows(surplus, "_n")


def except_all_years(src: Sources, first: int = 2023, second: int = 2024) -> DataFrame:
    a, b = _years(src, first, second)
    return except_all(a, b)


def except_years(src: Sources, first: int = 2023, second: int = 2024) -> DataFrame:
    a, b = _years(src, first, second)
    return a.subtract(b)


def intersect_years(src: Sources, first: int = 2023, second: int = 2024) -> DataFrame:
    a, b = _years(src, first, second)
    return a.intersect(b)


_COLS = ", ".join(YEAR_COLUMNS)
_YEAR = ("(SELECT {cols} FROM (SELECT DISTINCT * FROM job_postings_fact) "
         "WHERE year(job_posted_date) = {year})")
_A = _YEAR.format(cols=_COLS, year=2023)
_B = _YEAR.format(cols=_COLS, year=2024)

POSTINGS_UNION_ALL_YEARS_SQL = f"SELECT * FROM {_A} UNION ALL SELECT * FROM {_B}"
POSTINGS_UNION_YEARS_SQL = f"SELECT * FROM {_A} UNION SELECT * FROM {_B}"
POSTINGS_EXCEPT_ALL_YEARS_SQL = f"SELECT * FROM {_A} EXCEPT ALL SELECT * FROM {_B}"
POSTINGS_EXCEPT_YEARS_SQL = f"SELECT * FROM {_A} EXCEPT SELECT * FROM {_B}"
POSTINGS_INTERSECT_YEARS_SQL = f"SELECT * FROM {_A} INTERSECT SELECT * FROM {_B}"
