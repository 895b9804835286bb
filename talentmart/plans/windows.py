"""Window analyses over hourly and yearly pay.

None of these puts a whole title or company into one task: per-title means are an
aggregate joined back, running totals and neighbour lookups are split by day (see
``talentmart.operators.windows``), and ranks are counted per pay value (see
``talentmart.operators.order``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.operators.keys import surrogate_keys
from talentmart.operators.order import counted_values, first_rows
from talentmart.operators.windows import company_neighbour, running_totals
from talentmart.schemas import FACT_COLUMNS
from talentmart.sources.tables import Sources, distinct_postings

HOURLY = "salary_hour_avg"
SALARY = "salary_year_avg"
TS = "job_posted_date"


def _hourly(src: Sources, *cols: str) -> DataFrame:
    return distinct_postings(src.jobs.filter(F.col(HOURLY).isNotNull()).select("job_id", *cols))


def title_avg_hourly_pay(src: Sources) -> DataFrame:
    """Each hourly-paid posting with its title's mean hourly pay (NULL title is a group)."""
    posts = _hourly(src, "job_title_short", "company_id", HOURLY)
    means = posts.groupBy(F.col("job_title_short").alias("_t")).agg(F.avg(HOURLY).alias("avg_hourly_by_title"))
    return (posts.join(means, posts["job_title_short"].eqNullSafe(means["_t"]))
            .select("job_id", "job_title_short", "company_id", HOURLY, "avg_hourly_by_title"))


def _title_running(src: Sources, title: str) -> DataFrame:
    posts = distinct_postings(
        src.jobs.filter((F.col("job_title_short") == F.lit(title)) & F.col(HOURLY).isNotNull())
        .select("job_id", "job_title_short", TS, HOURLY))
    return running_totals(posts, TS, HOURLY, "_sum", "_n")


def running_avg_hourly_pay(src: Sources, title: str = "Data Engineer") -> DataFrame:
    """Cumulative mean hourly pay of one title over posting time (peers share a value)."""
    rows = _title_running(src, title)
    return rows.select("job_id", "job_title_short", TS, HOURLY,
                       (F.col("_sum") / F.col("_n")).alias("running_avg_hourly_by_title"))


def running_sum_hourly_pay(src: Sources, title: str = "Data Engineer") -> DataFrame:
    """Cumulative hourly pay of one title over posting time (peers share a value)."""
    rows = _title_running(src, title)
    return rows.select("job_id", "job_title_short", TS, HOURLY,
                       F.col("_sum").alias("running_total_hourly_by_title"))


def top_hourly_pay_rank(src: Sources, k: int = 10) -> DataFrame:
    """Postings ranked within the top k by hourly pay, ties included (rank with gaps).

    Ranks come from the number of postings per pay value. Only values ranked within k meet
    the postings again, so any number of tied postings stays spread over the tasks.
    """
    ranks = (counted_values(_hourly(src, HOURLY), HOURLY, descending=True).where(F.col("before") < k)
             .select(HOURLY, (F.col("before") + 1).cast("int").alias("rank_hourly_salary")))
    top = src.jobs.select("job_id", "job_title_short", "company_id", HOURLY).join(ranks, HOURLY)
    return distinct_postings(top.select("job_id", "job_title_short", "company_id", HOURLY, "rank_hourly_salary"))


def top_hourly_pay_rank_in_title(src: Sources, k: int = 10) -> DataFrame:
    """The best-paid postings overall (pay at least the k-th highest) with their in-title rank.

    All postings that are paid more than one of these are among them too, so only their pay
    values are counted per title.
    """
    posts = _hourly(src, "job_title_short", HOURLY)
    reached = counted_values(posts, HOURLY, descending=True).where(F.col("before") < k).agg(F.min(HOURLY)).scalar()
    high = src.jobs.where(F.col(HOURLY) >= reached).select("job_id", "job_title_short", HOURLY)
    ranks = counted_values(distinct_postings(high), HOURLY, "job_title_short", descending=True).select(
        F.col("job_title_short").alias("_title"), F.col(HOURLY).alias("_pay"), (F.col("before") + 1).cast("int").alias("rank_hourly_salary"))
    ranked = high.join(ranks, (F.col(HOURLY) == F.col("_pay")) & F.col("job_title_short").eqNullSafe(F.col("_title")))
    return distinct_postings(ranked.select("job_id", "job_title_short", HOURLY, "rank_hourly_salary"))


def hourly_pay_dense_rank(src: Sources) -> DataFrame:
    """Every hourly-paid posting with its dense rank by pay, highest first.

    The dense rank of a pay value is its position among the distinct values in
    descending order: exactly the surrogate id of the value, which is computed by
    range partitioning rather than in one task.
    """
    posts = _hourly(src, HOURLY)
    ids = surrogate_keys(posts, [HOURLY], "_dr", order=[F.col(HOURLY).desc()])
    ids = ids.withColumnRenamed(HOURLY, "_v")
    return (posts.join(ids, posts[HOURLY] == ids["_v"])
            .select("job_id", HOURLY, F.col("_dr").cast("long").alias("dense_rank_hourly_salary")))


def postings_numbered_by_age(src: Sources, k: int = 20) -> DataFrame:
    """The k oldest postings (NULL dates last, ties by job_id) numbered 1..k."""
    order = [F.col(TS).asc_nulls_last(), F.col("job_id").asc()]
    # Only ids and dates are ordered; the other columns are read for the postings kept.
    oldest = first_rows(src.jobs.select("job_id", TS).distinct(), order, k, "row_num").select(
        "job_id", F.col("row_num").cast("long"))
    return distinct_postings(src.jobs.join(oldest, "job_id").select("row_num", *FACT_COLUMNS))


def _salaried(src: Sources) -> DataFrame:
    return distinct_postings(
        src.jobs.filter(F.col(SALARY).isNotNull())
        .select("job_id", "company_id", "job_title", "job_title_short", TS, SALARY))


def company_salary_lag(src: Sources) -> DataFrame:
    """Each salaried posting with its company's previous posting salary and the change."""
    rows = company_neighbour(_salaried(src), "company_id", TS, "job_id", SALARY,
                             "previous_posting_salary", "previous")
    return rows.select("job_id", "company_id", "job_title", "job_title_short", TS, SALARY,
                       "previous_posting_salary",
                       (F.col(SALARY) - F.col("previous_posting_salary")).alias("salary_change"))


def company_salary_lead(src: Sources) -> DataFrame:
    """Each salaried posting with its company's next posting salary; change is current minus next."""
    rows = company_neighbour(_salaried(src), "company_id", TS, "job_id", SALARY,
                             "next_posting_salary", "next")
    return rows.select("job_id", "company_id", "job_title", "job_title_short", TS, SALARY,
                       "next_posting_salary",
                       (F.col(SALARY) - F.col("next_posting_salary")).alias("salary_change"))


_POSTS = "(SELECT DISTINCT * FROM job_postings_fact)"

TITLE_AVG_HOURLY_PAY_SQL = f"""
SELECT job_id, job_title_short, company_id, salary_hour_avg,
       avg(salary_hour_avg) OVER (PARTITION BY job_title_short) AS avg_hourly_by_title
FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL
"""

RUNNING_AVG_HOURLY_PAY_SQL = f"""
SELECT job_id, job_title_short, job_posted_date, salary_hour_avg,
       avg(salary_hour_avg) OVER (ORDER BY job_posted_date ASC NULLS LAST) AS running_avg_hourly_by_title
FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL AND job_title_short = 'Data Engineer'
"""

RUNNING_SUM_HOURLY_PAY_SQL = f"""
SELECT job_id, job_title_short, job_posted_date, salary_hour_avg,
       sum(salary_hour_avg) OVER (ORDER BY job_posted_date ASC NULLS LAST) AS running_total_hourly_by_title
FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL AND job_title_short = 'Data Engineer'
"""

TOP_HOURLY_PAY_RANK_SQL = f"""
SELECT * FROM (
  SELECT job_id, job_title_short, company_id, salary_hour_avg,
         CAST(rank() OVER (ORDER BY salary_hour_avg DESC) AS INTEGER) AS rank_hourly_salary
  FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL)
WHERE rank_hourly_salary <= 10
"""

TOP_HOURLY_PAY_RANK_IN_TITLE_SQL = f"""
WITH h AS (SELECT * FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL)
SELECT job_id, job_title_short, salary_hour_avg, rank_hourly_salary FROM (
  SELECT job_id, job_title_short, salary_hour_avg,
         CAST(rank() OVER (PARTITION BY job_title_short ORDER BY salary_hour_avg DESC) AS INTEGER)
           AS rank_hourly_salary
  FROM h)
WHERE salary_hour_avg >= (SELECT min(salary_hour_avg) FROM
        (SELECT salary_hour_avg FROM h ORDER BY salary_hour_avg DESC LIMIT 10))
"""

HOURLY_PAY_DENSE_RANK_SQL = f"""
SELECT job_id, salary_hour_avg,
       CAST(dense_rank() OVER (ORDER BY salary_hour_avg DESC) AS BIGINT) AS dense_rank_hourly_salary
FROM {_POSTS} WHERE salary_hour_avg IS NOT NULL
"""

POSTINGS_NUMBERED_BY_AGE_SQL = f"""
SELECT * FROM (
  SELECT CAST(row_number() OVER (ORDER BY job_posted_date ASC NULLS LAST, job_id) AS BIGINT) AS row_num, *
  FROM {_POSTS})
WHERE row_num <= 20
"""

COMPANY_SALARY_LAG_SQL = f"""
SELECT job_id, company_id, job_title, job_title_short, job_posted_date, salary_year_avg,
       lag(salary_year_avg) OVER w AS previous_posting_salary,
       salary_year_avg - lag(salary_year_avg) OVER w AS salary_change
FROM {_POSTS} WHERE salary_year_avg IS NOT NULL
WINDOW w AS (PARTITION BY company_id ORDER BY job_posted_date ASC NULLS LAST, job_id)
"""

COMPANY_SALARY_LEAD_SQL = f"""
SELECT job_id, company_id, job_title, job_title_short, job_posted_date, salary_year_avg,
       lead(salary_year_avg) OVER w AS next_posting_salary,
       salary_year_avg - lead(salary_year_avg) OVER w AS salary_change
FROM {_POSTS} WHERE salary_year_avg IS NOT NULL
WINDOW w AS (PARTITION BY company_id ORDER BY job_posted_date ASC NULLS LAST, job_id)
"""
