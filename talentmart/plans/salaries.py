"""Salary medians, pay bands and standardised pay over distinct postings.

Medians are exact (``median`` interpolates between the two middle values). The
aggregate buffers one entry per distinct value and group, merged map-side before the
shuffle, so a group holding a third of all rows costs its distinct salaries, not
its rows. Market-wide medians are computed once as scalar subqueries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.functions import first_known, null_if_zero, round_half_even_int
from talentmart.operators.order import exact_medians
from talentmart.plans.common import top_k_ranked
from talentmart.sources.tables import Sources, distinct_postings

SALARY = "salary_year_avg"
HOURLY = "salary_hour_avg"


def _salaried(src: Sources, *cols: str) -> DataFrame:
    return distinct_postings(src.jobs.filter(F.col(SALARY).isNotNull())
                             .select("job_id", *cols, SALARY))


def market_median(src: Sources):
    """Exact median of all non-NULL yearly salaries, as a scalar column."""
    return _salaried(src).agg(F.median(SALARY)).scalar()


def remote_vs_market_median(src: Sources) -> DataFrame:
    """Each title's remote median salary beside the median over all postings."""
    posts = _salaried(src, "job_title_short", "job_work_from_home")
    market = posts.agg(F.median(SALARY)).scalar()
    return (posts.filter(F.col("job_work_from_home") == F.lit(True))
            .groupBy("job_title_short").agg(F.median(SALARY).alias("median_salary"))
            .select("job_title_short", "median_salary", market.alias("market_median_salary")))


def titles_above_remote_median(src: Sources) -> DataFrame:
    """Titles whose remote median salary is above the median of all remote postings."""
    remote = _salaried(src, "job_title_short", "job_work_from_home").filter(
        F.col("job_work_from_home") == F.lit(True))
    overall = remote.agg(F.median(SALARY)).scalar()
    return (remote.groupBy("job_title_short").agg(F.median(SALARY).alias("median_salary"))
            .filter(F.col("median_salary") > overall)
            .select("job_title_short", "median_salary",
                    overall.alias("market_remote_median_salary")))


def remote_premium(src: Sources, country: str = "United States") -> DataFrame:
    """Remote minus on-site median salary per title, both rounded half to even first.

    A title qualifies when it has remote and on-site postings in the country, salaried
    or not; both medians come from one aggregation pass.
    """
    posts = distinct_postings(src.jobs.filter(F.col("job_country") == F.lit(country))
                              .select("job_id", "job_title_short", "job_work_from_home", SALARY))
    remote = F.col("job_work_from_home") == F.lit(True)
    onsite = F.col("job_work_from_home") == F.lit(False)
    stats = (posts.filter(F.col("job_title_short").isNotNull())
             .groupBy("job_title_short")
             .agg(F.median(F.when(remote, F.col(SALARY))).alias("_r"),
                  F.median(F.when(onsite, F.col(SALARY))).alias("_o"),
                  F.count_if(remote).alias("_nr"), F.count_if(onsite).alias("_no"))
             .filter((F.col("_nr") > 0) & (F.col("_no") > 0)))
    r, o = round_half_even_int("_r"), round_half_even_int("_o")
    return stats.select("job_title_short", r.alias("remote_median_salary"),
                        o.alias("onsite_median_salary"), (r - o).alias("remote_premium"))


def market_median_beside_salary(src: Sources) -> DataFrame:
    """Every salaried posting with the market-wide median salary on each row."""
    posts = _salaried(src, "job_title_short")
    market = exact_medians(posts, SALARY).scalar()
    return posts.select("job_id", "job_title_short", SALARY,
                        market.alias("market_median_salary"))


def split_salary_medians(src: Sources, cut: float = 100000.0) -> DataFrame:
    """Per title: salaried postings, and the median below and at-or-above ``cut``."""
    posts = _salaried(src, "job_title_short")
    s = F.col(SALARY)
    return (posts.groupBy("job_title_short")
            .agg(F.count(F.lit(1)).alias("total_postings"),
                 F.median(F.when(s < cut, s)).alias("median_low_salary"),
                 F.median(F.when(s >= cut, s)).alias("median_high_salary")))


def hourly_pay_bands(src: Sources) -> DataFrame:
    """Hourly pay labelled Low (< 25), Medium (< 50), High, or Missing."""
    posts = distinct_postings(src.jobs.select("job_id", "job_title_short", HOURLY))
    h = F.col(HOURLY)
    band = (F.when(h.isNull(), "Missing").when(h < 25, "Low").when(h < 50, "Medium")
            .otherwise("High"))
    return posts.select("job_id", "job_title_short", HOURLY, band.alias("salary_category"))


def standardized(hours: float = 2080.0):
    """Yearly pay, else hourly pay times ``hours``."""
    return first_known(F.col(SALARY), F.col(HOURLY) * F.lit(float(hours)))


def standardized_salary(src: Sources, hours: float = 2080.0) -> DataFrame:
    """Paid postings on a yearly scale."""
    posts = distinct_postings(
        src.jobs.filter(F.col(SALARY).isNotNull() | F.col(HOURLY).isNotNull())
        .select("job_id", "job_title_short", SALARY, HOURLY))
    return posts.select("job_id", "job_title_short", SALARY, HOURLY,
                        standardized(hours).alias("standardized_salary"))


def annual_pay_bands(src: Sources, keep_missing: bool = True) -> DataFrame:
    """Standardised pay banded Low (< 75,000), Mid (< 150,000), High, or Missing.

    With ``keep_missing`` false, unpaid postings are dropped and the middle band is
    called Medium.
    """
    jobs = src.jobs
    if not keep_missing:
        jobs = jobs.filter(F.col(SALARY).isNotNull() | F.col(HOURLY).isNotNull())
    posts = distinct_postings(jobs.select("job_id", "job_title_short", SALARY, HOURLY))
    pay = F.col("standardized_salary")
    middle = "Mid" if keep_missing else "Medium"
    band = (F.when(pay.isNull(), "Missing").when(pay < 75000, "Low")
            .when(pay < 150000, middle).otherwise("High"))
    return (posts.select("job_id", "job_title_short", standardized().alias("standardized_salary"))
            .select("job_id", "job_title_short", "standardized_salary", band.alias("salary_bucket")))


def salary_sentinels_to_null(src: Sources) -> DataFrame:
    """Zero salaries read as unknown, with the first known pay figure."""
    posts = distinct_postings(src.jobs.select("job_id", SALARY, HOURLY))
    y, h = null_if_zero(SALARY), null_if_zero(HOURLY)
    return posts.select("job_id", y.alias(SALARY), h.alias(HOURLY),
                        first_known(y, h).alias("first_known_pay"))


def approx_market_median(src: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate market median salary, rank error at most n / ``accuracy``."""
    posts = _salaried(src)
    return posts.agg(F.count(SALARY).alias("salaried_count"),
                     F.percentile_approx(SALARY, 0.5, accuracy).alias("approx_median_salary"))


def top_hiring_companies(src: Sources, country: str = "United States", over: int = 3000,
                         k: int = 10) -> DataFrame:
    """Companies by name with the most postings in ``country``, above ``over`` postings.

    Postings without a known company form one NULL-named group. Postings are counted per
    company id first, so the join sees one row per company.
    """
    posts = distinct_postings(src.jobs.filter(F.col("job_country") == F.lit(country))
                              .select("job_id", "company_id"))
    per_id = posts.groupBy("company_id").agg(F.count(F.lit(1)).alias("n"))
    counts = (per_id.join(src.companies.select("company_id", "name"), "company_id", "left")
              .groupBy(F.col("name").alias("company_name")).agg(F.sum("n").alias("posting_count"))
              .filter(F.col("posting_count") > over))
    ranked = top_k_ranked(counts, [F.desc("posting_count"), F.asc_nulls_last("company_name")], k)
    return ranked.select("rank", "company_name", "posting_count")


# Reference SQL (DuckDB dialect, default parameters).
_POSTS = "(SELECT DISTINCT * FROM job_postings_fact)"

REMOTE_VS_MARKET_MEDIAN_SQL = f"""
SELECT job_title_short, median(salary_year_avg) AS median_salary,
       (SELECT median(salary_year_avg) FROM {_POSTS}) AS market_median_salary
FROM {_POSTS} WHERE job_work_from_home = TRUE AND salary_year_avg IS NOT NULL
GROUP BY job_title_short
"""

TITLES_ABOVE_REMOTE_MEDIAN_SQL = f"""
WITH r AS (SELECT * FROM {_POSTS} WHERE job_work_from_home = TRUE AND salary_year_avg IS NOT NULL)
SELECT job_title_short, median(salary_year_avg) AS median_salary,
       (SELECT median(salary_year_avg) FROM r) AS market_remote_median_salary
FROM r GROUP BY job_title_short
HAVING median(salary_year_avg) > (SELECT median(salary_year_avg) FROM r)
"""

REMOTE_PREMIUM_SQL = f"""
WITH g AS (
  SELECT job_title_short, job_work_from_home,
         CAST(round_even(median(salary_year_avg), 0) AS INTEGER) AS m
  FROM {_POSTS} WHERE job_country = 'United States' AND job_title_short IS NOT NULL
    AND job_work_from_home IS NOT NULL
  GROUP BY 1, 2)
SELECT r.job_title_short, r.m AS remote_median_salary, o.m AS onsite_median_salary,
       r.m - o.m AS remote_premium
FROM g r JOIN g o ON r.job_title_short = o.job_title_short
WHERE r.job_work_from_home AND NOT o.job_work_from_home
"""

MARKET_MEDIAN_BESIDE_SALARY_SQL = f"""
SELECT job_id, job_title_short, salary_year_avg,
       (SELECT median(salary_year_avg) FROM {_POSTS}) AS market_median_salary
FROM {_POSTS} WHERE salary_year_avg IS NOT NULL
"""

SPLIT_SALARY_MEDIANS_SQL = f"""
SELECT job_title_short, CAST(count(*) AS BIGINT) AS total_postings,
       median(salary_year_avg) FILTER (WHERE salary_year_avg < 100000) AS median_low_salary,
       median(salary_year_avg) FILTER (WHERE salary_year_avg >= 100000) AS median_high_salary
FROM {_POSTS} WHERE salary_year_avg IS NOT NULL GROUP BY job_title_short
"""

HOURLY_PAY_BANDS_SQL = f"""
SELECT job_id, job_title_short, salary_hour_avg,
       CASE WHEN salary_hour_avg IS NULL THEN 'Missing' WHEN salary_hour_avg < 25 THEN 'Low'
            WHEN salary_hour_avg < 50 THEN 'Medium' ELSE 'High' END AS salary_category
FROM {_POSTS}
"""

STANDARDIZED_SALARY_SQL = f"""
SELECT job_id, job_title_short, salary_year_avg, salary_hour_avg,
       coalesce(salary_year_avg, salary_hour_avg * 2080) AS standardized_salary
FROM {_POSTS} WHERE salary_year_avg IS NOT NULL OR salary_hour_avg IS NOT NULL
"""

ANNUAL_PAY_BANDS_SQL = f"""
SELECT job_id, job_title_short, s AS standardized_salary,
       CASE WHEN s IS NULL THEN 'Missing' WHEN s < 75000 THEN 'Low' WHEN s < 150000 THEN 'Mid'
            ELSE 'High' END AS salary_bucket
FROM (SELECT *, coalesce(salary_year_avg, salary_hour_avg * 2080) AS s FROM {_POSTS})
"""

SALARY_SENTINELS_TO_NULL_SQL = f"""
SELECT job_id, nullif(salary_year_avg, 0) AS salary_year_avg,
       nullif(salary_hour_avg, 0) AS salary_hour_avg,
       coalesce(nullif(salary_year_avg, 0), nullif(salary_hour_avg, 0)) AS first_known_pay
FROM {_POSTS}
"""

TOP_HIRING_COMPANIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY posting_count DESC, company_name ASC NULLS LAST) AS INTEGER) AS rank,
       company_name, posting_count
FROM (SELECT c.name AS company_name, CAST(count(*) AS BIGINT) AS posting_count
      FROM {_POSTS} j LEFT JOIN company_dim c ON j.company_id = c.company_id
      WHERE j.job_country = 'United States' GROUP BY c.name HAVING count(*) > 3000)
QUALIFY rank <= 10
"""
