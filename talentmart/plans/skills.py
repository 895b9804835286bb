"""Skill demand and pay for remote postings of one job title.

All four analyses join postings to the bridge and to the skill dimension, keep the
remote postings of one title and group by the skill's *name*: two skill ids with one
name form one group, and a posting linked to both counts twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.functions import round_half_away
from talentmart.plans.common import remote_title_skill_rows, top_k_ranked
from talentmart.sources.tables import Sources

DEFAULT_TITLE = "Data Engineer"


def top_demanded_skills(src: Sources, title: str = DEFAULT_TITLE, k: int = 10) -> DataFrame:
    """The ``k`` skills most often required by remote postings of ``title``."""
    rows = remote_title_skill_rows(src, title)
    counts = rows.groupBy("skills").agg(F.count(F.lit(1)).alias("demand_count"))
    ranked = top_k_ranked(counts, [F.desc("demand_count"), F.asc_nulls_last("skills")], k)
    return ranked.select("rank", "skills", "demand_count")


def top_paying_skills(src: Sources, title: str = DEFAULT_TITLE, over: int = 100,
                      k: int = 25) -> DataFrame:
    """Best-paid skills by median yearly salary, among skills in more than ``over`` postings.

    The demand count includes postings without a salary; the median skips them.
    """
    rows = remote_title_skill_rows(src, title)
    stats = (rows.groupBy("skills")
             .agg(round_half_away(F.median("salary_year_avg"), 0).alias("median_salary"),
                  F.count(F.lit(1)).alias("demand_count"))
             .filter(F.col("demand_count") > over))
    ranked = top_k_ranked(stats, [F.desc_nulls_last("median_salary"), F.asc_nulls_last("skills")], k)
    return ranked.select("rank", "skills", "median_salary", "demand_count")


def optimal_skills_linear(src: Sources, title: str = DEFAULT_TITLE, over: int = 100,
                          k: int = 25) -> DataFrame:
    """Skills scored by unrounded median salary times the number of salaried postings.

    The threshold counts all postings of the skill; the score counts salaried ones.
    """
    rows = remote_title_skill_rows(src, title)
    stats = (rows.groupBy("skills")
             .agg(F.median("salary_year_avg").alias("_m"),
                  F.count("salary_year_avg").alias("demand_count"),
                  F.count(F.lit(1)).alias("_all"))
             .filter(F.col("_all") > over)
             .select("skills",
                     round_half_away("_m", 0).alias("median_salary"),
                     "demand_count",
                     (F.col("_m") * F.col("demand_count")).alias("optimal_score")))
    ranked = top_k_ranked(stats, [F.desc_nulls_last("median_salary"), F.asc_nulls_last("skills")], k)
    return ranked.select("rank", "skills", "median_salary", "demand_count", "optimal_score")


def optimal_skills(src: Sources, title: str = DEFAULT_TITLE, over: int = 100,
                   k: int = 25) -> DataFrame:
    """Salaried skills ranked by median salary weighted by the natural log of demand."""
    rows = remote_title_skill_rows(src, title, salaried_only=True)
    stats = (rows.groupBy("skills")
             .agg(F.median("salary_year_avg").alias("median_salary"),
                  F.count(F.lit(1)).alias("demand_count"))
             .filter(F.col("demand_count") > over)
             .select("skills", "median_salary", "demand_count",
                     round_half_away(F.ln("demand_count"), 1).alias("ln_demand_count"),
                     round_half_away(F.col("median_salary") * F.ln("demand_count") / 1_000_000.0, 2)
                     .alias("optimal_score")))
    ranked = top_k_ranked(stats, [F.desc_nulls_last("optimal_score"), F.asc_nulls_last("skills")], k)
    return ranked.select("rank", "skills", "median_salary", "demand_count",
                         "ln_demand_count", "optimal_score")


def approx_skill_salary_medians(src: Sources, title: str = DEFAULT_TITLE, over: int = 100,
                                accuracy: int = 1000) -> DataFrame:
    """Approximate median salary per skill, with rank error at most n / ``accuracy``.

    ``percentile_approx`` keeps a mergeable quantile summary per group whose size is
    bounded by ``accuracy``, not by the group; partial summaries are merged after the
    shuffle, so a skill held by a third of all rows costs no more memory.
    """
    rows = remote_title_skill_rows(src, title)
    return (rows.groupBy("skills")
            .agg(F.count(F.lit(1)).alias("demand_count"),
                 F.count("salary_year_avg").alias("salaried_count"),
                 F.percentile_approx("salary_year_avg", 0.5, accuracy).alias("approx_median_salary"))
            .filter(F.col("demand_count") > over)
            .select("skills", "demand_count", "salaried_count", "approx_median_salary"))


# Reference SQL for the analyses above (DuckDB dialect, default parameters), over
# the four source tables registered as views under their own names.
_SKILL_ROWS_SQL = """
WITH posts AS (
  SELECT DISTINCT job_id, salary_year_avg FROM job_postings_fact
  WHERE job_title_short = 'Data Engineer' AND job_work_from_home = TRUE{extra}
), pairs AS (SELECT DISTINCT job_id, skill_id FROM skills_job_dim),
rows AS (
  SELECT s.skills, p.salary_year_avg
  FROM posts p JOIN pairs b ON p.job_id = b.job_id JOIN skills_dim s ON s.skill_id = b.skill_id
)"""

TOP_DEMANDED_SKILLS_SQL = _SKILL_ROWS_SQL.format(extra="") + """
SELECT CAST(row_number() OVER (ORDER BY demand_count DESC, skills ASC NULLS LAST) AS INTEGER) AS rank,
       skills, demand_count
FROM (SELECT skills, CAST(count(*) AS BIGINT) AS demand_count FROM rows GROUP BY skills)
QUALIFY rank <= 10
"""

TOP_PAYING_SKILLS_SQL = _SKILL_ROWS_SQL.format(extra="") + """
SELECT CAST(row_number() OVER (ORDER BY median_salary DESC NULLS LAST, skills ASC NULLS LAST) AS INTEGER) AS rank,
       skills, median_salary, demand_count
FROM (SELECT skills, CAST(round(median(salary_year_avg), 0) AS DOUBLE) AS median_salary,
             CAST(count(*) AS BIGINT) AS demand_count
      FROM rows GROUP BY skills HAVING count(*) > 100)
QUALIFY rank <= 25
"""

OPTIMAL_SKILLS_LINEAR_SQL = _SKILL_ROWS_SQL.format(extra="") + """
SELECT CAST(row_number() OVER (ORDER BY median_salary DESC NULLS LAST, skills ASC NULLS LAST) AS INTEGER) AS rank,
       skills, median_salary, demand_count, optimal_score
FROM (SELECT skills, CAST(round(median(salary_year_avg), 0) AS DOUBLE) AS median_salary,
             CAST(count(salary_year_avg) AS BIGINT) AS demand_count,
             median(salary_year_avg) * count(salary_year_avg) AS optimal_score
      FROM rows GROUP BY skills HAVING count(*) > 100)
QUALIFY rank <= 25
"""

OPTIMAL_SKILLS_SQL = _SKILL_ROWS_SQL.format(extra=" AND salary_year_avg IS NOT NULL") + """
SELECT CAST(row_number() OVER (ORDER BY optimal_score DESC NULLS LAST, skills ASC NULLS LAST) AS INTEGER) AS rank,
       skills, median_salary, demand_count, ln_demand_count, optimal_score
FROM (SELECT skills, median(salary_year_avg) AS median_salary,
             CAST(count(*) AS BIGINT) AS demand_count,
             round(ln(count(*)), 1) AS ln_demand_count,
             round(median(salary_year_avg) * ln(count(*)) / 1000000, 2) AS optimal_score
      FROM rows GROUP BY skills HAVING count(*) > 100)
QUALIFY rank <= 25
"""
