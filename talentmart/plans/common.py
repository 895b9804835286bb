"""Shared pieces of the query plans: ranking, top-k and the posting-skill join."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart.operators.order import first_rows
from talentmart.sources.tables import Sources


def top_k_ranked(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` numbered 1..k; see :func:`first_rows`."""
    return first_rows(df, order, k, rank_col).withColumn(rank_col, F.col(rank_col).cast("int"))


def remote_title_skill_rows(src: Sources, title: str, salaried_only: bool = False) -> DataFrame:
    """One row per (posting, distinct skill id) for remote postings of one title.

    Columns: job_id, skill_id, skills (the skill's name), salary_year_avg. Postings
    and bridge rows are matched on job_id and skills on skill_id; unmatched rows drop.
    The posting filter runs before any shuffle; the bridge is de-duplicated after the
    join, when only the selected postings' pairs are left.
    """
    cond = (F.col("job_title_short") == F.lit(title)) & (F.col("job_work_from_home") == F.lit(True))
    if salaried_only:
        cond = cond & F.col("salary_year_avg").isNotNull()
    # Keyed by job_id alone, the salary is not read when a query does not use it.
    posts = src.jobs.filter(cond).select("job_id", "salary_year_avg").dropDuplicates(["job_id"])
    pairs = (posts.join(src.bridge.select("job_id", "skill_id"), "job_id")
             .dropDuplicates(["job_id", "skill_id"]))
    skills = src.skills.select("skill_id", "skills")
    return pairs.join(skills, "skill_id")
