"""Postings matched to skills and companies with semi, anti, full and right joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.sources.tables import Sources, distinct_bridge, distinct_postings


def postings_with_skills(src: Sources) -> DataFrame:
    """Postings with at least one bridge row, once each (an EXISTS test)."""
    posts = src.jobs.select("job_id", "job_title_short")
    return distinct_postings(posts.join(src.bridge.select("job_id"), "job_id", "left_semi"))


def postings_without_skills(src: Sources) -> DataFrame:
    """Postings with no bridge row at all (a NOT EXISTS test)."""
    posts = src.jobs.select("job_id", "job_title_short")
    return distinct_postings(posts.join(src.bridge.select("job_id"), "job_id", "left_anti"))


def postings_skills_full_join(src: Sources) -> DataFrame:
    """Postings and bridge rows matched on job_id, keeping the unmatched rows of both.

    job_id is the posting's, so orphan bridge rows show a NULL job_id.
    """
    p = distinct_postings(src.jobs.select("job_id", "job_title_short")).alias("p")
    b = distinct_bridge(src.bridge.select("job_id", "skill_id")).alias("b")
    return (p.join(b, F.col("p.job_id") == F.col("b.job_id"), "full")
            .select(F.col("p.job_id").alias("job_id"), F.col("p.job_title_short"),
                    F.col("b.skill_id")))


def postings_right_join_companies(src: Sources) -> DataFrame:
    """Postings matched to companies, keeping companies that have no posting.

    An inner join, in which a company with very many postings can be split over tasks, and
    apart from it the companies that no posting names.
    """
    p = distinct_postings(src.jobs.select("job_id", "job_title_short", "company_id")).alias("p")
    c = src.companies.select("company_id", "name").alias("c")
    matched = (p.join(c, F.col("p.company_id") == F.col("c.company_id"))
               .select(F.col("p.job_id"), F.col("p.job_title_short"),
                       F.col("p.company_id").alias("job_company_id"),
                       F.col("c.company_id"), F.col("c.name")))
    unnamed = c.join(src.jobs.select("company_id").distinct(), "company_id", "left_anti")
    return matched.unionByName(unnamed, allowMissingColumns=True)


_POSTS = "(SELECT DISTINCT * FROM job_postings_fact)"

POSTINGS_WITH_SKILLS_SQL = f"""
SELECT job_id, job_title_short FROM {_POSTS} p
WHERE EXISTS (SELECT 1 FROM skills_job_dim b WHERE b.job_id = p.job_id)
"""

POSTINGS_WITHOUT_SKILLS_SQL = f"""
SELECT job_id, job_title_short FROM {_POSTS} p
WHERE NOT EXISTS (SELECT 1 FROM skills_job_dim b WHERE b.job_id = p.job_id)
"""

POSTINGS_SKILLS_FULL_JOIN_SQL = f"""
SELECT p.job_id, p.job_title_short, b.skill_id
FROM {_POSTS} p FULL JOIN (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b
  ON p.job_id = b.job_id
"""

POSTINGS_RIGHT_JOIN_COMPANIES_SQL = f"""
SELECT p.job_id, p.job_title_short, p.company_id AS job_company_id, c.company_id, c.name
FROM {_POSTS} p RIGHT JOIN company_dim c ON p.company_id = c.company_id
"""
