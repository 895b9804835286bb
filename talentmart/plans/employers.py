"""Companies held under several ids, and jobs advertised more than once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.sources.tables import Sources, distinct_postings


def company_master(src: Sources) -> DataFrame:
    """Every company id with the smallest id of its employer, and the employer's ids and postings.

    Names are compared in lower case with single spaces. Companies without a name each are an
    employer of their own, so they never meet in one group.
    """
    name = F.trim(F.regexp_replace(F.lower("name"), r"(?U)\s+", " "))
    employer = F.when(F.length(name) > 0, F.struct(name.alias("name"), F.lit(None).cast("long").alias("id"))).otherwise(
        F.struct(F.lit(None).cast("string").alias("name"), F.col("company_id").alias("id")))
    companies = src.companies.select("company_id", F.to_json(employer).alias("employer"))
    postings = (distinct_postings(src.jobs.where("company_id IS NOT NULL").select("job_id", "company_id"))
                .groupBy("company_id").agg(F.count("*").alias("postings")))
    employers = (companies.join(postings, "company_id", "left").groupBy("employer")
                 .agg(F.min("company_id").alias("master_company_id"), F.count("*").alias("company_count"),
                      F.coalesce(F.sum("postings"), F.lit(0)).cast("long").alias("postings_count")))
    return companies.join(employers, "employer").drop("employer")


def reposted_jobs(src: Sources) -> DataFrame:
    """Jobs with two or more postings that differ in nothing but id and date.

    Pauses within a calendar day are shorter than a whole day, so a job needs only its first
    and last posting time of each day, however often it was advertised.
    """
    same = [c for c in schemas.FACT_COLUMNS if c not in ("job_id", "job_posted_date")]
    posted = F.col("job_posted_date")
    days = distinct_postings(src.jobs).groupBy(*same, F.to_date(posted).alias("day")).agg(
        F.min("job_id").alias("id"), F.count("*").alias("n"), F.count(posted).alias("dated"),
        F.min(posted).alias("first"), F.max(posted).alias("last"))
    jobs = days.groupBy(*same).agg(
        F.min("id").alias("first_job_id"), F.sum("n").alias("postings_count"), F.sum("dated").alias("dated"),
        F.min("first").alias("first_posted"), F.max("last").alias("last_posted"),
        F.sort_array(F.collect_list(F.when(F.col("day").isNotNull(), F.struct("first", "last")))).alias("days"))
    pauses = F.expr("zip_with(days, slice(days, 2, size(days)), (a, b) -> timestampdiff(DAY, a.last, b.first))")
    return jobs.where("postings_count > 1").select(
        "first_job_id", "company_id", "job_title", "postings_count", "first_posted", "last_posted",
        F.when(F.col("dated") > 1, F.greatest(F.array_max(pauses), F.lit(0))).cast("long").alias("longest_gap_days"))
