"""Reports on the monthly skill demand fact: changes between months and subtotals."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

COUNTS = ["postings_count", "remote_postings_count", "health_insurance_postings_count",
          "no_degree_mention_postings_count"]


def skill_demand_change(fact: DataFrame) -> DataFrame:
    """Postings per skill, title and month beside those of the calendar month before.

    Every fact row counts for its own month and as the previous month of the next one, so a
    skill that is no longer asked for has a row too. Nothing comes before the first month.
    """
    month, count = F.col("month_start_date"), F.col("postings_count")
    own = fact.select("skill_id", "job_title_short", month, count, F.lit(0).cast("long").alias("before"))
    later = fact.select("skill_id", "job_title_short", F.add_months(month, 1).alias("month_start_date"),
                        F.lit(0).cast("long").alias("postings_count"), count.alias("before"))
    span = fact.agg(F.min(month).alias("first_month"), F.max(month).alias("last_month"))
    both = (own.unionByName(later).groupBy("skill_id", "job_title_short", "month_start_date")
            .agg(F.sum("postings_count").alias("postings_count"), F.sum("before").alias("before")))
    previous = F.when(month > F.col("first_month"), F.col("before"))
    return (both.join(F.broadcast(span), month <= F.col("last_month"))  # one row
            .select("skill_id", "job_title_short", "month_start_date", "postings_count",
                    previous.alias("previous_postings_count"), (count - previous).alias("postings_change")))


def skill_demand_rollup(fact: DataFrame, skills: DataFrame) -> DataFrame:
    """The fact's counts at every combination of a time, a skill and a title level."""
    month = F.col("month_start_date")
    rows = fact.join(skills.select("skill_id", "type"), "skill_id", "left").select(
        F.year(month).alias("year"), F.quarter(month).alias("quarter"), "type", "skill_id", "job_title_short", *COUNTS)
    times, kinds, titles = [[], ["year"], ["year", "quarter"]], [[], ["type"], ["type", "skill_id"]], [[], ["job_title_short"]]
    sets = [[F.col(c) for c in time + kind + title] for time in times for kind in kinds for title in titles]
    keys = ["year", "quarter", "type", "skill_id", "job_title_short"]

    def level(**column_of: str):
        found = F.lit("all")
        for name, column in column_of.items():  # the finest level comes last
            found = F.when(F.grouping(column) == 0, name).otherwise(found)
        return found

    return rows.groupingSets(sets, *keys).agg(
        level(year="year", quarter="quarter").alias("time_level"),
        level(type="type", skill="skill_id").alias("skill_level"),
        level(title="job_title_short").alias("title_level"),
        *[F.sum(c).alias(c) for c in COUNTS]).select("time_level", "skill_level", "title_level", *keys, *COUNTS)
