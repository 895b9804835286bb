"""Declared schemas and keys of the warehouse sources and rule tables.

Ids and counts are BIGINT; posting times are zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql import types as T

COMPANY_DIM = T.StructType([
    T.StructField("company_id", T.LongType()),
    T.StructField("name", T.StringType()),
])

SKILLS_DIM = T.StructType([
    T.StructField("skill_id", T.LongType()),
    T.StructField("skills", T.StringType()),
    T.StructField("type", T.StringType()),
])

JOB_POSTINGS_FACT = T.StructType([
    T.StructField("job_id", T.LongType()),
    T.StructField("company_id", T.LongType()),
    T.StructField("job_title_short", T.StringType()),
    T.StructField("job_title", T.StringType()),
    T.StructField("job_location", T.StringType()),
    T.StructField("job_via", T.StringType()),
    T.StructField("job_schedule_type", T.StringType()),
    T.StructField("job_work_from_home", T.BooleanType()),
    T.StructField("search_location", T.StringType()),
    T.StructField("job_posted_date", T.TimestampNTZType()),
    T.StructField("job_no_degree_mention", T.BooleanType()),
    T.StructField("job_health_insurance", T.BooleanType()),
    T.StructField("job_country", T.StringType()),
    T.StructField("salary_rate", T.StringType()),
    T.StructField("salary_year_avg", T.DoubleType()),
    T.StructField("salary_hour_avg", T.DoubleType()),
])

SKILLS_JOB_DIM = T.StructType([
    T.StructField("skill_id", T.LongType()),
    T.StructField("job_id", T.LongType()),
])

PRIORITY_ROLES = T.StructType([
    T.StructField("role_id", T.LongType()),
    T.StructField("role_name", T.StringType()),
    T.StructField("priority_lvl", T.IntegerType()),
])

# Source name -> (schema, primary key columns).
SOURCES = {
    "company_dim": (COMPANY_DIM, ["company_id"]),
    "skills_dim": (SKILLS_DIM, ["skill_id"]),
    "job_postings_fact": (JOB_POSTINGS_FACT, ["job_id"]),
    "skills_job_dim": (SKILLS_JOB_DIM, ["skill_id", "job_id"]),
}

# Child table, child columns, parent table, parent columns.
FOREIGN_KEYS = [
    ("job_postings_fact", ["company_id"], "company_dim", ["company_id"]),
    ("skills_job_dim", ["job_id"], "job_postings_fact", ["job_id"]),
    ("skills_job_dim", ["skill_id"], "skills_dim", ["skill_id"]),
]

FACT_COLUMNS = [f.name for f in JOB_POSTINGS_FACT.fields]
