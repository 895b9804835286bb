"""The four marts: flat postings, skill demand, company hiring and priority roles.

Each builder returns DataFrames and does no I/O; the ``publish_*`` functions write
a mart's tables through a :class:`~talentmart.catalog.TableStore`, checking keys
before any table of the mart is registered. No mart reads another mart, so they
can be built in any order once the warehouse is loaded.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from talentmart.catalog import TableStore
from talentmart.functions import flag_count, flag_share, month_start
from talentmart.operators.changes import OUTCOME, OUTCOMES, merge_outcomes, merged_rows
from talentmart.operators.keys import surrogate_keys
from talentmart.operators.quality import check_primary_key, fk_check, pk_check
from talentmart.plans.common import top_k_ranked
from talentmart.schemas import FACT_COLUMNS
from talentmart.sources.tables import Sources, known_companies

TS = "job_posted_date"


# Flat mart -------------------------------------------------------------------

def posting_skill_structs(src: Sources) -> DataFrame:
    """(job_id, skills_and_types): the (type, name) of each distinct known skill.

    The bridge is partitioned by job_id once; de-duplication and collection reuse it,
    and each collected list holds one posting's skills.
    """
    pairs = (src.bridge.select("job_id", "skill_id").repartition("job_id")
             .dropDuplicates(["job_id", "skill_id"]))
    skills = src.skills.select("skill_id", "skills", "type")
    return (pairs.join(skills, "skill_id")
            .groupBy("job_id")
            .agg(F.collect_list(F.struct(F.col("type").alias("type"),
                                         F.col("skills").alias("name"))).alias("skills_and_types")))


def flat_postings(src: Sources) -> DataFrame:
    """One row per posting with company id and name from the dimension and its skill list.

    The list is NULL when the posting has no known skill.
    """
    posts = src.one_each(src.jobs)
    with_skills = posts.join(posting_skill_structs(src), "job_id", "left")
    companies = known_companies(src.jobs, src.companies.select("company_id", F.col("name").alias("company_name")))
    own = [c for c in FACT_COLUMNS if c != "company_id"]
    return (with_skills.drop("company_id").join(companies, "job_id", "left")
            .select(*own, "company_id", "company_name", "skills_and_types"))


def publish_flat_mart(store: TableStore, src: Sources) -> DataFrame:
    return store.publish("flat_mart.job_postings", flat_postings(src), [pk_check(["job_id"])])


# Skills mart -----------------------------------------------------------------

def skills_dim_date_month(src: Sources) -> DataFrame:
    """Months with postings, with year, month, quarter and quarter labels."""
    months = (src.jobs.filter(F.col(TS).isNotNull())
              .select(month_start(TS).alias("month_start_date")).distinct())
    m = F.col("month_start_date")
    q = F.quarter(m)
    return months.select(
        "month_start_date", F.year(m).alias("year"), F.month(m).alias("month"), q.alias("quarter"),
        F.concat(F.lit("Q-"), q.cast("string")).alias("quarter_name"),
        F.concat(F.year(m).cast("string"), F.lit("-Q"), q.cast("string")).alias("year_quarter"))


SKILL_DEMAND_KEY = ["skill_id", "month_start_date", "job_title_short"]


def skill_demand_pairs(src: Sources) -> DataFrame:
    """One row per distinct (posting, bridge skill) with its month, title and flags."""
    posts = src.one_each(src.jobs.select(
        "job_id", "job_title_short", month_start(TS).alias("month_start_date"), "job_work_from_home",
        "job_health_insurance", "job_no_degree_mention"))
    pairs = (src.bridge.select("job_id", "skill_id").repartition("job_id")
             .dropDuplicates(["job_id", "skill_id"]))
    return pairs.join(posts, "job_id")


def skill_demand_counts(pairs: DataFrame) -> DataFrame:
    """Posting-skill pairs counted per skill, month and short title."""
    return (pairs.groupBy(*SKILL_DEMAND_KEY)
            .agg(F.count(F.lit(1)).alias("postings_count"),
                 flag_count("job_work_from_home").alias("remote_postings_count"),
                 flag_count("job_health_insurance").alias("health_insurance_postings_count"),
                 flag_count("job_no_degree_mention").alias("no_degree_mention_postings_count")))


def fact_skill_demand_monthly(src: Sources, left_out: Observation | None = None) -> DataFrame:
    """The skill demand fact. Pairs whose month or title is NULL cannot enter its key.

    They are counted in ``left_out`` while the fact is computed.
    """
    pairs = skill_demand_pairs(src)
    keyed = F.col("month_start_date").isNotNull() & F.col("job_title_short").isNotNull()
    if left_out:
        pairs = pairs.observe(left_out, F.count_if(~keyed).alias("left_out"))
    return skill_demand_counts(pairs.filter(keyed))


def publish_skills_mart(store: TableStore, src: Sources) -> DataFrame:
    """Publish the skills mart and return its fact.

    The fact's report tells how many pairs were ``left_out`` for a NULL in their key.
    """
    left_out, fact = Observation(), "skills_mart.fact_skill_demand_monthly"
    paths = store.stage_all({
        "skills_mart.dim_skills": src.skills.select("skill_id", "skills", "type"),
        "skills_mart.dim_date_month": skills_dim_date_month(src),
        fact: fact_skill_demand_monthly(src, left_out)})
    checks = {"skills_mart.dim_skills": [pk_check(["skill_id"])],
              "skills_mart.dim_date_month": [pk_check(["month_start_date"])], fact: [pk_check(SKILL_DEMAND_KEY)]}
    return store.verify_and_register(paths, checks, {fact: left_out.get})[fact]


# Company mart ----------------------------------------------------------------

def dim_company(src: Sources) -> DataFrame:
    return src.companies.select("company_id", F.col("name").alias("company_name"))


def dim_job_title_short(src: Sources) -> DataFrame:
    return surrogate_keys(src.jobs, ["job_title_short"], "job_title_short_id")


def dim_job_title(src: Sources) -> DataFrame:
    return surrogate_keys(src.jobs, ["job_title"], "job_title_id")


def dim_location(src: Sources) -> DataFrame:
    return surrogate_keys(src.jobs, ["job_country", "job_location"], "location_id")


def company_dim_date_month(src: Sources) -> DataFrame:
    months = (src.jobs.filter(F.col(TS).isNotNull())
              .select(month_start(TS).alias("month_start_date")).distinct())
    m = F.col("month_start_date")
    return months.select("month_start_date", F.year(m).alias("year"), F.month(m).alias("month"))


def bridge_company_location(src: Sources, locations: DataFrame) -> DataFrame:
    """Distinct (company, location id) pairs of postings by known companies.

    Postings are first reduced to distinct (company, country, location) triples, so
    a hot company or city is one row per task before any join. A place has one id, so
    the pairs are distinct too.
    """
    triples = (src.jobs.filter(F.col("company_id").isNotNull())
               .select("company_id", "job_country", "job_location").distinct())
    known = triples.join(src.companies.select("company_id"), "company_id", "left_semi")
    return (known.join(locations, ["job_country", "job_location"])
            .select("company_id", "location_id"))


def bridge_job_title(src: Sources, shorts: DataFrame, titles: DataFrame) -> DataFrame:
    """Distinct (short-title id, full-title id) pairs found together on a posting."""
    pairs = (src.jobs.filter(F.col("job_title_short").isNotNull() & F.col("job_title").isNotNull())
             .select("job_title_short", "job_title").distinct())
    return (pairs.join(shorts, "job_title_short").join(titles, "job_title")
            .select("job_title_short_id", "job_title_id"))


COMPANY_FACT_KEY = ["company_id", "job_title_short_id", "job_country", "month_start_date"]


def fact_company_hiring_monthly(src: Sources, shorts: DataFrame) -> DataFrame:
    """Postings, salary median/min/max and three flag shares per company, title, country, month."""
    keyed = (F.col("company_id").isNotNull() & F.col(TS).isNotNull()
             & F.col("job_country").isNotNull() & F.col("job_title_short").isNotNull())
    posts = src.one_each(src.jobs.filter(keyed).select(
        "job_id", "company_id", "job_title_short", "job_country", month_start(TS).alias("month_start_date"),
        "salary_year_avg", "job_work_from_home", "job_health_insurance", "job_no_degree_mention"))
    known = posts.join(src.companies.select("company_id"), "company_id", "left_semi")
    s = F.col("salary_year_avg")
    return (known.join(shorts, "job_title_short")
            .groupBy(*COMPANY_FACT_KEY)
            .agg(F.count(F.lit(1)).alias("postings_count"),
                 F.median(s).alias("median_salary_year"),
                 F.min(s).alias("min_salary_year"),
                 F.max(s).alias("max_salary_year"),
                 flag_share("job_work_from_home").alias("remote_share"),
                 flag_share("job_health_insurance").alias("health_insurance_share"),
                 flag_share("job_no_degree_mention").alias("no_degree_mention_share")))


def company_locations(companies: DataFrame, locations: DataFrame, bridge: DataFrame) -> DataFrame:
    """The company-location bridge resolved to company and place names."""
    return (bridge.join(companies, "company_id").join(locations, "location_id")
            .select("company_id", "company_name", "location_id", "job_country", "job_location"))


def title_variants(shorts: DataFrame, titles: DataFrame, bridge: DataFrame,
                   title: str = "Data Engineer") -> DataFrame:
    """Full titles found under one short title."""
    wanted = shorts.filter(F.col("job_title_short") == F.lit(title))
    return (bridge.join(wanted, "job_title_short_id").join(titles, "job_title_id")
            .select("job_title_short_id", "job_title_short", "job_title_id", "job_title"))


def top_hiring_months(fact: DataFrame, companies: DataFrame, shorts: DataFrame, k: int = 10) -> DataFrame:
    """The k company-title-country-months with the most postings, with names."""
    order = [F.desc("postings_count"), F.desc_nulls_last("median_salary_year"),
             *[F.asc_nulls_last(c) for c in COMPANY_FACT_KEY]]
    top = top_k_ranked(fact, order, k)
    return (top.join(companies, "company_id", "left").join(shorts, "job_title_short_id", "left")
            .select("rank", "company_id", "company_name", "job_title_short", "job_country",
                    "month_start_date", "postings_count", "median_salary_year"))


COMPANY_TABLES = [
    "dim_company", "dim_job_title_short", "dim_job_title", "dim_location", "dim_date_month",
    "bridge_company_location", "bridge_job_title", "fact_company_hiring_monthly",
]


def publish_company_mart(store: TableStore, src: Sources) -> dict[str, DataFrame]:
    """Write the five dimensions and two bridges, then the fact; publish after all key checks."""
    db = "company_mart"
    dims = {
        f"{db}.dim_company": (lambda: dim_company(src), [pk_check(["company_id"])]),
        f"{db}.dim_job_title_short": (lambda: dim_job_title_short(src), [pk_check(["job_title_short_id"])]),
        f"{db}.dim_job_title": (lambda: dim_job_title(src), [pk_check(["job_title_id"])]),
        f"{db}.dim_location": (lambda: dim_location(src), [pk_check(["location_id"])]),
        f"{db}.dim_date_month": (lambda: company_dim_date_month(src), [pk_check(["month_start_date"])]),
    }
    paths = store.stage_all({name: rows for name, (rows, _c) in dims.items()})
    read = {name: store.spark.read.parquet(p) for name, p in paths.items()}
    shorts, titles = read[f"{db}.dim_job_title_short"], read[f"{db}.dim_job_title"]
    locations, companies = read[f"{db}.dim_location"], read[f"{db}.dim_company"]
    months = read[f"{db}.dim_date_month"]
    rest = {
        f"{db}.bridge_company_location": (
            bridge_company_location(src, locations),
            [pk_check(["company_id", "location_id"]), fk_check(["company_id"], companies),
             fk_check(["location_id"], locations)]),
        f"{db}.bridge_job_title": (
            bridge_job_title(src, shorts, titles),
            [pk_check(["job_title_short_id", "job_title_id"]), fk_check(["job_title_short_id"], shorts),
             fk_check(["job_title_id"], titles)]),
        f"{db}.fact_company_hiring_monthly": (
            fact_company_hiring_monthly(src, shorts),
            [pk_check(COMPANY_FACT_KEY), fk_check(["company_id"], companies),
             fk_check(["job_title_short_id"], shorts), fk_check(["month_start_date"], months)]),
    }
    paths |= store.stage_all({name: df for name, (df, _c) in rest.items()})
    checks = {**{n: c for n, (_d, c) in dims.items()}, **{n: c for n, (_d, c) in rest.items()}}
    return store.verify_and_register(paths, checks)


# Priority mart ---------------------------------------------------------------

DEFAULT_AS_OF = dt.datetime(2026, 1, 1)
REFRESH_AS_OF = dt.datetime(2026, 1, 2)


def role_levels(roles: DataFrame) -> DataFrame:
    """One row per role name with its smallest non-NULL level (NULL if none)."""
    return (roles.filter(F.col("role_name").isNotNull()).groupBy("role_name")
            .agg(F.min("priority_lvl").alias("priority_lvl")))


def priority_snapshot(src: Sources, roles: DataFrame, as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Postings whose short title is a priority role, with company name, level and load time.

    Roles are reduced to one row per name before the join, so a name listed under two
    ids cannot duplicate a posting; Spark broadcasts the small rule table.
    """
    levels = role_levels(roles)
    posts = (src.jobs.select("job_id", "company_id", "job_title_short", TS, "salary_year_avg")
             .join(levels, F.col("job_title_short") == F.col("role_name"), "left_semi"))
    posts = src.one_each(posts).join(levels, F.col("job_title_short") == F.col("role_name"))
    named = posts.join(src.companies.select("company_id", F.col("name").alias("company_name")),
                       "company_id", "left")
    return named.select("job_id", "job_title_short", "company_name", TS, "salary_year_avg",
                        F.col("priority_lvl").cast("int").alias("priority_lvl"),
                        F.lit(as_of).cast("timestamp_ntz").alias("updated_at"))


def priority_summary(snapshot: DataFrame) -> DataFrame:
    """Per short title: postings, smallest level, first and last update time."""
    return (snapshot.groupBy("job_title_short")
            .agg(F.count(F.lit(1)).alias("job_count"), F.min("priority_lvl").alias("priority_lvl"),
                 F.min("updated_at").alias("first_updated_at"),
                 F.max("updated_at").alias("last_updated_at")))


def check_snapshot_key(snapshot: DataFrame) -> DataFrame:
    return check_primary_key(snapshot, ["job_id"])


def publish_priority_mart(store: TableStore, src: Sources, roles: DataFrame,
                          as_of: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """Store the rule table and the initial snapshot built from it."""
    tables = store.publish_many({
        "priority_mart.priority_roles": (roles, [pk_check(["role_id"])]),
        "priority_mart.priority_jobs_snapshot": (priority_snapshot(src, roles, as_of),
                                                 [pk_check(["job_id"])]),
    })
    return tables["priority_mart.priority_jobs_snapshot"]


def refresh_priority_mart(store: TableStore, src: Sources, revised_roles: DataFrame,
                          as_of: dt.datetime = REFRESH_AS_OF) -> DataFrame:
    """Apply revised role rules to the stored snapshot by one keyed merge on job_id.

    The revised rules replace the stored role table; the complete desired snapshot is
    staged once with one batch time; the merge updates a changed level (and only the
    level and its time), inserts new postings and deletes postings no longer
    prioritised; the merged snapshot replaces the old one in one publish. The snapshot's
    report tells how many rows were updated, inserted, deleted and unchanged.
    """
    spark, name, key = store.spark, "priority_mart.priority_jobs_snapshot", ["job_id"]
    roles = store.publish("priority_mart.priority_roles", revised_roles, [pk_check(["role_id"])])
    source = spark.read.parquet(store.stage("priority_mart.priority_jobs_source", priority_snapshot(src, roles, as_of)))
    outcomes = merge_outcomes(spark.table(name), source, key, ["priority_lvl"], ["priority_lvl", "updated_at"])
    merged = Observation()
    counts = [F.count_if(F.col(OUTCOME) == outcome).alias(outcome) for outcome in OUTCOMES]
    path = store.stage(name, merged_rows(outcomes.observe(merged, *counts)))
    return store.verify_and_register({name: path}, {name: [pk_check(key)]}, {name: merged.get})[name]


# Reference SQL (DuckDB dialect, default parameters) over the source tables.
_POSTS = "(SELECT DISTINCT * FROM job_postings_fact)"

SKILL_DEMAND_MONTHLY_SQL = f"""
SELECT b.skill_id, CAST(date_trunc('month', p.job_posted_date) AS DATE) AS month_start_date,
       p.job_title_short, CAST(count(*) AS BIGINT) AS postings_count,
       CAST(count(*) FILTER (WHERE p.job_work_from_home) AS BIGINT) AS remote_postings_count,
       CAST(count(*) FILTER (WHERE p.job_health_insurance) AS BIGINT) AS health_insurance_postings_count,
       CAST(count(*) FILTER (WHERE p.job_no_degree_mention) AS BIGINT) AS no_degree_mention_postings_count
FROM {_POSTS} p JOIN (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b ON b.job_id = p.job_id
WHERE p.job_posted_date IS NOT NULL AND p.job_title_short IS NOT NULL
GROUP BY 1, 2, 3
"""

SKILLS_DIM_DATE_MONTH_SQL = """
SELECT m AS month_start_date, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month,
       CAST(quarter(m) AS INTEGER) AS quarter, 'Q-' || quarter(m) AS quarter_name,
       year(m) || '-Q' || quarter(m) AS year_quarter
FROM (SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS m
      FROM job_postings_fact WHERE job_posted_date IS NOT NULL)
"""

COMPANY_DIM_DATE_MONTH_SQL = """
SELECT m AS month_start_date, CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month
FROM (SELECT DISTINCT CAST(date_trunc('month', job_posted_date) AS DATE) AS m
      FROM job_postings_fact WHERE job_posted_date IS NOT NULL)
"""

DIM_JOB_TITLE_SHORT_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_title_short) AS INTEGER) AS job_title_short_id, job_title_short
FROM (SELECT DISTINCT job_title_short FROM job_postings_fact WHERE job_title_short IS NOT NULL)
"""

DIM_JOB_TITLE_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_title) AS INTEGER) AS job_title_id, job_title
FROM (SELECT DISTINCT job_title FROM job_postings_fact WHERE job_title IS NOT NULL)
"""

DIM_LOCATION_SQL = """
SELECT CAST(row_number() OVER (ORDER BY job_country, job_location) AS INTEGER) AS location_id,
       job_country, job_location
FROM (SELECT DISTINCT job_country, job_location FROM job_postings_fact
      WHERE job_country IS NOT NULL AND job_location IS NOT NULL)
"""

DIM_COMPANY_SQL = "SELECT company_id, name AS company_name FROM company_dim"

BRIDGE_COMPANY_LOCATION_SQL = f"""
WITH loc AS ({DIM_LOCATION_SQL})
SELECT DISTINCT p.company_id, l.location_id
FROM job_postings_fact p JOIN company_dim c ON c.company_id = p.company_id
JOIN loc l ON l.job_country = p.job_country AND l.job_location = p.job_location
"""

BRIDGE_JOB_TITLE_SQL = f"""
WITH s AS ({DIM_JOB_TITLE_SHORT_SQL}), t AS ({DIM_JOB_TITLE_SQL})
SELECT DISTINCT s.job_title_short_id, t.job_title_id
FROM job_postings_fact p JOIN s ON s.job_title_short = p.job_title_short
JOIN t ON t.job_title = p.job_title
"""

COMPANY_LOCATIONS_SQL = f"""
WITH loc AS ({DIM_LOCATION_SQL}), b AS ({BRIDGE_COMPANY_LOCATION_SQL})
SELECT b.company_id, c.name AS company_name, b.location_id, loc.job_country, loc.job_location
FROM b JOIN company_dim c ON c.company_id = b.company_id JOIN loc ON loc.location_id = b.location_id
"""

TITLE_VARIANTS_SQL = f"""
WITH s AS ({DIM_JOB_TITLE_SHORT_SQL}), t AS ({DIM_JOB_TITLE_SQL}), b AS ({BRIDGE_JOB_TITLE_SQL})
SELECT s.job_title_short_id, s.job_title_short, t.job_title_id, t.job_title
FROM b JOIN s ON s.job_title_short_id = b.job_title_short_id JOIN t ON t.job_title_id = b.job_title_id
WHERE s.job_title_short = 'Data Engineer'
"""

COMPANY_HIRING_MONTHLY_SQL = f"""
WITH s AS ({DIM_JOB_TITLE_SHORT_SQL})
SELECT p.company_id, s.job_title_short_id, p.job_country,
       CAST(date_trunc('month', p.job_posted_date) AS DATE) AS month_start_date,
       CAST(count(*) AS BIGINT) AS postings_count,
       median(p.salary_year_avg) AS median_salary_year,
       min(p.salary_year_avg) AS min_salary_year, max(p.salary_year_avg) AS max_salary_year,
       avg(CASE WHEN p.job_work_from_home THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS remote_share,
       avg(CASE WHEN p.job_health_insurance THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS health_insurance_share,
       avg(CASE WHEN p.job_no_degree_mention THEN 1.0::DOUBLE ELSE 0.0::DOUBLE END) AS no_degree_mention_share
FROM {_POSTS} p JOIN s ON s.job_title_short = p.job_title_short
WHERE p.company_id IN (SELECT company_id FROM company_dim)
  AND p.job_posted_date IS NOT NULL AND p.job_country IS NOT NULL
GROUP BY 1, 2, 3, 4
"""

TOP_HIRING_MONTHS_SQL = f"""
WITH s AS ({DIM_JOB_TITLE_SHORT_SQL}), f AS ({COMPANY_HIRING_MONTHLY_SQL})
SELECT CAST(row_number() OVER (ORDER BY f.postings_count DESC, f.median_salary_year DESC NULLS LAST,
         f.company_id, f.job_title_short_id, f.job_country, f.month_start_date) AS INTEGER) AS rank,
       f.company_id, c.name AS company_name, s.job_title_short, f.job_country, f.month_start_date,
       f.postings_count, f.median_salary_year
FROM f LEFT JOIN company_dim c ON c.company_id = f.company_id
LEFT JOIN s ON s.job_title_short_id = f.job_title_short_id
QUALIFY rank <= 10
"""

_SNAPSHOT = """
SELECT p.job_id, p.job_title_short, c.name AS company_name, p.job_posted_date, p.salary_year_avg,
       CAST(r.lvl AS INTEGER) AS priority_lvl, TIMESTAMP '{as_of}' AS updated_at
FROM (SELECT DISTINCT * FROM job_postings_fact) p
JOIN (SELECT role_name, min(priority_lvl) AS lvl FROM {roles} GROUP BY role_name) r
  ON r.role_name = p.job_title_short
LEFT JOIN company_dim c ON c.company_id = p.company_id
"""

PRIORITY_SNAPSHOT_SQL = _SNAPSHOT.format(as_of="2026-01-01 00:00:00", roles="priority_roles")

PRIORITY_REFRESH_SQL = f"""
WITH t AS ({_SNAPSHOT.format(as_of="2026-01-01 00:00:00", roles="priority_roles")}),
     s AS ({_SNAPSHOT.format(as_of="2026-01-02 00:00:00", roles="priority_roles_next")})
SELECT s.job_id, coalesce(t.job_title_short, s.job_title_short) AS job_title_short,
       CASE WHEN t.job_id IS NULL THEN s.company_name ELSE t.company_name END AS company_name,
       CASE WHEN t.job_id IS NULL THEN s.job_posted_date ELSE t.job_posted_date END AS job_posted_date,
       CASE WHEN t.job_id IS NULL THEN s.salary_year_avg ELSE t.salary_year_avg END AS salary_year_avg,
       s.priority_lvl,
       CASE WHEN t.job_id IS NOT NULL AND t.priority_lvl IS NOT DISTINCT FROM s.priority_lvl
            THEN t.updated_at ELSE s.updated_at END AS updated_at
FROM s LEFT JOIN t ON t.job_id = s.job_id
"""

PRIORITY_SUMMARY_SQL = f"""
SELECT job_title_short, CAST(count(*) AS BIGINT) AS job_count, min(priority_lvl) AS priority_lvl,
       min(updated_at) AS first_updated_at, max(updated_at) AS last_updated_at
FROM ({PRIORITY_REFRESH_SQL}) GROUP BY job_title_short
"""
