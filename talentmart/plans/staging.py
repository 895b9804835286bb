"""The staging table of postings and the changes applied to it and to role tables.

The staging table holds every distinct posting with its company name. Deletes and
reloads rewrite it through the table store, so views that read it by name follow
each change, while a checkpointed session copy stays as it was.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.catalog import TableStore
from talentmart.operators.changes import delete_where, require_unique, update_where, upsert
from talentmart.operators.quality import pk_check
from talentmart.schemas import FACT_COLUMNS
from talentmart.session import checkpoint_dir
from talentmart.sources.tables import Sources, distinct_postings, known_companies

STAGING_TABLE = "staging.job_postings_flat"
STAGING_COLUMNS = FACT_COLUMNS + ["company_name"]
CUTOFF = dt.datetime(2024, 1, 1)


def staging_flat(src: Sources, since: dt.datetime | None = None) -> DataFrame:
    """Every distinct posting, or those from ``since`` on, with all fact columns and its company's name."""
    jobs = src.jobs
    if since is not None:
        jobs = jobs.filter(F.col("job_posted_date") >= F.lit(since).cast("timestamp_ntz"))
    names = known_companies(jobs, src.companies.select("company_id", F.col("name").alias("company_name")))
    return distinct_postings(jobs).join(names.drop("company_id"), "job_id", "left").select(*STAGING_COLUMNS)


def publish_staging(store: TableStore, src: Sources, name: str = STAGING_TABLE) -> DataFrame:
    return store.publish(name, staging_flat(src), [pk_check(["job_id"])])


def delete_postings_before(store: TableStore, cutoff: dt.datetime = CUTOFF,
                           name: str = STAGING_TABLE) -> DataFrame:
    """Rewrite the staging table without postings dated before ``cutoff``; undated rows stay."""
    current = store.spark.table(name)
    ts = F.col("job_posted_date")
    kept = delete_where(current, ts < F.lit(cutoff).cast("timestamp_ntz"))
    return store.publish(name, kept, [pk_check(["job_id"])])


def reload_postings_from(store: TableStore, src: Sources, cutoff: dt.datetime = CUTOFF,
                         name: str = STAGING_TABLE) -> DataFrame:
    """Replace all staging rows with the postings dated ``cutoff`` or later.

    New rows are matched to the table's columns by name and cast to its types, so the
    table definition stays as it is.
    """
    target_schema = store.spark.table(name).schema
    rows = staging_flat(src, since=cutoff)
    aligned = rows.select([F.col(f.name).cast(f.dataType).alias(f.name) for f in target_schema.fields])
    return store.publish(name, aligned, [pk_check(["job_id"])])


def create_priority_view(store: TableStore, roles: DataFrame, view: str,
                         roles_table: str, name: str = STAGING_TABLE) -> DataFrame:
    """Store the rules and a catalog view of staging rows whose title is a level-1 role."""
    store.publish(roles_table, roles.select("role_id", "role_name", "priority_lvl"))
    db = view.split(".")[0]
    store.ensure_database(db)
    store.spark.sql(f"""
        CREATE OR REPLACE VIEW {view} AS
        SELECT s.* FROM {name} s
        WHERE s.job_title_short IN (SELECT role_name FROM {roles_table} WHERE priority_lvl = 1)
    """)
    return store.spark.table(view)


def frozen_copy_counts(store: TableStore, src: Sources, roles: DataFrame,
                       copy_title: str = "Senior Data Engineer") -> DataFrame:
    """Row counts of the staging table, a view on it and a frozen session copy.

    The copy is a reliable checkpoint of the view's ``copy_title`` rows taken at the
    start; it lives in the checkpoint folder, so rewriting the table does not change it.
    """
    spark = store.spark
    checkpoint_dir(spark)
    publish_staging(store, src)
    view = create_priority_view(store, roles, "staging.priority_1_postings_base",
                                "staging.priority_rules_base")
    copy = view.filter(F.col("job_title_short") == F.lit(copy_title)).checkpoint(eager=True)
    counts = []

    def record(stage: str) -> None:
        for obj, df in (("table", spark.table(STAGING_TABLE)),
                        ("view", spark.table("staging.priority_1_postings_base")),
                        ("copy", copy)):
            counts.append((stage, obj, df.count()))

    record("initial")
    delete_postings_before(store)
    record("after_delete")
    reload_postings_from(store, src)
    record("after_reload")
    return spark.createDataFrame(counts, "stage string, object_name string, record_count bigint")


ROLE_DB = "role_rules"


def roles_schema_change(store: TableStore, roles: DataFrame) -> DataFrame:
    """Evolve a role table: add a flag, set it, rename table and column, retype, adjust.

    Adding a column is a catalog change (existing files read it as NULL); renames of
    the table are catalog changes; the rest are rewrites published in turn.
    """
    spark = store.spark
    draft, final = f"{ROLE_DB}.roles_draft", f"{ROLE_DB}.priority_roles"
    store.publish(draft, roles.select("role_id", "role_name"), [pk_check(["role_id"])])
    spark.sql(f"ALTER TABLE {draft} ADD COLUMNS (preferred_role BOOLEAN)")
    rid = F.col("role_id")
    flagged = update_where(spark.table(draft), rid.isin(1, 2), {"preferred_role": F.lit(True)})
    flagged = update_where(flagged, rid == 3, {"preferred_role": F.lit(False)})
    store.publish(draft, flagged)
    spark.sql(f"DROP TABLE IF EXISTS {final}")
    spark.sql(f"ALTER TABLE {draft} RENAME TO {final}")
    store.publish(final, spark.table(final).withColumnRenamed("preferred_role", "priority_lvl"))
    store.publish(final, spark.table(final).withColumn("priority_lvl", F.col("priority_lvl").cast("int")))
    adjusted = update_where(spark.table(final), rid == 3, {"priority_lvl": F.lit(3)})
    return store.publish(final, adjusted, [pk_check(["role_id"])])


def roles_upsert(store: TableStore, target: DataFrame, source: DataFrame,
                 name: str = f"{ROLE_DB}.stored_roles") -> DataFrame:
    """Store ``target``, then upsert ``source`` into it by role_id and store the result."""
    require_unique(source, ["role_id"])
    store.publish(name, target, [pk_check(["role_id"])])
    merged = upsert(store.spark.table(name), source, ["role_id"])
    return store.publish(name, merged, [pk_check(["role_id"])])


# Reference SQL (DuckDB dialect) over the source tables.
_STAGED = """(SELECT p.*, c.name AS company_name FROM (SELECT DISTINCT * FROM job_postings_fact) p
  LEFT JOIN company_dim c ON c.company_id = p.company_id)"""

STAGING_FLAT_SQL = f"""
SELECT job_id, job_title_short, job_title, job_location, job_via, job_schedule_type,
       job_work_from_home, search_location, job_posted_date, job_no_degree_mention,
       job_health_insurance, job_country, salary_rate, salary_year_avg, salary_hour_avg,
       company_id, company_name
FROM {_STAGED}
"""

DELETE_POSTINGS_BEFORE_2024_SQL = f"""
SELECT * FROM {_STAGED} WHERE NOT coalesce(job_posted_date < TIMESTAMP '2024-01-01', FALSE)
"""

RELOAD_POSTINGS_FROM_2024_SQL = f"""
SELECT * FROM {_STAGED} WHERE job_posted_date >= TIMESTAMP '2024-01-01'
"""

PRIORITY_LIVE_VIEW_SQL = f"""
SELECT * FROM {_STAGED}
WHERE job_title_short IN (SELECT role_name FROM priority_roles_next WHERE priority_lvl = 1)
"""

ROLES_UPSERT_SQL = """
SELECT role_id, role_name, priority_lvl FROM priority_roles
WHERE role_id NOT IN (SELECT role_id FROM priority_roles_next)
UNION ALL
SELECT role_id, role_name, priority_lvl FROM priority_roles_next
"""

ROLES_SCHEMA_CHANGE_SQL = """
SELECT role_id, role_name,
       CASE WHEN role_id = 3 THEN 3
            ELSE CAST(CASE WHEN role_id IN (1, 2) THEN TRUE WHEN role_id = 3 THEN FALSE END AS INTEGER)
       END AS priority_lvl
FROM priority_roles
"""
