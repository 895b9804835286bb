"""The full build: warehouse, then the flat, skills, priority and company marts.

The warehouse comes first; the marts do not need each other and are built at the same
time. Each step publishes its tables only after their key checks, so a failed step leaves
every earlier table in place. A build has an id, and a finished step notes its table folders
under ``{root}/_builds/{build_id}/``. Running the build again with the same id puts the tables of
finished steps back and runs only the others. A new id rebuilds everything; repeating the build
gives the same tables.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from talentmart.catalog import TableStore, side_by_side
from talentmart.operators.quality import table_row_counts
from talentmart.plans import marts
from talentmart.plans.warehouse import load_warehouse, loaded_sources
from talentmart.progress import StepLog
from talentmart.sources.tables import Sources

PUBLISHED_TABLES = [
    "warehouse.company_dim", "warehouse.skills_dim", "warehouse.job_postings_fact",
    "warehouse.skills_job_dim", "flat_mart.job_postings", "skills_mart.dim_skills",
    "skills_mart.dim_date_month", "skills_mart.fact_skill_demand_monthly",
    "priority_mart.priority_roles", "priority_mart.priority_jobs_snapshot",
] + [f"company_mart.{t}" for t in marts.COMPANY_TABLES]

STEP_TABLES = {
    "warehouse": ["warehouse.company_dim", "warehouse.skills_dim", "warehouse.job_postings_fact",
                  "warehouse.skills_job_dim", "warehouse.quarantine"],
    "flat_mart": ["flat_mart.job_postings"],
    "skills_mart": ["skills_mart.dim_skills", "skills_mart.dim_date_month",
                    "skills_mart.fact_skill_demand_monthly"],
    "priority_mart": ["priority_mart.priority_roles", "priority_mart.priority_jobs_snapshot"],
    "priority_refresh": ["priority_mart.priority_roles", "priority_mart.priority_jobs_snapshot"],
    "company_mart": [f"company_mart.{t}" for t in marts.COMPANY_TABLES],
}


def build_all(spark: SparkSession, src: Sources, root: str | None = None,
              build_id: str | None = None) -> DataFrame:
    """Rebuild the warehouse and the four marts; return each published table's row count."""
    store = TableStore(spark, root, run_id=build_id)
    log = StepLog(spark, f"{store.root}/_builds/{store.run_id}")

    def step(name: str, run: Callable[[], object]) -> None:
        done = log.finished(name)
        if done is not None:
            for table, path in done.items():
                store.register(table, path)
            return
        run()
        log.finish(name, {t: store.location(t) for t in STEP_TABLES[name]})

    def priority() -> None:
        # The refresh merges into the first snapshot, so that one is not put back once it is merged.
        if log.finished("priority_refresh") is None:
            step("priority_mart", lambda: marts.publish_priority_mart(store, wh, wh.priority_roles))
        step("priority_refresh", lambda: marts.refresh_priority_mart(store, wh, wh.priority_roles_next))

    step("warehouse", lambda: load_warehouse(store, src))
    wh = loaded_sources(spark, src)
    side_by_side(spark, [
        lambda: step("flat_mart", lambda: marts.publish_flat_mart(store, wh)),
        lambda: step("skills_mart", lambda: marts.publish_skills_mart(store, wh)),
        lambda: step("company_mart", lambda: marts.publish_company_mart(store, wh)),
        priority])
    counts = table_row_counts({t: spark.table(t) for t in PUBLISHED_TABLES})
    return counts.select("table_name", F.col("record_count").cast("long"))
