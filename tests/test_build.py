"""Counts that jobs report, and builds that stop and go on."""

from __future__ import annotations

import uuid

import pytest

from talentmart import jobs, schemas
from talentmart.catalog import TableStore
from talentmart.plans import marts
from talentmart.plans.pipeline import PUBLISHED_TABLES
from talentmart.sources.tables import Sources
from tests.conftest import data_root


@pytest.fixture
def store(spark):
    return TableStore(spark)


@pytest.fixture
def src(spark):
    """Four postings made up for the tests, one of them without a title and one without a date."""
    table = lambda name, rows: spark.createDataFrame(rows, schemas.SOURCES[name][0])
    post = lambda i, title, day: (i, 1, title, title, None, None, None, True, None, None, True, False, "France", None, None, None)
    rows = spark.createDataFrame([post(i, t, None) for i, t in enumerate(["Data Engineer", "Data Analyst", None, "Data Engineer"])],
                                 schemas.JOB_POSTINGS_FACT)
    dated = rows.selectExpr(*[c if c != "job_posted_date" else
                              "CASE WHEN job_id < 3 THEN TIMESTAMP_NTZ'2024-03-04 05:00:00' END AS job_posted_date" for c in rows.columns])
    role = lambda rows: spark.createDataFrame(rows, schemas.PRIORITY_ROLES)
    return Sources(table("company_dim", [(1, "One"), (2, "Two")]), table("skills_dim", [(1, "sql", "lang"), (2, "aws", "cloud")]), dated,
                   table("skills_job_dim", [(1, 0), (1, 0), (2, 0), (1, 1), (1, 2), (2, 3), (1, 9)]),
                   role([(1, "Data Engineer", 1)]), role([(1, "Data Engineer", 2), (2, "Data Analyst", 1)]))


def test_jobs_report_what_they_wrote(spark, store, src):
    marts.publish_flat_mart(store, src)
    assert store.reported("flat_mart.job_postings") == {"rows": 4}
    marts.publish_skills_mart(store, src)
    assert [store.reported(f"skills_mart.{t}") for t in ("dim_skills", "dim_date_month", "fact_skill_demand_monthly")] == [
        {"rows": 2}, {"rows": 1}, {"rows": 3, "left_out": 2}]
    marts.publish_company_mart(store, src)
    assert [store.reported(f"company_mart.{t}")["rows"] for t in marts.COMPANY_TABLES] == [2, 2, 2, 0, 1, 0, 2, 2]
    name = "priority_mart.priority_jobs_snapshot"
    marts.publish_priority_mart(store, src, src.priority_roles)
    assert store.reported(name) == {"rows": 2}
    marts.refresh_priority_mart(store, src, src.priority_roles_next)
    assert store.reported(name) == {"rows": 3, "updated": 2, "inserted": 1, "deleted": 0, "unchanged": 0}
    marts.refresh_priority_mart(store, src, src.priority_roles)
    assert store.reported(name) == {"rows": 2, "updated": 2, "inserted": 0, "deleted": 1, "unchanged": 0}


def test_stopped_build_goes_on(spark, monkeypatch):
    """A build that is stopped inside every step ends with the tables of one without a stop."""
    folder, build, verify = f"{data_root()}/sf0.001", uuid.uuid4().hex, TableStore.verify_and_register
    contents = lambda: {t: sorted(map(repr, spark.table(t).drop("updated_at").collect())) for t in PUBLISHED_TABLES}
    jobs.build_all(spark, folder)
    expected, registered = contents(), []
    snapshot = "priority_mart.priority_jobs_snapshot"
    # The marts are built side by side, so all of them are stopped in one run.
    stops = [{"warehouse.quarantine"}, {"flat_mart.job_postings", "skills_mart.dim_skills", "company_mart.dim_company", snapshot}, {snapshot}]
    for number, stopped in enumerate(stops):
        def failing(self, paths, checks, counts=None):
            if stopped & paths.keys() and (counts or number < 2):  # the last stop is in the merge, which has counts
                raise RuntimeError("stopped for the test")
            registered.extend(paths)
            return verify(self, paths, checks, counts)

        monkeypatch.setattr(TableStore, "verify_and_register", failing)
        with pytest.raises(RuntimeError, match="stopped for the test"):
            jobs.build_all(spark, folder, build)
    monkeypatch.setattr(TableStore, "verify_and_register", verify)
    jobs.build_all(spark, folder, build)
    assert contents() == expected
    assert [registered.count(t) for t in ("warehouse.job_postings_fact", "flat_mart.job_postings", snapshot)] == [1, 1, 1]
