"""Salary estimates on made-up postings whose pay follows title and skills."""

from __future__ import annotations

import math
import random

import pytest

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.plans.estimates import publish_salary_estimates
from talentmart.sources.tables import Sources


@pytest.fixture(scope="module")
def src(spark):
    rng = random.Random(41)
    postings, bridge = [], []
    for i in range(1500):
        title, skills = rng.choice(["Data Analyst", "Data Engineer"]), rng.sample([1, 2, 3], rng.randint(0, 3))
        pay = 50_000 * (1.5 if title == "Data Engineer" else 1) * (1.4 if 1 in skills else 1) * rng.uniform(0.95, 1.05)
        known = rng.choice([pay, pay, None, 0.0])
        postings.append((i, None, title, rng.choice([title, None]), *[None] * 10, known, None))
        bridge += [(s, i) for s in skills]
    postings += [(5000, 7, "Unheard of", "É 语", *[None] * 10, None, 1e9), (5001, *[None] * 15), postings[3]]
    table = lambda name, rows: spark.createDataFrame(rows, schemas.SOURCES[name][0])
    return Sources(table("company_dim", []), table("skills_dim", [(1, "rust", None), (2, None, None), (3, "sql", "lang")]),
                   table("job_postings_fact", postings), table("skills_job_dim", bridge))


def test_estimates_follow_what_pay_depends_on(spark, src):
    store = TableStore(spark)
    rows = publish_salary_estimates(store, src).collect()
    assert len({r.job_id for r in rows}) == len(rows) == 1502
    assert all(r.estimated_salary > 0 and math.isfinite(r.estimated_salary) for r in rows)
    report = store.reported("analysis.salary_estimates")
    assert 0 < report["held_out_error"] < 0.5 * report["median_error"]


def test_without_salaries_there_are_still_estimates(spark, src):
    unpaid = Sources(src.companies, src.skills, src.jobs.where("salary_year_avg IS NULL"), src.bridge)
    rows = publish_salary_estimates(TableStore(spark), unpaid)
    assert rows.where("estimated_salary = 1").count() == rows.count() > 0
