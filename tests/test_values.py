"""Expected rows of text, list and load queries, written out by hand for made-up sources."""

from __future__ import annotations

import json

import pytest

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.plans import nested, warehouse
from talentmart.sources.tables import Sources


def posting(job: int, title: str | None = None, short: str | None = None, company: int | None = None) -> tuple:
    return (job, company, short, title, *[None] * 12)


@pytest.fixture(scope="module")
def sources(spark):
    def make(companies=(), skills=(), postings=(), bridge=()) -> Sources:
        rows = dict(zip(schemas.SOURCES, (companies, skills, postings, bridge)))
        return Sources(*[spark.createDataFrame(list(r), schemas.SOURCES[n][0]) for n, r in rows.items()])
    return make


def found(df) -> dict:
    return {r[0]: tuple(r)[1:] for r in df.collect()}


def test_posting_skill_lists(sources):
    skills = [(1, "sql", "lang"), (2, "aws", "cloud"), (3, None, "db"), (4, "sql", None), (5, "Ada", "lang")]
    src = sources(skills=skills, postings=[posting(i) for i in (1, 2, 3)],
                  bridge=[(1, 1), (1, 1), (2, 1), (3, 1), (4, 1), (5, 1), (2, 2), (99, 2), (99, 3), (1, 77)])
    names = ["Ada", "aws", "sql", "sql", None]
    records = [("Ada", "lang"), ("aws", "cloud"), ("sql", "lang"), ("sql", None), (None, "db")]
    assert found(nested.posting_skill_lists(src)) == {1: (names, "Ada", records, "cloud"), 2: (["aws"], "aws", [("aws", "cloud")], None)}


def test_warehouse_load(spark, sources):
    """Every reason to reject a row, and the rows that stay."""
    src = sources(
        companies=[(1, "One"), (1, "One"), (1, "One"), (2, "Two"), (2, "Zwei"), (None, "None")],
        skills=[(1, "sql", None)],
        postings=[posting(1, company=1), posting(2, company=2), posting(3), posting(4, company=9), posting(5, "a"), posting(5, "b")],
        bridge=[(1, 1), (1, 1), (1, 4), (7, 3), (1, 3)])
    assert found(warehouse.load_warehouse(TableStore(spark), src)) == {
        "company_dim": (6, 1, 5), "skills_dim": (1, 1, 0), "job_postings_fact": (6, 2, 4), "skills_job_dim": (5, 2, 3)}
    held = {n: sorted(map(tuple, spark.table(f"warehouse.{n}").collect()), key=repr) for n in schemas.SOURCES}
    assert held == {"company_dim": [(1, "One")], "skills_dim": [(1, "sql", None)],
                    "job_postings_fact": [posting(1, company=1), posting(3)], "skills_job_dim": [(1, 1), (1, 3)]}
    aside = sorted((r.table_name, r.reason, *list(json.loads(r.row_json).values())[:2]) for r in spark.table("warehouse.quarantine").collect())
    assert [a[:2] for a in aside] == [
        ("company_dim", "duplicate_key"), ("company_dim", "duplicate_key"), ("company_dim", "null_key"),
        ("company_dim", "repeated_row"), ("company_dim", "repeated_row"),
        ("job_postings_fact", "duplicate_key"), ("job_postings_fact", "duplicate_key"),
        ("job_postings_fact", "unknown_company_id"), ("job_postings_fact", "unknown_company_id"),
        ("skills_job_dim", "repeated_row"), ("skills_job_dim", "unknown_job_id"), ("skills_job_dim", "unknown_skill_id")]
