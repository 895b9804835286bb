"""Headed CSV ingest on small hand-written files."""

from __future__ import annotations

import json
import tempfile

from pyspark.sql import types as T

from talentmart import jobs, schemas
from talentmart.sources.csv import cast_failures, csv_ingest

SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("pay", T.DoubleType()),
    T.StructField("remote", T.BooleanType()),
])

# Made up for the test: quoted commas and quotes, an empty string, a NULL, a bad
# number, padded text and an extra column in another position.
TEXT = '''extra,id,name,pay,remote
x,1,"Acme, Inc.",100.5,true
x,2,"She said ""hi""",,false
x,3,"",abc,
x,4,,7,TRUE
x,5,  padded  ,1e3,false
'''


def _write(text: str) -> str:
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    path = f"{folder}/t.csv"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_ingest_types_quotes_nulls_and_empty_strings(spark):
    rows = sorted(tuple(r) for r in csv_ingest(spark, _write(TEXT), SCHEMA).collect())
    assert rows == [
        (1, "Acme, Inc.", 100.5, True),
        (2, 'She said "hi"', None, False),
        (3, "", None, None),
        (4, None, 7.0, True),
        (5, "  padded  ", 1000.0, False),
    ]


def test_cast_failures_report_only_unconvertible_values(spark):
    bad = cast_failures(spark, _write(TEXT), SCHEMA).collect()
    assert [(r["id"], r["pay"]) for r in bad] == [("3", "abc")]


def test_csv_ingest_rejects_missing_columns(spark):
    path = _write("id,name\n1,a\n")
    try:
        csv_ingest(spark, path, SCHEMA)
    except ValueError as exc:
        assert "pay" in str(exc) and "remote" in str(exc)
    else:
        raise AssertionError("missing columns were not reported")


def test_rows_with_bad_values_are_quarantined(spark):
    """Made-up sources with one company id and one salary that are no numbers."""
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    files = {
        "company_dim": "company_id,name\n1,One\nx2,Two\n",
        "skills_dim": "skill_id,skills,type\n1,sql,lang\n",
        "job_postings_fact": ",".join(schemas.FACT_COLUMNS) + "\n" + "".join(
            f"{job},{company},A,A,,,,true,,2024-01-02 03:04:05,,,,year,{pay},\n" for job, company, pay in [(1, 1, "5e4"), (2, "", "120k"), (3, 2, "")]),
        "skills_job_dim": "skill_id,job_id\n1,1\n1,2\n"}
    for name, text in files.items():
        with open(f"{folder}/{name}.csv", "w", encoding="utf-8") as file:
            file.write(text)
    counts = {r.table_name: tuple(r)[1:] for r in jobs.warehouse_load_csv(spark, folder).collect()}
    assert counts == {"company_dim": (2, 1, 1), "skills_dim": (1, 1, 0), "job_postings_fact": (3, 1, 2), "skills_job_dim": (2, 1, 1)}
    aside = sorted((r.table_name, r.reason) for r in spark.table("warehouse.quarantine").collect())
    assert aside == [("company_dim", "bad_value"), ("job_postings_fact", "bad_value"),
                     ("job_postings_fact", "unknown_company_id"), ("skills_job_dim", "unknown_job_id")]
    row = spark.table("warehouse.quarantine").where("reason = 'bad_value' AND table_name = 'job_postings_fact'").first()
    assert json.loads(row.row_json)["salary_year_avg"] == "120k"
