"""Appending a delivery of CSV records to the warehouse, on rows made up for the tests."""

from __future__ import annotations

import csv
import io
import json
import uuid

import pytest
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.plans.deliveries import load_delivery
from talentmart.plans.warehouse import LOAD_ORDER, load_warehouse
from talentmart.sources.delivery import delivered_values, delivery_cast_failures
from talentmart.sources.tables import Sources, read_sources, read_table
from tests.conftest import data_root


def posting(job: object, company: object = "", posted: str = "2026-01-05 10:00:00", title: str = "Data Engineer") -> str:
    return f"{job},{company},{title},{title},,,,true,,{posted},,,,year,90000.5,"


# source, record, expected outcome
RECORDS = [
    ("skills_job_dim", "2,100", "loaded"),  # its skill and its posting come later in the delivery
    ("company_dim", '7,"Smith, ""Bob"" & Co"', "loaded"),
    ("company_dim", "7,Other", "repeated key"),
    ("company_dim", "1,Known", "known key"),
    ("company_dim", "x1,Name", "bad value"),
    ("company_dim", ",Name", "null key"),
    ("company_dim", "8", "malformed"),
    ("company_dim", '8,"open', "malformed"),
    ("company_dim", '8,""', "loaded"),
    ("skills_dim", "2,spark,libraries", "loaded"),
    ("job_postings_fact", posting(100, 7, title='"Data\nEngineer"'), "loaded"),
    ("job_postings_fact", posting(101, 99), "no parent"),
    ("job_postings_fact", posting(101, 1), "loaded"),
    ("job_postings_fact", posting(101, 1), "repeated key"),
    ("job_postings_fact", posting(102, "", "2026-02-30 08:00:00"), "bad value"),
    ("job_postings_fact", posting(103), "loaded"),
    ("job_postings_fact", posting(10, 99), "known key"),
    ("skills_job_dim", "1,101", "loaded"),
    ("skills_job_dim", "1,102", "no parent"),  # its posting was set aside
    ("skills_job_dim", "5,10", "no parent"),
    ("skills_job_dim", "1,10", "known key"),
    ("skills_job_dim", "2,10", "loaded"),  # a further skill of an old posting
    ("skills_job_dim", "1,", "null key"),
    ("elsewhere", "1,2", "malformed"),
]


@pytest.fixture
def store(spark):
    """A warehouse with one company, skill, posting and bridge row."""
    table = lambda name, rows: spark.createDataFrame(rows, schemas.SOURCES[name][0])
    src = Sources(table("company_dim", [(1, "One")]), table("skills_dim", [(1, "sql", "programming")]),
                  table("job_postings_fact", [(10, 1, *[None] * 14)]), table("skills_job_dim", [(1, 10)]))
    store = TableStore(spark)
    load_warehouse(store, src)
    return store


@pytest.fixture
def delivery(spark):
    return spark.createDataFrame([(i, s, r) for i, (s, r, _) in enumerate(RECORDS)], "record_id long, source string, record string")


def tables(spark) -> dict[str, list]:
    columns = {name: schemas.SOURCES[name][0].names for name in LOAD_ORDER} | {"quarantine": ["table_name", "reason", "row_json"]}
    return {name: sorted(map(tuple, spark.table(f"warehouse.{name}").select(own).collect()), key=repr)
            for name, own in columns.items()}


def outcomes(df) -> list[str]:
    return [r.outcome for r in df.orderBy("record_id").collect()]


def test_every_outcome(spark, store, delivery):
    found = load_delivery(store, delivery, uuid.uuid4().hex)
    assert outcomes(found) == [outcome for _, _, outcome in RECORDS]
    held = tables(spark)
    assert held["company_dim"] == [(1, "One"), (7, 'Smith, "Bob" & Co'), (8, None)]
    assert held["skills_job_dim"] == [(1, 10), (1, 101), (2, 10), (2, 100)]
    assert [(r[0], r[1], r[3], r[14]) for r in held["job_postings_fact"]] == [
        (10, 1, None, None), (100, 7, "Data\nEngineer", 90000.5), (101, 1, "Data Engineer", 90000.5), (103, None, "Data Engineer", 90000.5)]
    aside = {json.loads(row)["record_id"]: (reason, json.loads(row)["record"]) for _, reason, row in held["quarantine"]}
    assert aside == {i: (outcome, record) for i, (_, record, outcome) in enumerate(RECORDS) if outcome != "loaded"}


def test_second_load_adds_nothing(spark, store, delivery):
    name = uuid.uuid4().hex
    first = outcomes(load_delivery(store, delivery, name))
    before = tables(spark)
    assert outcomes(load_delivery(store, delivery, name)) == first and tables(spark) == before
    again = outcomes(load_delivery(store, delivery, uuid.uuid4().hex))
    assert "loaded" not in again and again[0] == "known key"
    assert {t: rows for t, rows in tables(spark).items() if t != "quarantine"} == {t: before[t] for t in LOAD_ORDER}


@pytest.mark.parametrize("stop_at", [0, 2, 4])
def test_stopped_load_is_completed(spark, store, delivery, monkeypatch, stop_at):
    name, append, calls = uuid.uuid4().hex, TableStore.append, []

    def failing(self, table, rows, key=None):
        calls.append(table)
        if len(calls) == stop_at + 1:
            append(self, table, rows.where(F.rand(3) < 0.5), key)  # part of the rows arrived
            raise RuntimeError("stopped for the test")
        append(self, table, rows, key)

    monkeypatch.setattr(TableStore, "append", failing)
    with pytest.raises(RuntimeError):
        load_delivery(store, delivery, name)
    monkeypatch.setattr(TableStore, "append", append)
    assert outcomes(load_delivery(store, delivery, name)) == [outcome for _, _, outcome in RECORDS]
    held = tables(spark)
    assert [len(held[t]) for t in [*LOAD_ORDER, "quarantine"]] == [3, 2, 4, 4, 15]


@pytest.mark.parametrize("data", ["sf0.001", "odd"])
def test_equals_a_load_record_by_record(spark, data):
    folder = f"{data_root()}/{data}"
    store = TableStore(spark)
    load_warehouse(store, read_sources(spark, folder))
    keys = {n: {tuple(r) for r in spark.table(f"warehouse.{n}").select(*schemas.SOURCES[n][1]).collect()} for n in LOAD_ORDER}
    delivery = read_table(spark, folder, "delivery_csv")
    bad = {r.record_id for r in delivery_cast_failures(delivery).collect()}
    expected, added = {}, {n: set() for n in LOAD_ORDER}
    records = sorted(delivery.collect(), key=lambda r: (LOAD_ORDER.index(r.source), r.record_id))
    for r in records:
        schema, key = schemas.SOURCES[r.source]
        fields = next(csv.reader(io.StringIO(r.record, newline="")), [])
        row = dict(zip(schema.names, fields))
        if len(fields) != len(schema.names):
            expected[r.record_id] = "malformed"
        elif r.record_id in bad:
            expected[r.record_id] = "bad value"
        elif not all(row[c] for c in key):
            expected[r.record_id] = "null key"
        else:
            own = tuple(int(row[c]) for c in key)
            orphan = any(row[c] and (int(row[c]),) not in keys[parent] | added[parent]
                         for child, (c,), parent, _ in schemas.FOREIGN_KEYS if child == r.source)
            expected[r.record_id] = ("known key" if own in keys[r.source] else "no parent" if orphan
                                     else "repeated key" if own in added[r.source] else "loaded")
            if expected[r.record_id] == "loaded":
                added[r.source].add(own)
    found = load_delivery(store, delivery, uuid.uuid4().hex)
    assert {r.record_id: r.outcome for r in found.collect()} == expected


def test_records_are_split_once(spark):
    """Every field is taken from one split of its record, not from a split of its own."""
    records = spark.createDataFrame([(1, "company_dim", "7,Smith")], "record_id long, source string, record string")
    values = delivered_values(records)
    assert values._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all(") == 1
    assert [v.value for v in values.first()["values"]] == ["7", "Smith"]
