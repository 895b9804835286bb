"""Operators on small hand-built rows, checked against brute-force Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from talentmart.functions import round_half_away, strip_prefix, unicode_trim
from talentmart.operators.changes import (DuplicateKeyError, merge_counts, merge_outcomes,
                                          merged_rows, upsert)
from talentmart.operators.keys import surrogate_keys
from talentmart.operators.quality import check_foreign_key, check_primary_key
from talentmart.operators.rows import repeat_rows
from talentmart.operators.windows import company_neighbour, running_totals
from talentmart.plans.sets import except_all
from talentmart.plans.warehouse import split_by_foreign_key, split_by_primary_key
from talentmart.session import configure


def test_round_half_away_on_binary_value(spark):
    df = spark.createDataFrame([(1.005,), (2.5,), (-2.5,), (0.125,), (None,)], "x double")
    got = [r[0] for r in df.select(round_half_away("x", 2)).collect()]
    assert got == [1.0, 2.5, -2.5, 0.13, None]
    got0 = [r[0] for r in df.select(round_half_away("x", 0)).collect()]
    assert got0 == [1.0, 3.0, -3.0, 0.0, None]


def test_unicode_trim_keeps_tabs_and_zero_width(spark):
    rows = [("  Data Engineer  ",), ("\tData\t",), ("​Data",), (None,)]
    df = spark.createDataFrame(rows, "t string")
    got = [r[0] for r in df.select(unicode_trim("t")).collect()]
    assert got == ["Data Engineer", "\tData\t", "​Data", None]


def test_strip_prefix_is_case_sensitive(spark):
    df = spark.createDataFrame([("via LinkedIn",), ("Via Indeed",), ("via ",), (None,)], "v string")
    got = [r[0] for r in df.select(strip_prefix("v", "via ")).collect()]
    assert got == ["LinkedIn", "Via Indeed", "", None]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_surrogate_keys_match_a_global_numbering(spark, parts):
    rng = random.Random(parts)
    words = ["Data", "data", "Data ", "Ünïcode", "", "Zeta", "a b"] + [
        "".join(rng.choice("abcXYZ ") for _ in range(rng.randint(1, 6))) for _ in range(300)]
    rows = [(w,) for w in words for _ in range(rng.randint(1, 3))] + [(None,)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "t string").repartition(parts)
    got = {r["t"]: r["id"] for r in surrogate_keys(df, ["t"], "id", partitions=parts).collect()}
    distinct = sorted({w for w in words}, key=lambda s: s.encode("utf-8"))
    assert got == {w: i + 1 for i, w in enumerate(distinct)}


def test_running_totals_share_values_between_peers(spark):
    base = dt.datetime(2024, 1, 1)
    rows = [(1, base, 10.0), (2, base, 5.0), (3, base + dt.timedelta(hours=30), 1.0),
            (4, None, 2.0), (5, None, 4.0), (6, base + dt.timedelta(minutes=1), 0.25),
            (7, base - dt.timedelta(days=40), 3.0)]
    df = spark.createDataFrame(rows, "id long, ts timestamp_ntz, v double")
    got = {r["id"]: (r["running_sum"], r["running_count"])
           for r in running_totals(df, "ts", "v").collect()}

    def key(ts):
        return (ts is None, ts or base)
    expected = {}
    for i, ts, _v in rows:
        peers = [v for _j, t, v in rows if key(t) <= key(ts)]
        expected[i] = (sum(peers), len(peers))
    assert got == expected


def test_company_neighbour_matches_sorted_scan(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 1)
    rows = []
    for i in range(200):
        company = rng.choice([None, 1, 2, 3])
        ts = None if rng.random() < 0.1 else base + dt.timedelta(hours=rng.choice([0, 0, 5, 30, 200, 900]))
        rows.append((i, company, ts, float(rng.randint(1, 9) * 1000)))
    df = spark.createDataFrame(rows, "job_id long, company_id long, ts timestamp_ntz, pay double")
    prev = {r["job_id"]: r["prev"] for r in
            company_neighbour(df, "company_id", "ts", "job_id", "pay", "prev", "previous").collect()}
    nxt = {r["job_id"]: r["nxt"] for r in
           company_neighbour(df, "company_id", "ts", "job_id", "pay", "nxt", "next").collect()}
    for company in (None, 1, 2, 3):
        ordered = sorted([r for r in rows if r[1] == company],
                         key=lambda r: (r[2] is None, r[2] or base, r[0]))
        for k, r in enumerate(ordered):
            assert prev[r[0]] == (ordered[k - 1][3] if k > 0 else None)
            assert nxt[r[0]] == (ordered[k + 1][3] if k + 1 < len(ordered) else None)


def test_except_all_keeps_surplus_copies_with_nulls(spark):
    a = spark.createDataFrame([(1, None), (1, None), (1, None), (2, "x"), (3, "y")], "k int, v string")
    b = spark.createDataFrame([(1, None), (2, "x"), (2, "x"), (4, "z")], "k int, v string")
    got = sorted(tuple(r) for r in except_all(a, b).collect())
    assert got == [(1, None), (1, None), (3, "y")]


def _snap(spark, rows):
    return spark.createDataFrame(rows, "job_id long, title string, salary double, priority_lvl int, "
                                       "updated_at string")


def test_merge_covers_all_four_outcomes(spark):
    target = _snap(spark, [(1, "DE", 100.0, 2, "t0"), (2, "SDE", 200.0, 1, "t0"),
                           (3, "SE", 300.0, 3, "t0"), (4, "DS", 400.0, None, "t0"),
                           (5, "ML", 500.0, 1, "t0")])
    source = _snap(spark, [(1, "DE", 100.0, 1, "t1"),      # level changed: update
                           (2, "SDE", 999.0, 1, "t1"),     # only salary changed: unchanged
                           (4, "DS", 400.0, 3, "t1"),      # NULL -> 3: update
                           (5, "ML", 500.0, None, "t1"),   # 1 -> NULL: update
                           (6, "DS", 600.0, 3, "t1")])     # new: insert
    outcomes = merge_outcomes(target, source, ["job_id"], ["priority_lvl"], ["priority_lvl", "updated_at"])
    merged = {r["job_id"]: tuple(r) for r in merged_rows(outcomes).collect()}
    assert merged == {1: (1, "DE", 100.0, 1, "t1"), 2: (2, "SDE", 200.0, 1, "t0"),
                      4: (4, "DS", 400.0, 3, "t1"), 5: (5, "ML", 500.0, None, "t1"),
                      6: (6, "DS", 600.0, 3, "t1")}
    counts = {r["outcome"]: r["rows"] for r in merge_counts(outcomes).collect()}
    assert counts == {"updated": 3, "unchanged": 1, "inserted": 1, "deleted": 1}
    again = merged_rows(merge_outcomes(merged_rows(outcomes), source, ["job_id"], ["priority_lvl"],
                                       ["priority_lvl", "updated_at"]))
    assert sorted(map(tuple, again.collect())) == sorted(merged.values())


def test_merge_with_empty_source_deletes_everything(spark):
    target = _snap(spark, [(1, "DE", 1.0, 1, "t0")])
    empty = _snap(spark, [])
    outcomes = merge_outcomes(target, empty, ["job_id"], ["priority_lvl"], ["priority_lvl"])
    assert merged_rows(outcomes).count() == 0


def test_merge_rejects_repeated_source_keys(spark):
    target = _snap(spark, [(1, "DE", 1.0, 1, "t0")])
    source = _snap(spark, [(7, "DE", 1.0, 1, "t1"), (7, "DE", 1.0, 1, "t1")])
    with pytest.raises(DuplicateKeyError):
        merge_outcomes(target, source, ["job_id"], ["priority_lvl"], ["priority_lvl"])


def test_upsert_updates_inserts_and_keeps(spark):
    schema = "role_id long, role_name string, priority_lvl int"
    target = spark.createDataFrame([(1, "DE", 2), (2, "SDE", 1), (3, "SE", 3)], schema)
    source = spark.createDataFrame([(1, "DE", 1), (4, "DS", None), (6, "SDE", 1)], schema)
    once = upsert(target, source, ["role_id"])
    twice = upsert(once, source, ["role_id"])
    expected = [(1, "DE", 1), (2, "SDE", 1), (3, "SE", 3), (4, "DS", None), (6, "SDE", 1)]
    assert sorted(map(tuple, once.collect())) == expected
    assert sorted(map(tuple, twice.collect())) == expected
    with pytest.raises(DuplicateKeyError):
        upsert(target, spark.createDataFrame([(None, "x", 1)], schema), ["role_id"])


def test_primary_and_foreign_key_checks(spark):
    child = spark.createDataFrame([(1, 10), (1, 10), (2, None), (None, 11), (3, 99)], "id long, parent long")
    parent = spark.createDataFrame([(10,), (11,)], "parent long")
    pk = {(r["id"], r["row_count"]) for r in check_primary_key(child, ["id"]).collect()}
    assert pk == {(1, 2), (None, 1)}
    fk = [(r["parent"], r["row_count"]) for r in check_foreign_key(child, ["parent"], parent).collect()]
    assert fk == [(99, 1)]


def test_primary_key_split_separates_repeats_conflicts_and_nulls(spark):
    rows = [(1, "a"), (1, "a"), (1, "a"), (2, "b"), (2, "c"), (None, "d"), (3, None)]
    df = spark.createDataFrame(rows, "id long, name string")
    loaded, rejected = split_by_primary_key(df, ["id"])
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, "a"), (3, None)]
    reasons = sorted((r["id"], r["reason"]) for r in rejected.collect() if r["id"] is not None)
    assert reasons == [(1, "repeated_row"), (1, "repeated_row"), (2, "duplicate_key"), (2, "duplicate_key")]
    assert rejected.filter(F.col("id").isNull()).count() == 1


@pytest.mark.parametrize("chunk", [1, 4, 1 << 20])
def test_repeat_rows_matches_python_repetition(spark, chunk):
    rows = [("a", 5), (None, 3), ("b", 0), ("c", 12), ("d", None), ("e", -2)]
    df = spark.createDataFrame(rows, "k string, n long")
    got = sorted((r["k"] for r in repeat_rows(df, "n", chunk=chunk).collect()), key=repr)
    assert got == sorted((k for k, n in rows if n for _ in range(max(n, 0))), key=repr)
    from_second = sorted((r["k"] for r in repeat_rows(df, "n", start=2, chunk=chunk).collect()), key=repr)
    assert from_second == sorted((k for k, n in rows if n for _ in range(max(n - 1, 0))), key=repr)


def test_primary_key_split_uses_stored_rows(spark):
    """The reduced rows are shuffled once, before they are stored, and not for each use."""
    df = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "id long, name string")
    loaded, rejected = split_by_primary_key(df, ["id"], lambda rows: rows.localCheckpoint())
    assert "Aggregate" not in loaded._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, "a"), (3, None)]
    assert sorted(r["reason"] for r in rejected.collect()) == ["duplicate_key", "duplicate_key", "repeated_row"]


def test_primary_key_split_reduces_only_rows_that_share_a_key(spark):
    df, seen = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b"), (2, "c"), (3, None)], "id long, name string"), []

    def stored(rows):
        seen.extend(r["id"] for r in rows.select("id").collect())
        return rows.localCheckpoint()

    loaded, _rejected = split_by_primary_key(df, ["id"], stored)
    assert set(seen) == {1, 2}
    assert sorted(map(tuple, loaded.collect()), key=repr) == [(1, "a"), (3, None)]


def test_primary_key_split_of_rows_that_are_all_key(spark):
    df = spark.createDataFrame([(1, 7), (1, 7), (1, 7), (2, 7), (None, 7)], "a long, b long")
    loaded, rejected = split_by_primary_key(df, ["b", "a"])
    assert sorted(map(tuple, loaded.collect())) == [(1, 7), (2, 7)]
    assert sorted(map(tuple, rejected.collect()), key=repr) == [(1, 7, "repeated_row"), (1, 7, "repeated_row"), (None, 7, "null_key")]


def test_foreign_key_split_keeps_null_keys(spark):
    child = spark.createDataFrame([(1, 10), (2, None), (3, 99), (4, 99)], "id long, parent long")
    kept, orphans = split_by_foreign_key(child, ["parent"], spark.createDataFrame([(10,), (10,), (None,)], "key long"), ["key"], "unknown")
    assert sorted(r["id"] for r in kept.collect()) == [1, 2]
    assert sorted(map(tuple, orphans.select("id", "reason").collect())) == [(3, "unknown"), (4, "unknown")]


def test_shuffles_start_in_many_partitions(spark):
    """A task's share of the rows stays small, however few partitions the session asks for."""
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        rows = configure(spark).range(4_000_000).repartition("id").groupBy(F.spark_partition_id()).count()
        assert rows.agg(F.max("count")).first()[0] < 2_000_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
