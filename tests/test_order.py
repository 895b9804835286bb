"""Ranks, medians and first rows against Python, on values made up for the tests."""

from __future__ import annotations

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.operators.order import counted_values, exact_medians, first_rows
from talentmart.plans import nested, sampling, windows
from talentmart.sources.tables import Sources


@pytest.fixture(scope="module")
def values():
    """Groups with many ties, one with single values, a NULL group, and NULL values."""
    rng = random.Random(31)
    rows = [("ties", float(rng.choice([3, 7, 7, 7, 50]))) for _ in range(3000)]
    rows += [("many", rng.uniform(-1e6, 1e6)) for _ in range(1001)] + [("one", 2.5), (None, 4.0), (None, 5.0), ("none", None)]
    return rows


def test_places_of_values(spark, values):
    df = spark.createDataFrame(values, "g string, v double").repartition(6)
    for descending in (False, True):
        found = {(r.g, r.v): (r.rows, r.before, r.total) for r in counted_values(df, "v", "g", descending).collect()}
        expected = {}
        for g in {g for g, _ in values}:
            own = sorted([v for h, v in values if h == g and v is not None], reverse=descending)
            for at, v in enumerate(own):
                expected.setdefault((g, v), (own.count(v), at, len(own)))
        assert found == expected


def test_medians(spark, values):
    df = spark.createDataFrame(values, "g string, v double")
    own = {g: [v for h, v in values if h == g and v is not None] for g in {g for g, _ in values}}
    assert {r.g: r.median for r in exact_medians(df, "v", "g").collect()} == {g: statistics.median(v) for g, v in own.items() if v}
    assert exact_medians(df, "v").first()[0] == statistics.median(itertools.chain(*own.values()))
    assert exact_medians(df.where("g = 'none'"), "v").first()[0] is None


def test_first_rows_with_any_k(spark):
    df = spark.range(20_000).select((F.col("id") * 7919 % 20_000).alias("n")).repartition(9)
    for k in (0, 10, 5_000, 30_000):
        found = first_rows(df, [F.desc("n")], k).collect()
        assert sorted((r.rank, r.n) for r in found) == [(i + 1, 19_999 - i) for i in range(min(k, 20_000))]


@pytest.fixture(scope="module")
def postings(spark):
    """3,000 hourly-paid postings that tie at the highest pay, 2,500 below, and repeated rows."""
    pay = [100.0] * 3000 + [float(i % 50) for i in range(2500)] + [None] * 10
    rows = [(i, 1, "AB"[i % 2] if i % 5 else None, *[None] * 12, p) for i, p in enumerate(pay)]
    table = spark.createDataFrame(rows + rows[:500], schemas.JOB_POSTINGS_FACT)
    return Sources(None, None, table, None), {r[0]: (r[2], r[15]) for r in rows if r[15] is not None}


@pytest.mark.parametrize("k", [10, 4000])
def test_pay_ranks_with_many_ties(postings, k):
    src, pay = postings
    order = sorted((p for _, p in pay.values()), reverse=True)
    found = {r.job_id: r.rank_hourly_salary for r in windows.top_hourly_pay_rank(src, k).collect()}
    first = {p: order.index(p) + 1 for p in set(order)}
    assert found == {i: first[p] for i, (_, p) in pay.items() if first[p] <= k}
    found = {r.job_id: r.rank_hourly_salary for r in windows.top_hourly_pay_rank_in_title(src, k).collect()}
    titles = {t: sorted((p for u, p in pay.values() if u == t), reverse=True) for t in ("A", "B", None)}
    first = {(t, p): own.index(p) + 1 for t, own in titles.items() for p in set(own)}
    assert found == {i: first[t, p] for i, (t, p) in pay.items() if p >= order[k - 1]}


@pytest.mark.parametrize("k", [20, 2000])
def test_numbering_and_sampling_with_any_k(postings, k):
    src, _ = postings
    numbered = windows.postings_numbered_by_age(src, k).collect()
    assert sorted((r.row_num, r.job_id) for r in numbered) == [(i + 1, i) for i in range(k)]
    drawn = [r.job_id for r in sampling.random_sample_postings(src, k).collect()]
    assert len(drawn) == len(set(drawn)) == k
    assert sorted(drawn) == sorted(r.job_id for r in sampling.random_sample_postings(src, k).collect())


def test_stored_skill_lists(spark):
    """Pairs and salaries per type from lists, with NULLs, a repeated name and hot skills."""
    rng = random.Random(5)
    skills = [("lang", "sql"), ("lang", "python"), (None, "excel"), ("db", None), ("db", "sql"), ("cloud", "aws")]
    rows = [(float(rng.randint(1, 9)) if i % 3 else None, None if i % 7 == 0 else
             [skills[0]] + rng.sample(skills[1:], rng.randint(0, 5))) for i in range(400)]
    flat = spark.createDataFrame(rows, "salary_year_avg double, skills_and_types array<struct<type:string,name:string>>")
    sets = [{name for _, name in found if name} for _, found in rows if found]
    expected = {}
    for a, b in itertools.combinations(["aws", "excel", "python", "sql"], 2):
        both, one, two = (sum(s >= set(x) for s in sets) for x in ((a, b), (a,), (b,)))
        expected[a, b] = (both, pytest.approx(both * 400 / (one * two)))
    assert {(r.skill_a, r.skill_b): (r.postings_count, r.lift) for r in nested.skill_pairs(flat).collect()} == expected
    by_type = {}
    for salary, found in rows:
        for kind, _ in found or []:
            by_type.setdefault(kind, []).append(salary)
    assert {r.skill_type: (r.median_salary, r.skill_rows) for r in nested.salary_by_skill_type(flat).collect()} == {
        kind: (statistics.median(x for x in own if x is not None), len(own)) for kind, own in by_type.items()}
    assert nested.skill_pairs(flat.limit(0)).collect() == []
