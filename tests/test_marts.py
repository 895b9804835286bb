"""Marts, nested lists, table changes and plan shapes on the test tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from talentmart import jobs
from talentmart.catalog import KeyCheckError, TableStore
from talentmart.operators.quality import pk_check
from talentmart.plans import marts, nested, salaries, sampling, skills
from talentmart.plans.warehouse import loaded_sources
from talentmart.sources.tables import read_sources
from tests.conftest import data_root, duck_for, normalise

SMALL = "sf0.001"


@pytest.fixture(scope="module")
def src(spark):
    return read_sources(spark, f"{data_root()}/odd")


@pytest.fixture(scope="module")
def duck():
    return duck_for(f"{data_root()}/odd")


def test_flat_postings_has_one_row_per_posting_and_known_skills(spark, src, duck):
    flat = marts.flat_postings(src)
    assert flat.columns[-3:] == ["company_id", "company_name", "skills_and_types"]
    rows = flat.select("job_id", F.sort_array("skills_and_types").alias("s")).collect()
    assert len(rows) == len({r["job_id"] for r in rows})
    got = {r["job_id"]: [tuple(x) for x in r["s"]] if r["s"] is not None else None for r in rows}
    expected = {}
    pairs = duck.execute("""
        SELECT b.job_id, s.type, s.skills FROM (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b
        JOIN skills_dim s ON s.skill_id = b.skill_id
        WHERE b.job_id IN (SELECT job_id FROM job_postings_fact)""").fetchall()
    for job_id, typ, name in pairs:
        expected.setdefault(job_id, []).append((typ, name))
    n_posts = duck.execute("SELECT count(DISTINCT job_id) FROM job_postings_fact").fetchone()[0]
    assert len(got) == n_posts
    for job_id, lst in got.items():
        want = expected.get(job_id)
        if want is None:
            assert lst is None
        else:
            assert sorted(lst, key=repr) == sorted(want, key=repr)


def test_job_skill_arrays_keep_null_for_missing_skills(spark, src, duck):
    got = {r["job_id"]: sorted(r["skills"], key=repr) for r in nested.job_skill_arrays(src).collect()}
    rows = duck.execute("""
        SELECT p.job_id, list(s.skills) FROM (SELECT DISTINCT job_id FROM job_postings_fact) p
        LEFT JOIN (SELECT DISTINCT job_id, skill_id FROM skills_job_dim) b ON b.job_id = p.job_id
        LEFT JOIN skills_dim s ON s.skill_id = b.skill_id GROUP BY p.job_id""").fetchall()
    assert got == {j: sorted(lst, key=repr) for j, lst in rows}


def test_posting_skill_lists_are_sorted(spark, src):
    rows = nested.posting_skill_lists(src).collect()
    assert rows
    for r in rows:
        names = r["skill_names"]
        assert names == sorted(names, key=lambda s: (s is None, (s or "").encode()))
        assert r["first_skill"] == names[0]
        assert len(r["skills_struct"]) == len(names)
        second = r["skills_struct"][1]["type"] if len(r["skills_struct"]) > 1 else None
        assert r["second_skill_type"] == second


def test_random_sample_is_repeatable_across_partitionings(spark):
    src = read_sources(spark, f"{data_root()}/odd")
    a = {r["job_id"] for r in sampling.random_sample_postings(src, 25, 7).collect()}
    shuffled = type(src)(src.company_dim, src.skills_dim, src.job_postings_fact.repartition(5),
                         src.skills_job_dim)
    b = {r["job_id"] for r in sampling.random_sample_postings(shuffled, 25, 7).collect()}
    assert a == b and len(a) == 25
    assert a != {r["job_id"] for r in sampling.random_sample_postings(src, 25, 8).collect()}
    everything = sampling.random_sample_postings(src, 10**6, 7)
    assert everything.count() == src.jobs.select("job_id").distinct().count()


def test_approx_medians_stay_within_rank_bound(spark, src, duck):
    row = salaries.approx_market_median(src).collect()[0]
    values = sorted(v for (v,) in duck.execute(
        "SELECT salary_year_avg FROM (SELECT DISTINCT * FROM job_postings_fact) "
        "WHERE salary_year_avg IS NOT NULL").fetchall())
    n = len(values)
    assert row["salaried_count"] == n
    mid, bound = (n + 1) / 2, max(1.0, 0.001 * n)
    ranks = [i + 1 for i, v in enumerate(values) if v == row["approx_median_salary"]]
    assert any(abs(r - mid) <= bound for r in ranks)
    for r in skills.approx_skill_salary_medians(src, over=10).collect():
        assert r["demand_count"] > 10


def test_failed_key_check_keeps_the_old_table(spark):
    store = TableStore(spark)
    good = spark.createDataFrame([(1, "a"), (2, "b")], "id long, v string")
    store.publish("checks.keyed", good, [pk_check(["id"])])
    bad = spark.createDataFrame([(1, "a"), (1, "c")], "id long, v string")
    with pytest.raises(KeyCheckError):
        store.publish("checks.keyed", bad, [pk_check(["id"])])
    assert sorted(map(tuple, spark.table("checks.keyed").collect())) == [(1, "a"), (2, "b")]


def test_view_follows_table_while_copy_stays_frozen(spark):
    got = {(r["stage"], r["object_name"]): r["record_count"]
           for r in jobs.frozen_copy_counts(spark, f"{data_root()}/{SMALL}").collect()}
    assert len(got) == 9
    assert got[("initial", "copy")] == got[("after_delete", "copy")] == got[("after_reload", "copy")]
    assert got[("after_delete", "table")] < got[("initial", "table")]
    assert got[("after_delete", "view")] < got[("initial", "view")]
    assert got[("after_reload", "table")] <= got[("after_delete", "table")]


def test_warehouse_load_counts_add_up_and_rerun_is_stable(spark):
    folder = f"{data_root()}/odd"
    first = {r["table_name"]: tuple(r)[1:] for r in jobs.warehouse_load(spark, folder).collect()}
    second = {r["table_name"]: tuple(r)[1:] for r in jobs.warehouse_load(spark, folder).collect()}
    assert first == second
    for read, loaded, rejected in first.values():
        assert read == loaded + rejected
    for table, key in [("company_dim", ["company_id"]), ("job_postings_fact", ["job_id"]),
                       ("skills_job_dim", ["skill_id", "job_id"])]:
        t = spark.table(f"warehouse.{table}")
        assert t.count() == t.select(*key).distinct().count()
    assert first["job_postings_fact"][2] > 0 and first["skills_job_dim"][2] > 0


def test_build_all_counts_match_the_mart_queries(spark):
    folder = f"{data_root()}/{SMALL}"
    counts = {r["table_name"]: r["record_count"] for r in jobs.build_all(spark, folder).collect()}
    assert len(counts) == 18
    assert counts["flat_mart.job_postings"] == counts["warehouse.job_postings_fact"]
    loaded = loaded_sources(spark, read_sources(spark, folder))
    assert counts["company_mart.dim_job_title"] == marts.dim_job_title(loaded).count()
    fact = marts.fact_skill_demand_monthly(loaded)
    assert counts["skills_mart.fact_skill_demand_monthly"] == fact.count()
    assert counts["skills_mart.dim_skills"] == counts["warehouse.skills_dim"]


PLAN_JOBS = ["top_demanded_skills", "optimal_skills", "company_salary_lag", "running_sum_hourly_pay",
             "salary_by_skill_type", "posting_skill_lists", "hourly_pay_dense_rank", "top_hiring_companies",
             "postings_except_all_years", "fact"]


@pytest.mark.parametrize("name", PLAN_JOBS)
def test_plans_stay_in_the_jvm_and_avoid_nested_loops(spark, name):
    folder = f"{data_root()}/{SMALL}"
    if name == "fact":
        src = read_sources(spark, folder)
        df = marts.fact_company_hiring_monthly(src, marts.dim_job_title_short(src))
    else:
        df = getattr(jobs, name)(spark, folder)
    plan = df._jdf.queryExecution().executedPlan().toString()
    for bad in ("BatchEvalPython", "ArrowEvalPython", "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, f"{name} uses {bad}"


def test_posting_filter_reaches_the_parquet_scan(spark, capsys):
    df = jobs.top_demanded_skills(spark, f"{data_root()}/{SMALL}")
    capsys.readouterr()
    df.explain("formatted")
    plan = capsys.readouterr().out
    assert "EqualTo(job_title_short,Data Engineer), EqualTo(job_work_from_home,true)" in plan
    assert "ReadSchema: struct<job_id:bigint,job_title_short:string,job_work_from_home:boolean>" in plan
