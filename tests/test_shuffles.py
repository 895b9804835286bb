"""Wide or very many rows are shuffled once, on rows made up for the tests."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.plans import marts, staging, warehouse
from talentmart.session import configure
from talentmart.sources.tables import Sources


def shuffles_of(df, column: str, capsys) -> int:
    """How many shuffles of the plan carry a column."""
    capsys.readouterr()
    df.explain("formatted")
    moved = re.findall(r"^\(\d+\) Exchange\nInput \[\d+\]: \[(.*)\]$", capsys.readouterr().out, re.MULTILINE)
    return sum(f"{column}#" in columns for columns in moved)


@pytest.fixture
def src(spark):
    def rows(name, *values):
        names = schemas.SOURCES[name][0].names
        return spark.createDataFrame([tuple(v.get(c) for c in names) for v in values], schemas.SOURCES[name][0])

    jobs = [{"job_id": i, "company_id": c, "job_title": "t"} for i, c in enumerate([1, 1, 2, 9, None])]
    return Sources(rows("company_dim", {"company_id": 1, "name": "one"}, {"company_id": 2}),
                   rows("skills_dim", {"skill_id": 1, "skills": "sql"}), rows("job_postings_fact", *jobs, jobs[0], jobs[4]),
                   rows("skills_job_dim", {"skill_id": 1, "job_id": 0}))


@pytest.mark.parametrize("build, unknown", [(staging.staging_flat, 9), (marts.flat_postings, None)])
def test_postings_meet_their_companies_without_a_second_shuffle(spark, src, capsys, build, unknown):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        found = build(src)
        assert shuffles_of(found, "job_title", capsys) == 1
        assert [tuple(r) for r in found.select("job_id", "company_id", "company_name").orderBy("job_id").collect()] == [
            (0, 1, "one"), (1, 1, "one"), (2, 2, None), (3, unknown, None), (4, None, None)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_ids_are_shuffled_once_to_their_companies_and_once_back(spark, src, capsys):
    assert shuffles_of(staging.staging_flat(src), "job_id", capsys) == 3  # the third has the postings


def test_loaded_postings_are_not_searched_for_copies_again(spark, src, capsys):
    roles = spark.sql("SELECT 't' AS role_name, 2 AS priority_lvl")
    titled = Sources(src.companies, src.skills, src.jobs.withColumn("job_title_short", F.col("job_title")), src.bridge)
    warehouse.load_warehouse(TableStore(spark), titled)
    found = marts.priority_snapshot(warehouse.loaded_sources(spark, titled), roles)
    assert shuffles_of(found, "salary_year_avg", capsys) == 0
    assert [tuple(r) for r in found.select("job_id", "company_name", "priority_lvl").orderBy("job_id").collect()] == [
        (0, "one", 2), (1, "one", 2), (2, None, 2), (4, None, 2)]


def test_files_are_read_in_small_parts(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/numbers"
    spark.range(0, 3_000_000, 1, 1).select(F.rand(1)).write.parquet(path)  # 24 MB in one file
    spark.conf.set("spark.sql.files.minPartitionNum", 1)
    try:
        assert configure(spark).read.parquet(path).rdd.getNumPartitions() == 2
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
