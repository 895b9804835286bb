"""Reading the sources: tables on first use, optional rule tables, columns by name."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.sources.tables import read_sources

from tests.conftest import data_root


def test_rule_tables_are_optional_and_columns_are_taken_by_name(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    given = f"{data_root()}/sf0.001"
    for name in schemas.SOURCES:
        df = spark.read.parquet(f"{given}/{name}.parquet")
        # Reverse the column order and add a column the warehouse does not know.
        df.select(*reversed(df.columns), F.lit(1).alias("extra")).write.parquet(f"{folder}/{name}.parquet")
    src = read_sources(spark, folder)
    assert src.priority_roles is None and src.priority_roles_next is None
    for name, (schema, _key) in schemas.SOURCES.items():
        assert src.table(name).schema == schema
    jobs = src.jobs.orderBy("job_id").limit(5).collect()
    expected = read_sources(spark, given).jobs.orderBy("job_id").limit(5).collect()
    assert jobs == expected


def test_missing_source_table_fails_when_used(spark):
    folder = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    src = read_sources(spark, folder)
    with pytest.raises(Exception, match="PATH_NOT_FOUND|does not exist"):
        src.jobs.count()
