"""Profile the columns of source tables before they are loaded."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentmart import schemas
from talentmart.sources.tables import Sources


def table_profile(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: rows, missing, blank and distinct values, smallest and largest value.

    One pass takes all counts and ranges. Distinct values are counted as (column, value)
    pairs, which spreads them over all tasks.
    """
    def blank(f: T.StructField):
        if not isinstance(f.dataType, T.StringType):
            return F.lit(0).cast("long")
        return F.count_if(F.regexp_like(F.col(f.name), F.lit(r"(?U)^\s*\z")))

    numbered = list(enumerate(df.schema.fields, 1))
    ranges = df.agg(F.array(*[F.struct(
        F.lit(f.name).alias("column_name"), F.lit(at).alias("column_position"), F.count("*").alias("row_count"),
        F.count_if(F.col(f.name).isNull()).alias("null_count"), blank(f).alias("blank_count"),
        F.min(f.name).cast("string").alias("min_value"), F.max(f.name).cast("string").alias("max_value"))
        for at, f in numbered]).alias("columns")).select(F.inline("columns"))
    values = df.select(F.explode(F.array(*[F.struct(
        F.lit(at).alias("at"), F.col(f.name).cast("string").alias("value")) for at, f in numbered])).alias("v"))
    distinct = (values.select("v.*").where("value IS NOT NULL").distinct().groupBy("at")
                .agg(F.count("*").alias("distinct_count")))
    return ranges.join(distinct, F.col("column_position") == F.col("at"), "left").select(
        F.lit(table_name).alias("table_name"), "column_name", "column_position", "row_count", "null_count",
        "blank_count", F.coalesce("distinct_count", F.lit(0)).cast("long").alias("distinct_count"),
        "min_value", "max_value")


def warehouse_profile(src: Sources) -> DataFrame:
    """The profile of all columns of the four warehouse sources."""
    return reduce(DataFrame.unionByName, [table_profile(src.table(name), name) for name in schemas.SOURCES])
