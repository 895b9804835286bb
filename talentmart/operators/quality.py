"""Distributed key checks and row counts.

The warehouse's keys are not enforced by the storage format, so every table is
checked before it is published. Each check is one aggregation or anti join; keys
are counted with map-side partial aggregation, so a hot key costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def check_primary_key(df: DataFrame, cols: list[str]) -> DataFrame:
    """Key values held by more than one row, or with a NULL part, with their row count."""
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    counts = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    return counts.filter((F.col("row_count") > 1) | any_null)


def check_foreign_key(child: DataFrame, cols: list[str], parent: DataFrame,
                      parent_cols: list[str] | None = None) -> DataFrame:
    """Non-NULL child key values with no parent row, with the child rows holding each."""
    parent_cols = parent_cols or cols
    keys = child.select(*cols)
    for c in cols:
        keys = keys.filter(F.col(c).isNotNull())
    counts = keys.groupBy(*cols).agg(F.count(F.lit(1)).alias("row_count"))
    parents = parent.select([F.col(p).alias(c) for c, p in zip(cols, parent_cols)]).distinct()
    return counts.join(parents, cols, "left_anti")


def pk_check(cols: list[str]):
    """A publish check for a primary key."""
    return lambda df: check_primary_key(df, cols)


def fk_check(cols: list[str], parent: DataFrame, parent_cols: list[str] | None = None):
    """A publish check for a foreign key into ``parent``."""
    return lambda df: check_foreign_key(df, cols, parent, parent_cols)


def table_row_counts(tables: dict[str, DataFrame], name_col: str = "table_name",
                     count_col: str = "record_count") -> DataFrame:
    """One (name, row count) row per table, as one union of global counts."""
    parts = [df.agg(F.count(F.lit(1)).alias(count_col))
             .select(F.lit(name).alias(name_col), F.col(count_col))
             for name, df in tables.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
