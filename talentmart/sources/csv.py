"""Headed CSV ingest: the warehouse's only external file format."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentmart import schemas
from talentmart.sources.tables import Sources, optional


# What the parser returns for a quoted empty field (""), so that it stays apart from
# an unquoted empty field, which means NULL.
_QUOTED_EMPTY = "\u0000\u0001"


def _raw(spark: SparkSession, path: str, multiline: bool) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"')
            .option("multiLine", multiline).option("mode", "PERMISSIVE")
            .option("emptyValue", _QUOTED_EMPTY)
            .csv(path))


def _typed(c: Column, field: T.StructField) -> Column:
    if isinstance(field.dataType, T.StringType):
        return F.when(c == _QUOTED_EMPTY, F.lit("")).otherwise(c)
    return F.when(c == _QUOTED_EMPTY, F.lit(None)).otherwise(c).try_cast(field.dataType)


def _as_text(raw: DataFrame) -> DataFrame:
    return raw.select([_typed(F.col(f"`{c}`"), T.StructField(c, T.StringType())).alias(c) for c in raw.columns])


def _unconvertible(schema: T.StructType):
    """Whether a raw row holds a non-empty value that does not convert to its type."""
    bad = F.lit(False)
    for f in schema.fields:
        c = F.col(f"`{f.name}`")
        bad = bad | (c.isNotNull() & (c != _QUOTED_EMPTY) & _typed(c, f).isNull())
    return bad


def csv_ingest(spark: SparkSession, path: str, schema: T.StructType | None = None,
               multiline: bool = True, keep_failures: bool = True) -> DataFrame:
    """Read a headed CSV, keep the named columns and cast them to ``schema``.

    Values are read as text and converted with ``try_cast``, so a value that does not
    parse becomes NULL; without ``keep_failures``, rows with such a value are left out, and
    :func:`cast_failures` gives them as they were delivered. Doubled quotes inside quoted fields are unescaped; an
    unquoted empty field is NULL and a quoted one is the empty string. Quoted
    fields may span lines, for which each file is read in a single task;
    ``multiline=False`` splits large files across tasks if no field spans lines.
    """
    raw = _raw(spark, path, multiline)
    if schema is None:
        return _as_text(raw)
    missing = [f.name for f in schema.fields if f.name not in raw.columns]
    if missing:
        raise ValueError(f"{path}: missing columns {missing}")
    if not keep_failures:
        raw = raw.where(~_unconvertible(schema))
    return raw.select([_typed(F.col(f"`{f.name}`"), f).alias(f.name) for f in schema.fields])


def cast_failures(spark: SparkSession, path: str, schema: T.StructType,
                  multiline: bool = True) -> DataFrame:
    """Rows of a headed CSV with a non-empty value that does not convert to its type."""
    raw = _raw(spark, path, multiline)
    return _as_text(raw.where(_unconvertible(schema)))


def read_csv_sources(spark: SparkSession, csv_dir: str, multiline: bool = True) -> Sources:
    """The four warehouse sources from ``{csv_dir}/{name}.csv``, typed by their schemas.

    Rows of the sources with a value that does not convert are no part of their table but are
    found under ``unreadable``. The two role rule tables are read too when their files are
    present. Each table is read the first time it is used.
    """
    base = csv_dir.rstrip("/")

    def reader(name: str, schema: T.StructType):
        return lambda: csv_ingest(spark, f"{base}/{name}.csv", schema, multiline, keep_failures=name not in schemas.SOURCES)

    def failures(name: str) -> DataFrame:
        return cast_failures(spark, f"{base}/{name}.csv", schemas.SOURCES[name][0], multiline)

    tables = {name: reader(name, schema) for name, (schema, _key) in schemas.SOURCES.items()}
    for name in ("priority_roles", "priority_roles_next"):
        tables[name] = optional(reader(name, schemas.PRIORITY_ROLES))
    return Sources(**tables, unreadable=failures)
