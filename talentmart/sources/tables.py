"""Read the warehouse sources by column name into their declared types.

A source folder holds one Parquet file (or folder) per table, named after the
table. Columns are selected by name and cast, so extra columns are ignored and a
column in another position still lands in the right place.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentmart import schemas


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select the schema's columns by name and cast each to its declared type."""
    return df.selectExpr(*[f"CAST(`{f.name}` AS {f.dataType.simpleString()}) AS `{f.name}`"
                           for f in schema.fields])


def read_table(spark: SparkSession, source_dir: str, name: str,
               schema: T.StructType | None = None) -> DataFrame:
    """Read ``{source_dir}/{name}.parquet`` and conform it to ``schema`` if given."""
    df = spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")
    return conform(df, schema) if schema is not None else df


TableOrLoader = DataFrame | Callable[[], DataFrame | None] | None

TABLE_NAMES = ("company_dim", "skills_dim", "job_postings_fact", "skills_job_dim",
               "priority_roles", "priority_roles_next")


class Sources:
    """The raw warehouse sources and the two priority rule tables, as delivered.

    Each table is a DataFrame, or a function that reads it the first time it is
    used, so a job touches only the tables it needs. ``unique`` tells that no key of the four
    sources is held by two rows, so that nobody need look for copies.
    """

    def __init__(self, company_dim: TableOrLoader, skills_dim: TableOrLoader,
                 job_postings_fact: TableOrLoader, skills_job_dim: TableOrLoader,
                 priority_roles: TableOrLoader = None, priority_roles_next: TableOrLoader = None,
                 unreadable: Callable[[str], DataFrame] | None = None, unique: bool = False):
        self._tables: dict[str, TableOrLoader] = {
            "company_dim": company_dim, "skills_dim": skills_dim,
            "job_postings_fact": job_postings_fact, "skills_job_dim": skills_job_dim,
            "priority_roles": priority_roles, "priority_roles_next": priority_roles_next}
        self._unreadable = unreadable
        self.unique = unique

    def table(self, name: str) -> DataFrame | None:
        value = self._tables[name]
        if callable(value) and not isinstance(value, DataFrame):
            value = value()
            self._tables[name] = value
        return value

    def unreadable(self, name: str) -> DataFrame | None:
        """Delivered rows of a source that do not fit its types; None if its format has types."""
        return self._unreadable(name) if self._unreadable else None

    company_dim = property(lambda self: self.table("company_dim"))
    skills_dim = property(lambda self: self.table("skills_dim"))
    job_postings_fact = property(lambda self: self.table("job_postings_fact"))
    skills_job_dim = property(lambda self: self.table("skills_job_dim"))
    priority_roles = property(lambda self: self.table("priority_roles"))
    priority_roles_next = property(lambda self: self.table("priority_roles_next"))

    # Names used throughout the library.
    companies = property(lambda self: self.table("company_dim"))
    skills = property(lambda self: self.table("skills_dim"))
    jobs = property(lambda self: self.table("job_postings_fact"))
    bridge = property(lambda self: self.table("skills_job_dim"))

    def one_each(self, jobs: DataFrame) -> DataFrame:
        """One row per posting of ``jobs``, which are rows of this source; see :func:`distinct_postings`."""
        return jobs if self.unique else distinct_postings(jobs)


def optional(read: Callable[[], DataFrame]) -> Callable[[], DataFrame | None]:
    """A loader that gives None when the table's file does not exist."""
    def load() -> DataFrame | None:
        try:
            return read()
        except Exception as exc:  # a folder without rule tables is still a warehouse
            if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
                raise
            return None
    return load


def read_sources(spark: SparkSession, source_dir: str) -> Sources:
    """The four warehouse sources and, when present, the role rule tables, read on first use."""
    def reader(name: str, schema: T.StructType) -> Callable[[], DataFrame]:
        return lambda: read_table(spark, source_dir, name, schema)

    tables: dict[str, TableOrLoader] = {
        name: reader(name, schema) for name, (schema, _key) in schemas.SOURCES.items()}
    for name in ("priority_roles", "priority_roles_next"):
        tables[name] = optional(reader(name, schemas.PRIORITY_ROLES))
    return Sources(**tables)


def distinct_postings(jobs: DataFrame) -> DataFrame:
    """One row per job_id: rows sharing a job_id are exact copies of one posting.

    Filter before calling this where possible: a filter on any column keeps or drops
    all copies of a posting alike, and shrinks the shuffle on job_id. Copies are equal in
    every column, so whole rows are compared by hash, without a sort.
    Every column of ``jobs`` is read for that, so select the needed ones first.
    """
    return jobs.repartition("job_id").distinct()


def known_companies(jobs: DataFrame, companies: DataFrame) -> DataFrame:
    """``job_id`` and the columns of its company, for every posting whose company is known.

    Only ids meet the companies. Joined to whole postings by job_id, by which
    :func:`distinct_postings` has dealt them, this spares these a second shuffle.
    """
    ids = jobs.filter(F.col("company_id").isNotNull()).select("job_id", "company_id")
    # Copies are dropped where the ids are dealt by job_id anyway.
    return ids.join(companies, "company_id").repartition("job_id").distinct()


def distinct_bridge(bridge: DataFrame) -> DataFrame:
    """One row per (job_id, skill_id) pair of the posting-skill bridge, partitioned by job_id."""
    return bridge.repartition("job_id").dropDuplicates(["job_id", "skill_id"])
