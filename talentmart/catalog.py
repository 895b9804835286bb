"""Publishing tables: versioned Parquet folders behind Spark catalog tables.

Spark's Parquet tables cannot UPDATE, DELETE or MERGE in place, so every change is a
rewrite. ``TableStore.publish`` writes the new rows to a fresh folder, runs the
table's key checks on what was written and only then points the catalog table at
the new folder (``ALTER TABLE ... SET LOCATION``). Readers and views that resolve
the table by name see either the old or the new version; a failed check leaves the
old version in place. Old folders are kept, never deleted by the library, so an
earlier version stays readable until an operator removes it.

Rows are counted while they are written. A table's properties tell how many there were when it
was published, and what else its job counted (see ``TableStore.reported``).

One writer per table is assumed: two concurrent publishers of one table race on
the final pointer swap.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from talentmart.session import warehouse_root

Check = Callable[[DataFrame], DataFrame]
Rows = DataFrame | Callable[[], DataFrame]

REPORT = "published."


class KeyCheckError(RuntimeError):
    """Raised when a table's key check finds violations; nothing is published."""


def _split(name: str) -> tuple[str, str]:
    db, _, table = name.partition(".")
    if not table:
        raise ValueError(f"table name must be database.table, got {name!r}")
    return db, table


def side_by_side(spark: SparkSession, steps: Iterable[Callable[[], object]], at_once: int = 4) -> list:
    """Run independent steps at the same time and give their results in order.

    Spark shares its executors between them. Every step is run to its end, then the first
    error is raised.
    """
    with ThreadPoolExecutor(at_once) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(step)) for step in steps]
    return [step.result() for step in running]


class TableStore:
    """Writes, checks and registers tables under one shared root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None, run_id: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
        self.run_id = run_id or f"{stamp}-{uuid.uuid4().hex[:8]}"
        self._seq = 0
        self._written: dict[str, int] = {}

    # -- catalog -----------------------------------------------------------------
    def ensure_database(self, db: str) -> None:
        self.spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}` LOCATION '{self.root}/{db}.db'")

    def exists(self, name: str) -> bool:
        return self.spark.catalog.tableExists(name)

    def new_path(self, name: str) -> str:
        db, table = _split(name)
        self._seq += 1
        return f"{self.root}/{db}/{table}/v={self.run_id}-{self._seq:03d}-{uuid.uuid4().hex[:8]}"

    def register(self, name: str, path: str, counts: dict[str, int] | None = None) -> DataFrame:
        """Point catalog table ``name`` at the Parquet folder ``path`` and report its counts."""
        db, table = _split(name)
        self.ensure_database(db)
        new_schema = self.spark.read.parquet(path).schema
        if self.exists(name) and self.spark.table(name).schema == new_schema:
            self.spark.sql(f"ALTER TABLE `{db}`.`{table}` SET LOCATION '{path}'")
        else:
            # Dropping an external table removes only its catalog entry, not its files.
            self.spark.sql(f"DROP TABLE IF EXISTS `{db}`.`{table}`")
            self.spark.sql(f"CREATE TABLE `{db}`.`{table}` USING parquet LOCATION '{path}'")
        rows = self._written[path] if path in self._written else self.spark.read.parquet(path).count()
        report = ", ".join(f"'{REPORT}{k}' = '{n}'" for k, n in ({"rows": rows} | (counts or {})).items())
        self.spark.sql(f"ALTER TABLE `{db}`.`{table}` SET TBLPROPERTIES ({report})")
        self.spark.sql(f"REFRESH TABLE `{db}`.`{table}`")
        # Pinned to this version, so later publishes do not change the returned rows.
        return self.spark.read.parquet(path)

    def reported(self, name: str) -> dict[str, int]:
        """What was counted when the table was last published: ``rows``, and its job's own counts."""
        properties = self.spark.sql(f"SHOW TBLPROPERTIES {name}").collect()
        return {r["key"].removeprefix(REPORT): int(r["value"]) for r in properties if r["key"].startswith(REPORT)}

    def location(self, name: str) -> str:
        rows = self.spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter("col_name = 'Location'").collect()
        return rows[0]["data_type"] if rows else ""

    # -- writing -----------------------------------------------------------------
    def stage(self, name: str, df: DataFrame) -> str:
        """Write ``df`` to a new version folder of ``name`` without publishing it."""
        path, seen = self.new_path(name), Observation()
        df.observe(seen, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists").parquet(path)
        self._written[path] = seen.get["rows"]
        return path

    def stage_all(self, tables: dict[str, Rows]) -> dict[str, str]:
        """Write tables that do not need each other at the same time.

        A table may be given as a function, where making its DataFrame already runs jobs.
        """
        write = lambda name, rows: self.stage(name, rows if isinstance(rows, DataFrame) else rows())
        paths = side_by_side(self.spark, [lambda n=n, r=r: write(n, r) for n, r in tables.items()])
        return dict(zip(tables, paths))

    def append(self, name: str, df: DataFrame, key: list[str] | None = None) -> None:
        """Insert rows into a published table, matching columns by name and type.

        With ``key``, rows whose key the table already holds are left out, so that an
        append which stopped half-way can be repeated. Keys are otherwise not checked.
        """
        table = self.spark.table(name)
        rows = df.select([F.col(f"`{f.name}`").cast(f.dataType).alias(f.name) for f in table.schema.fields])
        if key:
            # The table is searched for the new keys, which are few beside its own.
            held = table.select(*key).join(rows.select(*key).distinct(), key, "left_semi")
            rows = rows.join(held.distinct(), key, "left_anti")
        rows.write.insertInto(name)
        # The rows may belong to a stream's own session, which refreshes only its own view.
        self.spark.catalog.refreshTable(name)

    def publish(self, name: str, df: DataFrame, checks: Iterable[Check] = ()) -> DataFrame:
        """Write, check and register one table; see :meth:`publish_many`."""
        return self.publish_many({name: (df, list(checks))})[name]

    def publish_many(self, tables: dict[str, tuple[DataFrame, list[Check]]]) -> dict[str, DataFrame]:
        """Write every table, run all checks on the written rows, then register all.

        A check takes the written table and returns its violations; any violation
        raises :class:`KeyCheckError` before a single table is registered.
        """
        paths = self.stage_all({name: df for name, (df, _unused) in tables.items()})
        return self.verify_and_register(paths, {n: c for n, (_d, c) in tables.items()})

    def verify_and_register(self, paths: dict[str, str], checks: dict[str, list[Check]],
                            counts: dict[str, dict[str, int]] | None = None) -> dict[str, DataFrame]:
        """Run each staged table's checks, then register every table, or none.

        ``counts`` are reported with the tables they belong to, beside their rows.
        """
        found = []
        probes = []
        for name, path in paths.items():
            written = self.spark.read.parquet(path)
            for check in checks.get(name, []):
                bad = check(written)
                probes.append(bad.limit(1).select(F.lit(len(found)).alias("check")))
                found.append((name, bad))
        if probes:
            # All checks run as one job, so their scans and shuffles run side by side.
            union = probes[0]
            for probe in probes[1:]:
                union = union.unionByName(probe)
            failed = sorted(r["check"] for r in union.collect())
            if failed:
                name, bad = found[failed[0]]
                sample = [r.asDict() for r in bad.limit(5).collect()]
                raise KeyCheckError(f"{name}: key check failed, e.g. {sample}")
        return {name: self.register(name, path, (counts or {}).get(name)) for name, path in paths.items()}
