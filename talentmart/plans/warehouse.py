"""Loading the warehouse: typed, key-checked tables and a quarantine of rejected rows.

Each source is read by column name into its declared types; rows of text files with a value
that does not convert are rejected. Rows are first counted per primary key, for which only the
keys are shuffled. A row alone under its key is loaded from where it stands. The rows of any
other key are reduced to a row count and the smallest and largest row: when the two are equal
the key holds copies of one row (one is kept, the rest are repeats), otherwise the key is held
by different rows and all of them are rejected. Foreign keys are then checked parent first:
companies and skills, then postings against companies, then bridge rows against the loaded
postings and skills.

The keys held by several rows, their reduced rows and the keys without a parent are stored. They
are few, and a short stored list lets Spark pick them out of a table without shuffling it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.operators.quality import check_foreign_key, check_primary_key, pk_check
from talentmart.operators.rows import repeat_rows
from talentmart.sources.tables import Sources

QUARANTINE = "warehouse.quarantine"
LOAD_ORDER = ["company_dim", "skills_dim", "job_postings_fact", "skills_job_dim"]


def _key_present(key: list[str]):
    cond = F.lit(True)
    for c in key:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_by_primary_key(df: DataFrame, key: list[str],
                         stored: Callable[[DataFrame], DataFrame] = lambda rows: rows) -> tuple[DataFrame, DataFrame]:
    """(one row per valid key, rejected rows with a reason).

    ``stored`` may write rows that are used several times and give them back as read.
    """
    cols = df.columns
    keyed, count = df.filter(_key_present(key)), F.count(F.lit(1)).alias("_n")
    nulls = df.filter(~_key_present(key)).withColumn("reason", F.lit("null_key"))
    if set(key) == set(cols):  # rows with equal keys are copies
        copied = stored(keyed.groupBy(*key).agg(count))
        loaded, rejected = copied.select(*cols), nulls
    else:
        shared = stored(keyed.groupBy(*key).agg(count).filter("_n > 1").select(*key))
        row = F.struct(*[F.col(c) for c in cols])
        stats = (keyed.join(shared, key, "left_semi").groupBy(*key)
                 .agg(count, F.min(row).alias("_lo"), F.max(row).alias("_hi")))
        reduced = stored(stats.select("_lo.*", "_n", F.col("_lo").eqNullSafe(F.col("_hi")).alias("_same")))
        copied = reduced.filter("_same").drop("_same")
        loaded = keyed.join(shared, key, "left_anti").select(*cols).unionByName(copied.select(*cols))
        conflicting = stored(reduced.filter("NOT _same").select(*key))
        rejected = nulls.unionByName(keyed.join(conflicting, key, "left_semi").select(*cols)
                                     .withColumn("reason", F.lit("duplicate_key")))
    repeats = (repeat_rows(copied.filter("_n > 1").select(*cols, "_n"), "_n", start=2)
               .withColumn("reason", F.lit("repeated_row")))
    return loaded, repeats.unionByName(rejected)


def split_by_foreign_key(df: DataFrame, cols: list[str], parent: DataFrame, parent_cols: list[str],
                         reason: str, stored: Callable[[DataFrame], DataFrame] = lambda rows: rows,
                         ) -> tuple[DataFrame, DataFrame]:
    """(rows whose non-NULL key has a parent or whose key is NULL, orphans with a reason)."""
    unknown = stored(check_foreign_key(df, cols, parent, parent_cols).select(*cols))
    # A NULL key matches nothing, so its row is kept.
    return df.join(unknown, cols, "left_anti"), df.join(unknown, cols, "left_semi").withColumn("reason", F.lit(reason))


def _quarantine_rows(table: str, rejected: DataFrame) -> DataFrame:
    payload = F.to_json(F.struct(*[F.col(c) for c in rejected.columns if c != "reason"]))
    return rejected.select(F.lit(table).alias("table_name"), "reason", payload.alias("row_json"))


def load_warehouse(store: TableStore, src: Sources) -> DataFrame:
    """Publish the four typed warehouse tables and the quarantine; return load counts.

    Tables are written in dependency order (dimensions, fact, bridge); each foreign
    key check reads the parent as written. The catalog is switched to the new tables
    only after every table's primary key has been verified on the written rows.
    """
    spark = store.spark
    paths, rejected = {}, []
    written: dict[str, DataFrame] = {}
    for name in LOAD_ORDER:
        schema, key = schemas.SOURCES[name]
        stored = lambda rows: spark.read.parquet(store.stage(f"warehouse.{name}_checks", rows))
        loaded, bad = split_by_primary_key(src.table(name), key, stored)
        if name == "job_postings_fact":
            loaded, orphans = split_by_foreign_key(loaded, ["company_id"], written["company_dim"],
                                                   ["company_id"], "unknown_company_id", stored)
            bad = bad.unionByName(orphans)
        if name == "skills_job_dim":
            loaded, orphans = split_by_foreign_key(loaded, ["job_id"], written["job_postings_fact"],
                                                   ["job_id"], "unknown_job_id", stored)
            loaded, unknown = split_by_foreign_key(loaded, ["skill_id"], written["skills_dim"],
                                                   ["skill_id"], "unknown_skill_id", stored)
            bad = bad.unionByName(orphans).unionByName(unknown)
        paths[f"warehouse.{name}"] = store.stage(f"warehouse.{name}", loaded.select(schema.names))
        written[name] = spark.read.parquet(paths[f"warehouse.{name}"])
        rejected.append(_quarantine_rows(name, bad))
        if (unreadable := src.unreadable(name)) is not None:
            rejected.append(_quarantine_rows(name, unreadable.withColumn("reason", F.lit("bad_value"))))
    quarantine = rejected[0]
    for r in rejected[1:]:
        quarantine = quarantine.unionByName(r)
    paths[QUARANTINE] = store.stage(QUARANTINE, quarantine)
    checks = {f"warehouse.{n}": [pk_check(schemas.SOURCES[n][1])] for n in LOAD_ORDER}
    tables = store.verify_and_register(paths, checks)
    return load_counts(src, tables)


def load_counts(src: Sources, tables: dict[str, DataFrame]) -> DataFrame:
    """rows_read, rows_loaded and rows_rejected per source table."""
    parts = []
    for name in LOAD_ORDER:
        loaded = tables[f"warehouse.{name}"].agg(F.count(F.lit(1))).scalar()
        read = src.table(name).select(F.lit(1))
        if (unreadable := src.unreadable(name)) is not None:
            read = read.union(unreadable.select(F.lit(1)))
        parts.append(read.agg(F.count(F.lit(1)).alias("rows_read")).select(
            F.lit(name).alias("table_name"), "rows_read", loaded.alias("rows_loaded"),
            (F.col("rows_read") - loaded).alias("rows_rejected")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def loaded_sources(spark, src: Sources) -> Sources:
    """The published warehouse tables as a :class:`Sources` value, rule tables kept.

    Their keys were checked before they were published.
    """
    return Sources(
        company_dim=spark.table("warehouse.company_dim"),
        skills_dim=spark.table("warehouse.skills_dim"),
        job_postings_fact=spark.table("warehouse.job_postings_fact"),
        skills_job_dim=spark.table("warehouse.skills_job_dim"),
        priority_roles=src.priority_roles,
        priority_roles_next=src.priority_roles_next,
        unique=True)


def key_violations(src: Sources) -> DataFrame:
    """Every primary-key and foreign-key violation of the four sources, one row per key value."""
    parts = []
    for name, (_schema, key) in schemas.SOURCES.items():
        bad = check_primary_key(src.table(name), key)
        parts.append(_violation_rows(bad, name, "primary_key", key))
    for child, cols, parent, pcols in schemas.FOREIGN_KEYS:
        bad = check_foreign_key(src.table(child), cols, src.table(parent), pcols)
        parts.append(_violation_rows(bad, child, "foreign_key", cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _violation_rows(bad: DataFrame, table: str, check: str, cols: list[str]) -> DataFrame:
    any_null = F.lit(False)
    for c in cols:
        any_null = any_null | F.col(c).isNull()
    text = F.when(any_null, F.lit(None).cast("string")).otherwise(
        F.concat_ws(",", *[F.col(c).cast("string") for c in cols]))
    return bad.select(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"),
                      F.lit(",".join(cols)).alias("column_name"), text.alias("key_value"),
                      F.col("row_count").cast("long").alias("row_count"))


KEY_VIOLATIONS_SQL = """
SELECT 'company_dim' AS table_name, 'primary_key' AS check_name, 'company_id' AS column_name,
       CAST(company_id AS VARCHAR) AS key_value, CAST(count(*) AS BIGINT) AS row_count
FROM company_dim GROUP BY company_id HAVING count(*) > 1 OR company_id IS NULL
UNION ALL
SELECT 'skills_dim', 'primary_key', 'skill_id', CAST(skill_id AS VARCHAR), count(*)
FROM skills_dim GROUP BY skill_id HAVING count(*) > 1 OR skill_id IS NULL
UNION ALL
SELECT 'job_postings_fact', 'primary_key', 'job_id', CAST(job_id AS VARCHAR), count(*)
FROM job_postings_fact GROUP BY job_id HAVING count(*) > 1 OR job_id IS NULL
UNION ALL
SELECT 'skills_job_dim', 'primary_key', 'skill_id,job_id',
       CASE WHEN skill_id IS NULL OR job_id IS NULL THEN NULL ELSE CAST(skill_id AS VARCHAR) || ',' || CAST(job_id AS VARCHAR) END,
       count(*)
FROM skills_job_dim GROUP BY skill_id, job_id HAVING count(*) > 1 OR skill_id IS NULL OR job_id IS NULL
UNION ALL
SELECT 'job_postings_fact', 'foreign_key', 'company_id', CAST(company_id AS VARCHAR), count(*)
FROM job_postings_fact WHERE company_id IS NOT NULL
  AND company_id NOT IN (SELECT company_id FROM company_dim WHERE company_id IS NOT NULL)
GROUP BY company_id
UNION ALL
SELECT 'skills_job_dim', 'foreign_key', 'job_id', CAST(job_id AS VARCHAR), count(*)
FROM skills_job_dim WHERE job_id IS NOT NULL
  AND job_id NOT IN (SELECT job_id FROM job_postings_fact WHERE job_id IS NOT NULL)
GROUP BY job_id
UNION ALL
SELECT 'skills_job_dim', 'foreign_key', 'skill_id', CAST(skill_id AS VARCHAR), count(*)
FROM skills_job_dim WHERE skill_id IS NOT NULL
  AND skill_id NOT IN (SELECT skill_id FROM skills_dim WHERE skill_id IS NOT NULL)
GROUP BY skill_id
"""
