"""Appending the next CSV delivery to the loaded warehouse.

Every delivered record is judged first: it is loaded, or set aside for the first reason that
applies. The judgement is stored, and only then are the loaded records appended, parents
before children, so that the warehouse never holds a row without its parent. A load that
stopped goes on from the stored judgement and leaves out what it had appended already.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart import schemas
from talentmart.catalog import TableStore
from talentmart.plans.warehouse import LOAD_ORDER, QUARANTINE
from talentmart.progress import StepLog
from talentmart.sources.delivery import checked_records

LOADED = "loaded"
UNKNOWN_SOURCE = "unknown_source"


def _held_keys(table: DataFrame, columns: list[str], wanted: DataFrame) -> DataFrame:
    """Which of the wanted keys a table holds, with the table read once and not shuffled
    as long as the delivery's keys fit a broadcast."""
    return table.select(*columns).join(wanted.select(*columns).dropna().distinct(), columns, "left_semi").distinct()


def judge_source(records: DataFrame, name: str, warehouse: dict[str, DataFrame],
                 loaded: dict[str, DataFrame]) -> DataFrame:
    """``record_id``, ``record``, ``outcome`` and the typed ``row`` of one source's records.

    ``warehouse`` has the loaded tables and ``loaded`` the rows of this delivery that were
    judged 'loaded', both by source name; parents must have been judged before.
    """
    schema, key = schemas.SOURCES[name]
    row = F.struct(*[F.get("values", F.lit(i))["value"].try_cast(f.dataType).alias(f.name)
                     for i, f in enumerate(schema.fields)])
    rows = records.where(F.col("source") == name).select("record_id", "record", "values", "bad_values", row.alias("row"))
    empty_key = F.lit(False)
    for c in key:
        empty_key = empty_key | F.col(f"row.{c}").isNull()
    rows = rows.select("record_id", "record", "row",
                       F.when(F.col("values").isNull(), "malformed").when(F.size("bad_values") > 0, "bad value")
                       .when(empty_key, "null key").alias("fault"))

    def mark(rows: DataFrame, columns: list[str], held: DataFrame, fault: str, when_held: bool) -> DataFrame:
        """Give rows without a fault one if their key is held, or if it is not."""
        names = {c: f"_{c}" for c in columns}
        # Rows that are judged already have no key here and match nothing.
        keyed = rows.withColumns({k: F.when(F.col("fault").isNull(), F.col(f"row.{c}")) for c, k in names.items()})
        found = keyed.join(held.withColumnsRenamed(names).withColumn("_held", F.lit(True)), list(names.values()), "left")
        present = F.lit(True)
        for k in names.values():
            present = present & F.col(k).isNotNull()
        hit = present & (F.col("_held").isNotNull() if when_held else F.col("_held").isNull())
        return found.withColumn("fault", F.when(hit, fault).otherwise(F.col("fault"))).select(rows.columns)

    asked = rows.where("fault IS NULL").select("row.*")
    rows = mark(rows, key, _held_keys(warehouse[name], key, asked), "known key", True)
    for child, columns, parent, parent_columns in schemas.FOREIGN_KEYS:
        if child == name:
            wanted = asked.select(*[F.col(c).alias(p) for c, p in zip(columns, parent_columns)])
            parents = _held_keys(warehouse[parent], parent_columns, wanted).unionByName(
                loaded[parent].select(*parent_columns))
            rows = mark(rows, columns, parents.distinct().toDF(*columns), "no parent", False)
    first = (rows.where("fault IS NULL").groupBy(*[F.col(f"row.{c}").alias(f"_{c}") for c in key])
             .agg(F.min("record_id").alias("_first")))
    on = [F.col(f"row.{c}") == F.col(f"_{c}") for c in key]
    later = F.col("fault").isNull() & (F.col("record_id") > F.col("_first"))
    return rows.join(first, on, "left").select(
        "record_id", "record", F.when(later, "repeated key").otherwise(F.coalesce("fault", F.lit(LOADED))).alias("outcome"), "row")


def load_delivery(store: TableStore, delivery: DataFrame, delivery_id: str) -> DataFrame:
    """Append a delivery to the warehouse; ``record_id``, ``source`` and ``outcome`` per record.

    Records that are not loaded go to the quarantine with their outcome. Outcomes, the first
    that applies: 'malformed', 'bad value', 'null key', 'known key' (the warehouse has it), 'no
    parent', 'repeated key' (an earlier record of the delivery has it) and 'loaded'.

    Called again with the same ``delivery_id``, an unfinished load is completed and a finished
    one changes nothing; both give the same outcomes. Under another id, the same records are
    known keys. One load at a time is assumed.
    """
    spark = store.spark
    folder = f"{store.root}/_deliveries/{delivery_id}"
    log = StepLog(spark, folder)
    paths = log.finished("judged")
    resumed = paths is not None
    if not resumed:
        paths = _judge(store, delivery, folder)
        log.finish("judged", paths)
    judged = {name: spark.read.parquet(path) for name, path in paths.items()}
    if log.finished(LOADED) is None:
        for name in LOAD_ORDER:
            key = schemas.SOURCES[name][1] if resumed else None
            store.append(f"warehouse.{name}", judged[name].where(F.col("outcome") == LOADED).select("row.*"), key)
        for name, records in judged.items():
            payload = F.to_json(F.struct(F.lit(delivery_id).alias("delivery_id"), "record_id", "record"))
            aside = records.where(F.col("outcome") != LOADED).select(
                F.lit(name).alias("table_name"), F.col("outcome").alias("reason"), payload.alias("row_json"))
            store.append(QUARANTINE, aside, aside.columns if resumed else None)
        log.finish(LOADED, {})
    outcomes = [records.select("record_id", (F.lit(name) if name in schemas.SOURCES else F.col("source")).alias("source"), "outcome")
                for name, records in judged.items()]
    result = outcomes[0]
    for more in outcomes[1:]:
        result = result.unionByName(more)
    return result


def _judge(store: TableStore, delivery: DataFrame, folder: str) -> dict[str, str]:
    """Judge and store the records of every source; the folder of each."""
    spark, attempt, paths, loaded = store.spark, uuid.uuid4().hex[:8], {}, {}
    # Every source's judgement goes through its records several times, so they are read only once.
    checked = f"{folder}/records-{attempt}"
    checked_records(delivery).write.parquet(checked)
    records = spark.read.parquet(checked)
    warehouse = {name: spark.table(f"warehouse.{name}") for name in LOAD_ORDER}
    for name in LOAD_ORDER:
        paths[name] = f"{folder}/{name}-{attempt}"
        judge_source(records, name, warehouse, loaded).write.parquet(paths[name])
        loaded[name] = spark.read.parquet(paths[name]).where(F.col("outcome") == LOADED).select("row.*")
    paths[UNKNOWN_SOURCE] = f"{folder}/{UNKNOWN_SOURCE}-{attempt}"
    known = F.coalesce(F.col("source").isin(LOAD_ORDER), F.lit(False))
    (delivery.where(~known).select("record_id", "record", "source", F.lit("malformed").alias("outcome"))
     .write.parquet(paths[UNKNOWN_SOURCE]))
    return paths
