"""Table changes as DataFrame transforms: update, delete, upsert and keyed merge.

The transforms do no I/O, so their results can be published with
``TableStore.publish`` or handed to a transactional table format instead.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart.operators.quality import check_primary_key

OUTCOME = "_merge_outcome"
OUTCOMES = ("updated", "inserted", "deleted", "unchanged")


class DuplicateKeyError(ValueError):
    """A change source holds a key more than once (or a NULL key)."""


def require_unique(df: DataFrame, key: list[str], what: str = "source") -> None:
    bad = check_primary_key(df, key)
    if bad.limit(1).count() > 0:
        sample = [r.asDict() for r in bad.limit(5).collect()]
        raise DuplicateKeyError(f"{what} has repeated or NULL keys {key}: {sample}")


def update_where(df: DataFrame, cond: Column, assignments: dict[str, Column]) -> DataFrame:
    """Set columns where ``cond`` is true; other rows (and NULL conditions) keep theirs."""
    hit = F.coalesce(cond, F.lit(False))
    return df.withColumns({c: F.when(hit, v).otherwise(F.col(c)) for c, v in assignments.items()})


def delete_where(df: DataFrame, cond: Column) -> DataFrame:
    """Remove rows where ``cond`` is true; rows where it is NULL stay."""
    return df.filter(~F.coalesce(cond, F.lit(False)))


def upsert(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Source rows replace target rows with the same key; other target rows stay."""
    require_unique(source, key)
    kept = target.join(source.select(*key), key, "left_anti")
    return kept.unionByName(source.select(target.columns))


def merge_outcomes(target: DataFrame, source: DataFrame, key: list[str],
                   watch: list[str], update_cols: list[str]) -> DataFrame:
    """Full keyed merge of ``source`` into ``target``, every row tagged with its outcome.

    * in both, a watched column differs (NULL-safely): 'updated', taking
      ``update_cols`` from the source and every other column from the target;
    * in both, no watched column differs: 'unchanged', the target row as it was;
    * only in the source: 'inserted';
    * only in the target: 'deleted' (these rows are not part of the new table).

    Presence is detected with marker columns, never a nullable value. The result has
    one row per key of either side; :func:`merged_rows` keeps the new table's rows.
    """
    require_unique(source, key)
    cols = target.columns
    s = source.select(*[F.col(c).alias(f"_s_{c}") for c in cols], F.lit(True).alias("_in_s"))
    t = target.select(*[F.col(c).alias(f"_t_{c}") for c in cols], F.lit(True).alias("_in_t"))
    on = None
    for k in key:
        cond = F.col(f"_s_{k}") == F.col(f"_t_{k}")
        on = cond if on is None else on & cond
    j = s.join(t, on, "full")
    in_s = F.coalesce(F.col("_in_s"), F.lit(False))
    in_t = F.coalesce(F.col("_in_t"), F.lit(False))
    differs = F.lit(False)
    for c in watch:
        differs = differs | ~F.col(f"_s_{c}").eqNullSafe(F.col(f"_t_{c}"))
    outcome = (F.when(in_s & in_t & differs, "updated").when(in_s & in_t, "unchanged")
               .when(in_s, "inserted").otherwise("deleted"))
    j = j.withColumn(OUTCOME, outcome)
    out = []
    for c in cols:
        from_source = F.col(OUTCOME) == "inserted"
        if c in update_cols:
            from_source = from_source | (F.col(OUTCOME) == "updated")
        out.append(F.when(from_source, F.col(f"_s_{c}")).otherwise(F.col(f"_t_{c}")).alias(c))
    return j.select(*out, OUTCOME)


def merged_rows(outcomes: DataFrame) -> DataFrame:
    """The merged table: every outcome except 'deleted'."""
    return outcomes.filter(F.col(OUTCOME) != "deleted").drop(OUTCOME)


def merge_counts(outcomes: DataFrame) -> DataFrame:
    """Rows per merge outcome."""
    return outcomes.groupBy(F.col(OUTCOME).alias("outcome")).agg(F.count(F.lit(1)).alias("rows"))
