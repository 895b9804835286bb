"""Dense surrogate ids for distinct values, computed without a global sort task.

The id of a value is one plus the number of distinct smaller values. The distinct
values are range-partitioned, so each partition holds a contiguous slice of the
order; each partition numbers its own slice after a local sort, and a partition's
offset is the number of values in all earlier partitions. Only one count per
partition reaches the final join, so no task ever holds all values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentmart.session import checkpoint_dir

_LOCAL_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def surrogate_keys(df: DataFrame, cols: list[str], id_col: str,
                   order: list[Column] | None = None,
                   partitions: int | None = None) -> DataFrame:
    """Number the distinct non-NULL tuples of ``cols`` 1..n in ascending order.

    ``order`` may replace the ascending column order with other sort expressions over
    ``cols`` (for example a descending number). Ids do not depend on the input's
    partitioning or row order. The ranged values are checkpointed so that the sampled
    range boundaries, and therefore the ids, stay fixed if a task is re-run.
    """
    checkpoint_dir(df.sparkSession)
    keep = F.lit(True)
    for c in cols:
        keep = keep & F.col(c).isNotNull()
    values = df.select(*cols).filter(keep).distinct()
    sort_exprs = order if order is not None else [F.col(c).asc() for c in cols]
    ranged = (values.repartitionByRange(partitions, *sort_exprs) if partitions
              else values.repartitionByRange(*sort_exprs))
    numbered = (ranged.sortWithinPartitions(*sort_exprs)
                .withColumn("_mid", F.monotonically_increasing_id())
                .checkpoint(eager=True))
    numbered = numbered.select(
        *cols,
        F.shiftright("_mid", _LOCAL_BITS).alias("_part"),
        F.col("_mid").bitwiseAND((1 << _LOCAL_BITS) - 1).alias("_local"))
    sizes = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part")) - F.col("_n")).alias("_offset"))
    # One row per partition: a size bounded by the partition count, not the data.
    return (numbered.join(F.broadcast(offsets), "_part")
            .select((F.col("_offset") + F.col("_local") + 1).cast("int").alias(id_col), *cols))
