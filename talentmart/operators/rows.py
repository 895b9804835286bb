"""Expanding counted rows back into copies without putting a hot row in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Copies emitted by one task for one counted row; larger counts are split first.
COPIES_PER_CHUNK = 1 << 20


def repeat_rows(df: DataFrame, count_col: str, start: int = 1,
                chunk: int = COPIES_PER_CHUNK) -> DataFrame:
    """Each row ``count_col - start + 1`` times (none when that is below one), without ``count_col``.

    A row is first cut into chunks of at most ``chunk`` copies; the chunks are
    shuffled apart, so a row counted billions of times is written by many tasks.
    """
    cols = [c for c in df.columns if c != count_col]
    copies = F.col(count_col).cast("long") - F.lit(start - 1)
    counted = df.withColumn("_copies", copies).filter(F.col("_copies") > 0)
    chunks = (counted
              .withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                         F.floor((F.col("_copies") - 1) / chunk))))
              .withColumn("_size", F.least(F.lit(chunk).cast("long"),
                                           F.col("_copies") - F.col("_chunk") * chunk)))
    # Only rows with more than one chunk need spreading; the rest stay where they are.
    spread = chunks.filter(F.col("_copies") > chunk).repartition(*cols, "_chunk")
    local = chunks.filter(F.col("_copies") <= chunk)
    parts = local.unionByName(spread)
    return (parts.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), F.col("_size"))))
            .select(*cols))
