"""Exact nearest vectors by inner product, with a vector-approximation file.

Every component is reduced to one of 256 equal cells, a byte. The inner product of a query
with the centres of a vector's cells is off by no more than a bound that depends on the query
alone. The bytes of all vectors are scanned first. They settle which vectors can be among a
query's k best, and only these are read in full.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELLS = 256
_SCORES_AT_ONCE = 1 << 21


def quantise(vectors: np.ndarray, low: np.ndarray | float, width: np.ndarray | float) -> np.ndarray:
    """The cell of every component, in steps of ``width`` from ``low``."""
    return np.clip((vectors - low) / width, 0, CELLS - 1).astype(np.uint8)


def scan(cells: np.ndarray, ids: np.ndarray, low: float, width: float, queries: np.ndarray, query_ids: np.ndarray,
         k: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """Query and vector numbers, approximate scores, and how far two of these may be apart
    when the exact scores are equal, for all vectors that can be among a query's k best."""
    centres = low + (cells + 0.5) * width
    # A component lies half a cell from its centre at most; the rest covers rounding.
    apart = np.abs(queries).sum(axis=1) * (width * (1 + 1e-9) + 1e-12 * (abs(low) + CELLS * width))
    step = max(1, _SCORES_AT_ONCE // len(ids))
    for at in range(0, len(queries), step):
        scores = queries[at:at + step] @ centres.T
        scores[query_ids[at:at + step, None] == ids] = -np.inf
        least = np.partition(scores, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(scores), -np.inf)
        query, vector = np.nonzero((scores >= (least - apart[at:at + step])[:, None]) & (scores > -np.inf))
        yield at + query, vector, scores[query, vector], apart[at + query]


def finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))


def usable(vector: Column) -> Column:
    """Whether a vector is there, not empty, and all its components are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, finite), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, block_rows: int = 8192,
                    id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, the id and ``score`` of each query's k best vectors.

    A vector is no candidate for a query with its own id. Ties go to the smaller id. Vectors
    that are NULL or empty or hold a component that is not a finite number take no part, nor
    do rows without an id; vectors meet only those of their own length. Repeated rows count
    as one. Empty tables give no rows.

    Queries and cells are scanned in blocks of about ``block_rows``, with a byte for each
    component of a vector. Of equal vectors only the k + 1 smallest ids can be found, so no more
    are scanned.
    """
    def usable_rows(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & usable(F.col("v")))
                .groupBy("id").agg(F.min("v").alias("v")).withColumn("d", F.size("v")))

    found, asked = usable_rows(vectors), usable_rows(queries)
    copies = Window.partitionBy("v").orderBy("id")
    found = found.withColumn("copy", F.row_number().over(copies)).where(F.col("copy") <= k + 1).drop("copy")
    ranges = found.groupBy("d").agg(F.min(F.array_min("v")).alias("low"), F.max(F.array_max("v")).alias("high"))
    ranges = ranges.select("d", "low", F.greatest((F.col("high") - F.col("low")) / CELLS, F.lit(1e-300)).alias("width"))

    @F.pandas_udf("binary")
    def cells(v: pd.Series, low: pd.Series, width: pd.Series) -> pd.Series:
        return pd.Series([quantise(x, a, w).tobytes() for x, a, w in zip(v, low, width)], dtype=object)

    blocks = [max(1, -(-rows.count() // block_rows)) for rows in (found, asked)]
    deal = lambda rows, own, other, n, m: (
        rows.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(n)).cast("int"))
        .withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)))))
    file = found.join(ranges, "d").select("id", "d", "low", "width", cells("v", "low", "width").alias("cells"))

    def meet(known: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"query_id": wanted["id"][:0], "id": known["id"][:0], "near": np.empty(0), "apart": np.empty(0)})]
        if len(known) and len(wanted):
            ids, query_ids = known["id"].to_numpy(), wanted["id"].to_numpy()
            held = np.frombuffer(b"".join(known["cells"]), np.uint8).reshape(len(known), -1)
            for query, vector, near, apart in scan(held, ids, known["low"][0], known["width"][0],
                                                   np.stack(wanted["v"]), query_ids, k):
                out.append(pd.DataFrame({"query_id": query_ids[query], "id": ids[vector], "near": near, "apart": apart}))
        return pd.concat(out)

    id_type, keys = found.schema["id"].dataType.simpleString(), ["d", "x", "y"]
    near = (deal(file, "x", "y", *blocks).groupBy(*keys)
            .cogroup(deal(asked, "y", "x", *blocks[::-1]).groupBy(*keys))
            .applyInPandas(meet, f"query_id {id_type}, id {id_type}, near double, apart double"))
    # Over all blocks, fewer vectors can still reach the k-th.
    own = Window.partitionBy("query_id")
    least = F.max(F.when(F.col("place") == k, F.col("near"))).over(own)
    near = (near.withColumn("place", F.row_number().over(own.orderBy(F.desc("near")))).withColumn("least", least)
            .where(F.col("least").isNull() | (F.col("near") >= F.col("least") - F.col("apart"))).select("query_id", "id"))
    score = F.aggregate(F.zip_with("v", "q", lambda a, b: a * b), F.lit(0.0), lambda total, x: total + x)
    exact = (near.join(found.select("id", "v"), "id").join(asked.select(F.col("id").alias("query_id"), F.col("v").alias("q")), "query_id")
             .select("query_id", "id", score.alias("score")))
    best = own.orderBy(F.desc("score"), "id")
    return (exact.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))
