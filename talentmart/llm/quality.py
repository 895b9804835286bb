"""Text quality from how well a text compresses with dictionaries of good and bad texts.

One zstandard dictionary is built from texts labelled good and one from texts labelled bad.
A text that shares its habits with good texts becomes smaller with the first than with the
second. The difference, as a share of the text's bytes, becomes a probability by a logistic
curve that also knows how far the text compresses at all; it is fitted on labelled texts
that are in neither dictionary.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.llm.batches import bound_batches

_FINE = 1 << 30


@dataclass
class QualityModel:
    """The dictionaries of bad and good texts, and weights of the compressed sizes.

    Without dictionaries, every text has the probability that the last weight stands for.
    """

    dictionaries: tuple[bytes, bytes] | None
    weights: np.ndarray


def build_dictionary(texts: list[bytes], size: int) -> zstandard.ZstdCompressionDict:
    """A zstandard dictionary of at most ``size`` bytes; few texts are used as they are."""
    try:
        return zstandard.train_dictionary(size, texts)
    except zstandard.ZstdError:  # too little text to choose from
        return zstandard.ZstdCompressionDict(b" ".join(texts)[-size:] or b" ", dict_type=zstandard.DICT_TYPE_RAWCONTENT)


class SizeMeter:
    """Compresses whole texts with both dictionaries."""

    def __init__(self, dictionaries: tuple[bytes, bytes], level: int = 3):
        self._compressors = []
        for content in dictionaries:
            known = zstandard.ZstdCompressionDict(content)
            known.precompute_compress(level=level)
            self._compressors.append(zstandard.ZstdCompressor(
                dict_data=known, write_content_size=False, write_dict_id=False))

    def measure(self, texts: pd.Series) -> np.ndarray:
        """Per text the size difference and the summed size, as shares of its bytes, and 1."""
        rows = []
        for text in texts:
            data = (text or "").encode("utf-8", "surrogatepass")
            bad, good = (len(c.compress(data)) for c in self._compressors)
            rows.append((10 * (bad - good) / (len(data) + 64), (bad + good) / (len(data) + 64), 1.0))
        return np.array(rows).reshape(-1, 3)


def fit_calibration(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3) -> np.ndarray:
    """Weights of a logistic curve over the columns of ``x``, by damped Newton steps."""
    beta, ridge = np.zeros(x.shape[1]), penalty * len(y) * np.eye(x.shape[1]) / 10
    ridge[-1, -1] = 1e-6
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        slope = x.T @ (weight * (y - p)) - ridge @ beta
        curve = (x * (weight * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x + ridge
        step = np.linalg.solve(curve, slope)
        beta += step * min(1.0, 5 / (1e-12 + np.abs(step).max()))
    return beta


def train(docs: DataFrame, labels: DataFrame, rows_per_class: int = 4500, excerpt: int = 4096,
          dictionary_bytes: int = 1 << 20, id_col: str = "doc_id", text_col: str = "text",
          label_col: str = "quality") -> QualityModel:
    """Learn from a random sample of about ``rows_per_class`` good and as many bad texts.

    ``labels`` has the id and 1 for good or 0 for bad; rows without either are left out. The
    sample is drawn from the labels, so only its texts leave the table of documents. Two
    thirds of it build the dictionaries, with an excerpt of ``excerpt`` characters from a
    random place of each text; the rest is compressed whole for the calibration, weighted
    back to the true shares of the classes. What reaches the driver program is bounded by
    the three size parameters. If a class has no texts, the model knows only the share of
    good labels, and 1/2 without any label.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    known = (labels.select(F.col(id_col).alias("id"), (F.col(label_col) > 0).cast("int").alias("good"))
             .dropna().groupBy("id").agg(F.min("good").alias("good")))
    sizes = {r.good: r["count"] for r in known.groupBy("good").count().collect()}
    share = (sizes.get(1, 0) + 1) / (sum(sizes.values()) + 2)
    unknown = QualityModel(None, np.array([0, 0, np.log(share / (1 - share))]))
    if len(sizes) < 2:
        return unknown
    draw = lambda salt: F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit(salt)), F.lit(_FINE))
    wanted = F.when(F.col("good") == 1, rows_per_class / sizes[1]).otherwise(rows_per_class / sizes[0])
    drawn = (known.where(draw("quality sample") < wanted * _FINE)
             .withColumn("calibrates", draw("quality part") % 3 == 0))
    # About 2 * rows_per_class ids, whatever the size of the tables.
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).dropna().join(F.broadcast(drawn), "id")
    place = F.pmod(F.xxhash64(F.col("id").cast("string")), F.greatest(F.lit(1), F.length("text") - excerpt + 1)) + 1
    # One text per id, so that an id on many rows does not fill the sample.
    taught = (texts.where("NOT calibrates AND text <> ''").select("id", "good", F.substring("text", place.cast("int"), F.lit(excerpt)).alias("part"))
              .groupBy("id", "good").agg(F.min("part").alias("part")).orderBy(F.xxhash64(F.col("id").cast("string")), "id").collect())
    parts = [[r.part.encode("utf-8", "surrogatepass") for r in taught if r.good == good] for good in (0, 1)]
    if not all(parts):
        return unknown
    dictionaries = tuple(build_dictionary(p, dictionary_bytes).as_bytes() for p in parts)
    shipped = spark.sparkContext.broadcast(dictionaries)

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        meter = SizeMeter(shipped.value)
        for batch in batches:
            yield pd.DataFrame({"id": batch["id"], "good": batch["good"], "x": list(meter.measure(batch["text"]))})

    id_type = texts.schema["id"].dataType.simpleString()
    seen = (texts.where("calibrates").select("id", "good", "text").mapInPandas(measure, f"id {id_type}, good int, x array<double>")
            .groupBy("id", "good").agg(F.min("x").alias("x")).orderBy("id").collect())
    y = np.array([r.good for r in seen])
    if len(set(y)) < 2:
        return unknown
    weight = np.where(y == 1, sizes[1] / (y == 1).sum(), sizes[0] / (y == 0).sum())
    return QualityModel(dictionaries, fit_calibration(np.array([r.x for r in seen]), y, weight / weight.mean()))


def score_quality(docs: DataFrame, model: QualityModel, good_from: float = 0.3, id_col: str = "doc_id",
                  text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``score``, the probability of being good, and ``predicted``.

    ``predicted`` is 1 if the score is ``good_from`` or more, else 0. Whole texts are
    compressed; a NULL text counts as empty, and empty texts get the score that the curve has
    there. Repeated rows each get a row; other columns are ignored; an empty table gives no
    rows.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("double")
    def score(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known = shipped.value
        meter = SizeMeter(known.dictionaries) if known.dictionaries else None
        for texts in batches:
            x = meter.measure(texts) if meter else np.ones((len(texts), 3))
            yield pd.Series(1 / (1 + np.exp(-np.clip(x @ known.weights, -40, 40))))

    return (docs.select(F.col(id_col), score(text_col).alias("score"))
            .withColumn("predicted", (F.col("score") >= good_from).cast("int")))
