"""Language identification from averaged subword embeddings and a linear softmax.

A text is the average of the embeddings of its hashed character n-grams. Embeddings and the
softmax layer are trained together by stochastic gradient descent in numpy, on a bounded
sample of labelled documents. Part of the sample calibrates the probabilities, so that a
document can be rejected when its best language is more likely wrong than right.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.llm.batches import bound_batches

BUCKETS = 1 << 14
SLICE_CHARS = 1 << 20
_ASCII_OTHER = np.array([not chr(c).isalpha() for c in range(128)] + [False])


def ngram_counts(text: str) -> np.ndarray:
    """How often each bucket of hashed 1- to 4-grams of characters occurs in the whole text.

    Letters are lower-cased, and every ASCII character that is no letter counts as a space.
    """
    total = np.zeros(BUCKETS)
    for at in range(0, len(text), SLICE_CHARS):
        part = text[max(at - 3, 0):at + SLICE_CHARS].lower()
        codes = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        codes = np.where(_ASCII_OTHER[np.minimum(codes, 128)], np.uint32(32), codes)
        gram = codes
        for length in range(1, 5):
            if length > 1:
                gram = gram[:-1] * np.uint32(0x01000193) ^ codes[length - 1:]
            bucket = (gram + np.uint32(length)) * np.uint32(0x9E3779B1) >> np.uint32(18)
            total += np.bincount(bucket, minlength=BUCKETS)
    return total


def average(counts: np.ndarray) -> np.ndarray:
    return counts / np.maximum(counts.sum(axis=-1, keepdims=True), 1)


def softmax(logits: np.ndarray) -> np.ndarray:
    raised = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return raised / raised.sum(axis=-1, keepdims=True)


@dataclass
class LanguageModel:
    """Languages, the score of every bucket for each of them, their biases and a sharpness."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    sharpness: float

    def probabilities(self, counts: np.ndarray) -> np.ndarray:
        return softmax(self.sharpness * (average(counts) @ self.scores + self.bias))


@dataclass
class BucketCounts:
    """Texts as their used buckets and the share of each, which take far less room than rows
    of all buckets. Those are only made for a few texts at a time."""

    buckets: list[np.ndarray]
    shares: list[np.ndarray]

    def matrix(self, rows: np.ndarray) -> np.ndarray:
        out = np.zeros((len(rows), BUCKETS))
        for line, row in zip(out, rows):
            line[self.buckets[row]] = self.shares[row]
        return out


def fit(texts: BucketCounts, labels: list[str], dimensions: int = 16, epochs: int = 20,
        rate: float = 0.5, batch: int = 32, seed: int = 7) -> LanguageModel:
    """Train on averages of buckets; every fifth row calibrates the probabilities."""
    languages = sorted(set(labels))
    target = np.searchsorted(languages, labels)
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(labels))
    held, used = (order[::5], np.setdiff1d(order, order[::5])) if len(order) >= 5 * len(languages) else (order, order)
    scale = 1 / np.mean([np.linalg.norm(share) for share in texts.shares])  # averages are tiny; bring them to length one
    embedding = rng.normal(0, 0.1, (BUCKETS, dimensions))
    layer = np.zeros((dimensions, len(languages)))
    bias = np.zeros(len(languages))
    for epoch in range(epochs):
        step = rate * (1 - epoch / epochs)
        for rows in np.array_split(rng.permutation(used), max(1, len(used) // batch)):
            x = texts.matrix(rows) * scale
            hidden = x @ embedding
            error = softmax(hidden @ layer + bias)
            error[np.arange(len(rows)), target[rows]] -= 1
            error /= len(rows)
            back = error @ layer.T
            layer -= step * hidden.T @ error
            bias -= step * error.sum(axis=0)
            embedding -= step * x.T @ back
    scores = scale * embedding @ layer
    parts = np.array_split(held, max(1, len(held) // 512))
    logits = np.concatenate([texts.matrix(part) @ scores + bias for part in parts])

    def loss(sharpness: float) -> float:
        return -np.log(softmax(sharpness * logits)[np.arange(len(held)), target[held]] + 1e-12).mean()

    return LanguageModel(languages, scores, bias, float(min(np.geomspace(0.25, 16, 25), key=loss)))


def train(docs: DataFrame, text_col: str = "text", lang_col: str = "lang", id_col: str = "doc_id",
          rows_per_language: int = 400) -> LanguageModel | None:
    """Fit a model on about ``rows_per_language`` random documents of each labelled language.

    Every language with a label is learned. Tasks turn the sampled texts into the counts of
    their buckets, so what reaches the driver program grows with the number of languages, as
    the model does, and not with the documents. None if no row has both a text and a label.
    """
    bound_batches(docs.sparkSession)
    rows = docs.where(F.col(text_col).isNotNull() & F.col(lang_col).isNotNull())
    sizes = rows.groupBy(F.col(lang_col).alias("lang")).count().collect()
    if not sizes:
        return None
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("language sample")), F.lit(1 << 30)) / (1 << 30)
    # One row per language.
    shares = docs.sparkSession.createDataFrame(
        [(r.lang, rows_per_language / r["count"]) for r in sizes], "lang string, share double")
    drawn = (rows.select(F.col(lang_col).alias("lang"), F.col(text_col).alias("text"), draw.alias("draw"))
             .join(F.broadcast(shares), "lang").where("draw < share"))

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for language, text in zip(batch["lang"], batch["text"]):
                found = ngram_counts(text)
                used = np.flatnonzero(found)
                yield pd.DataFrame({"lang": [language], "buckets": [used.astype("<u2").tobytes()],
                                    "counts": [found[used].astype("<u4").tobytes()]})

    sample = (drawn.select("lang", "text")
              .mapInPandas(count, "lang string, buckets binary, counts binary").collect())
    if not sample:
        return None
    sample.sort(key=lambda r: (r.lang, bytes(r.buckets), bytes(r.counts)))
    texts = BucketCounts([np.frombuffer(r.buckets, "<u2") for r in sample],
                         [average(np.frombuffer(r.counts, "<u4")) for r in sample])
    return fit(texts, [r.lang for r in sample])


def identify_languages(docs: DataFrame, model: LanguageModel | None, text_col: str = "text",
                       reject_below: float = 0.5) -> DataFrame:
    """All columns of the documents, with ``lang_pred``, ``score`` and ``rejected``.

    ``lang_pred`` is the most likely of the model's languages for the whole text and
    ``score`` its calibrated probability. A document is rejected if that is under
    ``reject_below``. A NULL text, one without any letter, and every text when there is no
    model are ``und`` with score 0 and rejected. Columns of the documents that bear one of
    the new names are replaced.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        known, out = shipped.value, []
        for text in texts:
            if known is None or not text or not any(map(str.isalpha, text)):
                out.append(("und", 0.0))
                continue
            chances = known.probabilities(ngram_counts(text))
            out.append((known.languages[int(chances.argmax())], float(chances.max())))
        return pd.DataFrame(out, columns=["lang_pred", "score"])

    return (docs.drop("lang_pred", "score", "rejected").withColumn("_found", predict(text_col))
            .select("*", "_found.lang_pred", "_found.score",
                    (F.col("_found.score") < reject_below).alias("rejected")).drop("_found"))
