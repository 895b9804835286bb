"""Toxicity categories from a chain of linear classifiers.

The categories have an order. Each has a logistic model over the words and word beginnings
of a text and over the probabilities of the categories before it. For training, those
probabilities come from models that did not see the document, so that later models learn
how far the earlier ones can be trusted on new texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart.llm.batches import bound_batches
from talentmart.llm.text_hash import MARKS, word_hashes

BUCKETS = 1 << 18

# English words that tell kinds of toxic documents apart.
TERMS = {
    "insult": ["clown", "dumb", "fool", "idiot", "imbecile", "jerk", "loser", "moron", "stupid"],
    "contempt": ["disgusting", "filth", "garbage", "pathetic", "scum", "trash", "useless", "vile", "worthless"],
}


def with_categories(labelled: DataFrame, toxic: str = "toxic", text_col: str = "text") -> DataFrame:
    """Add a 0/1 column per kind of ``TERMS``: toxic documents that use one of its words."""
    def uses(words: list[str]) -> Column:
        return F.regexp_like(text_col, F.lit(rf"(?i)\b({'|'.join(words)})\b"))
    return labelled.withColumns({
        kind: F.coalesce(uses(words) & (F.col(toxic) == 1), F.lit(False)).cast("int")
        for kind, words in TERMS.items()})


def features(text: str | None) -> np.ndarray:
    """Distinct buckets of the whole text's words and of their first 4 and 5 bytes."""
    found = [word_hashes(text, MARKS, prefix) >> np.uint64(46) for prefix in (None, 4, 5)]
    return np.unique(np.concatenate(found)).astype(np.int64)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -40, 40)))


def fit_logistic(x: np.ndarray, y: np.ndarray, weight: np.ndarray, penalty: float = 1e-3,
                 steps: int = 300) -> np.ndarray:
    """Weights and, last, the bias of a ridge logistic regression, by adaptive gradient steps."""
    beta, seen = np.zeros(x.shape[1] + 1, dtype=np.float32), 1e-8
    weight = weight / weight.sum()
    for _ in range(steps):
        error = (weight * (sigmoid(x @ beta[:-1] + beta[-1]) - y)).astype(np.float32)
        slope = np.append(error @ x + penalty * beta[:-1], error.sum())
        seen = seen + slope ** 2
        beta -= (0.3 * slope / np.sqrt(seen)).astype(np.float32)
    return beta


@dataclass
class ToxicityChain:
    """Categories in order, the column of every bucket (-1: unused) and a model for each."""

    categories: list[str]
    column: np.ndarray
    models: list[np.ndarray]

    def predict(self, text: str | None) -> list[float]:
        """The probability of every category."""
        at = self.column[features(text)]
        at, before = at[at >= 0], []
        for model in self.models:
            words = len(model) - 1 - len(before)
            before.append(float(sigmoid(model[at].sum() + model[words:-1] @ np.array(before) + model[-1])))
        return before


def fit_chain(found: list[np.ndarray], labels: np.ndarray, weight: np.ndarray, categories: list[str],
              columns: int = 2048, min_documents: int = 3, folds: int = 3) -> ToxicityChain:
    """Train on the feature buckets and 0/1 labels (documents x categories) of some documents."""
    owner = np.repeat(np.arange(len(found)), [len(f) for f in found])
    bucket = np.concatenate(found)
    overall = np.bincount(bucket, minlength=BUCKETS) / len(found)
    telling = np.zeros(BUCKETS)
    for label in labels.T:
        inside = np.bincount(bucket, weights=label[owner], minlength=BUCKETS)
        expected = overall * label.sum()
        telling = np.maximum(telling, (inside - expected) ** 2 / (expected + 1))
    telling[overall * len(found) < min_documents - 0.5] = 0  # rare ones only let a model learn its rows by heart
    chosen = np.argsort(-telling, kind="stable")[:min(columns, np.count_nonzero(telling))]
    column = np.full(BUCKETS, -1, dtype=np.int32)
    column[chosen] = np.arange(len(chosen))
    x = np.zeros((len(found), len(chosen)), dtype=np.float32)
    used = column[bucket] >= 0
    x[owner[used], column[bucket[used]]] = 1
    fold, models = np.arange(len(found)) % folds, []
    for label in labels.T:
        models.append(fit_logistic(x, label, weight))
        unseen = np.zeros(len(found), dtype=np.float32)
        for held in range(folds):
            model = fit_logistic(x[fold != held], label[fold != held], weight[fold != held])
            unseen[fold == held] = sigmoid(x[fold == held] @ model[:-1] + model[-1])
        x = np.column_stack([x, unseen])
    return ToxicityChain(categories, column, models)


def draw_labels(labels: DataFrame, label_col: str = "toxic", rows_per_class: int = 1500,
                id_col: str = "doc_id") -> tuple[DataFrame, dict[bool, int]]:
    """About ``rows_per_class`` random rows with the label and as many without it.

    Also gives the number of rows of both classes. Rows without a label are left out.
    """
    known, is_set = labels.where(F.col(label_col).isNotNull()), F.col(label_col) > 0
    sizes = {r[0]: r[1] for r in known.groupBy(is_set.alias("is")).count().collect()}
    draw = F.pmod(F.xxhash64(F.col(id_col).cast("string"), F.lit("toxicity sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(is_set, rows_per_class / sizes.get(True, 1)).otherwise(rows_per_class / sizes.get(False, 1))
    return known.where(draw < share), sizes


def train(labelled: DataFrame, categories: list[str], sizes: dict[bool, int] | None = None,
          text_col: str = "text") -> ToxicityChain | None:
    """Fit a chain on a random sample of labelled documents.

    ``labelled`` has the text and a 0/1 column for each category; the last one divides the
    documents into two classes. Without ``sizes``, a sample is drawn from them. With ``sizes``, the
    documents are a sample from classes of these sizes, see ``draw_labels``. Either way they are
    weighted back to the classes' true shares. Rows without a text or a label are left out; None
    if no class or only one remains. Tasks reduce texts to distinct buckets, so what reaches the
    driver program has a size bound whatever the texts' lengths.
    """
    bound_batches(labelled.sparkSession)
    rows = labelled.where(" AND ".join(f"`{c}` IS NOT NULL" for c in [text_col, *categories]))
    if sizes is None:
        rows, sizes = draw_labels(rows, categories[-1])
    if len(sizes) < 2:
        return None

    def reduce(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [features(text).astype("<i4").tobytes() for text in batch["text"]]
            yield pd.DataFrame({"labels": batch["labels"], "found": found})

    sample = (rows
              .select(F.array(*[F.col(c).cast("double") for c in categories]).alias("labels"), F.col(text_col).alias("text"))
              .mapInPandas(reduce, "labels array<double>, found binary").collect())
    sample.sort(key=lambda r: (bytes(r.found), r.labels))
    labels = np.array([r.labels for r in sample])
    if not sample or labels[:, -1].min() == labels[:, -1].max():
        return None
    mixed = np.random.default_rng(5).permutation(len(sample))
    labels, toxic = labels[mixed], labels[mixed, -1] > 0
    weight = np.where(toxic, sizes[True] / toxic.sum(), sizes[False] / (~toxic).sum())
    return fit_chain([np.frombuffer(sample[i].found, "<i4") for i in mixed], labels, weight, categories)


def score_toxicity(docs: DataFrame, chain: ToxicityChain | None, categories: list[str],
                   flag_from: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: the id, ``is_toxic``, and the probability of every category.

    A document is toxic if the last category's probability is ``flag_from`` or more. A text
    that is NULL or has no words, and every text when there is no chain, has probability 0.
    Repeated rows each get a row; other columns are ignored; an empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(chain)
    names = [f"p_{c}" for c in categories]

    @F.pandas_udf(", ".join(f"`{n}` double" for n in names))
    def predict(texts: pd.Series) -> pd.DataFrame:
        known = shipped.value
        blank = [0.0] * len(names)
        return pd.DataFrame([known.predict(t) if known and t and not t.isspace() else blank for t in texts],
                            columns=names)

    return (docs.select(F.col(id_col), predict(text_col).alias("_p"))
            .select(id_col, (F.col(f"_p.{names[-1]}") >= flag_from).alias("is_toxic"), "_p.*"))
