"""The quality classifier on texts made up for the tests."""

from __future__ import annotations

import random

import pytest

from talentmart.llm import quality


def text(rng: random.Random, good: bool) -> str:
    """Made-up words; bad texts carry marks after each."""
    words = ["".join(rng.choices("abcdefghij", k=rng.randint(2, 5))) for _ in range(rng.randint(20, 200))]
    return " ".join(words) if good else " ".join(w + rng.choice(["!!", " |", "&&&"]) for w in words)


@pytest.fixture(scope="module")
def tables(spark):
    rng = random.Random(21)
    rows = [(i, text(rng, i % 4 > 0), "x", 0.5) for i in range(900)]
    odd = [(2000, None, "x", 0.5), (2001, "", "x", 0.5), (2002, "é" * 300_000, "x", 0.5), (None, "some words", "x", 0.5), rows[800]]
    docs = spark.createDataFrame(rows + odd, "doc_id long, text string, good string, score double")
    labels = spark.createDataFrame([(i, int(i % 4 > 0)) for i in range(600)] + [(5, None), (None, 1), (9999, 1)],
                                   "doc_id long, quality int")
    return docs, labels


def test_held_out_texts_are_told_apart(tables):
    docs, labels = tables
    found = quality.score_quality(docs, quality.train(docs, labels)).collect()
    assert len(found) == 905 and all(0 <= r.score <= 1 and r.predicted == int(r.score >= 0.3) for r in found)
    held = [r for r in found if r.doc_id and 600 <= r.doc_id < 900]
    right = sum(r.predicted == int(r.doc_id % 4 > 0) for r in held) / len(held)
    assert right > 0.98, right
    brier = sum((r.score - (r.doc_id % 4 > 0)) ** 2 for r in held) / len(held)
    assert brier < 0.03, brier


def test_training_repeats(tables):
    docs, labels = tables
    one, two = quality.train(docs, labels), quality.train(docs.repartition(7), labels.repartition(3))
    assert one.dictionaries == two.dictionaries and list(one.weights) == list(two.weights)


def test_without_both_classes_the_share_of_good_labels_counts(tables):
    docs, labels = tables
    for known, share in ((labels.limit(0), 0.5), (labels.where("quality = 1 AND doc_id < 12"), 10 / 11)):
        found = quality.score_quality(docs.limit(3), quality.train(docs, known)).collect()
        assert [r.score for r in found] == pytest.approx([share] * 3)
    assert quality.score_quality(docs.limit(0), quality.train(docs, labels)).collect() == []
