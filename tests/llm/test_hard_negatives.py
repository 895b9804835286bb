"""Hard-negative mining against brute force, on vectors made up for the tests."""

from __future__ import annotations

import numpy as np
import pytest

from talentmart.llm import hard_negatives

SCHEMA = "vec_id long, label int, embedding array<double>, id string, rank int"


def brute_force(table: dict[int, tuple[int, list[float]]], anchors: list[int]) -> list[tuple]:
    out = []
    for anchor in anchors:
        label, vector = table[anchor]
        score = {i: float(np.dot(vector, v)) for i, (_, v) in table.items() if i != anchor}
        order = sorted(score, key=lambda i: (-score[i], i))
        for positive in [i for i in order if table[i][0] == label][:5]:
            fits = [i for i in order if table[i][0] != label
                    and 80 * score[positive] <= 100 * score[i] <= 100 * score[positive]]
            out += [(anchor, positive, n + 1, i, score[positive], score[i]) for n, i in enumerate(fits[:5])]
    return sorted(out)


@pytest.fixture(scope="module")
def table():
    """Clusters, a vector that a third of the rows share, and scores that tie."""
    rng = np.random.default_rng(8)
    centres = rng.integers(-9, 10, (6, 6))
    vectors = centres[rng.integers(0, 6, 300)] + rng.integers(-2, 3, (300, 6))
    vectors[::3] = centres[0]
    return {i: (int(rng.integers(0, 3)), v.astype(float).tolist()) for i, v in enumerate(vectors)}


@pytest.mark.parametrize("limits", [{}, {"opening": 10, "block_rows": 16, "block_anchors": 4, "codewords": 4}])
def test_equals_brute_force(spark, table, limits):
    rows = [(i, label, v, "x", 0) for i, (label, v) in table.items()]
    odd = [(1000, None, [1.0] * 6, "", 0), (1100, 1, None, "", 0), (1200, 1, [], "", 0), (None, 1, [1.0] * 6, "", 0),
           (1300, 2, [1.0, None, 1.0, 1.0, 1.0, 1.0], "", 0), (1400, 2, [float("inf")] * 6, "", 0), rows[20], rows[20]]
    vectors = spark.createDataFrame(rows + odd, SCHEMA)
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 20 = 0"), **limits)
    assert sorted(map(tuple, found.collect())) == brute_force(table, list(range(0, 300, 20)))


def test_shorter_vectors_end_in_zeros(spark):
    rows = [(0, 1, [2.0, 1.0]), (1, 1, [3.0]), (2, 2, [2.0, 1.0, 7.0]), (3, 2, [9.0, 9.0])]
    vectors = spark.createDataFrame(rows, "vec_id long, label int, embedding array<double>")
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id = 0")).collect()
    assert list(map(tuple, found)) == [(0, 1, 1, 2, 6.0, 5.0)]


def test_anchors_skip_cells_that_cannot_matter(table):
    """Bounds hold for every vector, and clustered vectors leave most cells unread."""
    vectors = np.array([v for _, v in table.values()])
    index = hard_negatives.MultiIndex(6, vectors, 16)
    placed = index.place(list(vectors))
    for half, code in enumerate("ab"):
        np.maximum.at(index.radii[half], placed[code], placed[f"{code}_far"])
    np.add.at(index.rows, (placed["a"], placed["b"]), 1)
    for anchor in vectors[:20]:
        bounds = {(a, b): bound for bound, a, b in index.visits(anchor)}
        assert list(bounds.values()) == sorted(bounds.values(), reverse=True)
        assert all(bounds[a, b] >= score for a, b, score in zip(placed["a"], placed["b"], vectors @ anchor))
        tenth = np.sort(vectors @ anchor)[-10]
        assert len(index.cells(anchor, tenth, 0, True)) < len(bounds) / 2


def test_empty_tables(spark, table):
    none = spark.createDataFrame([], SCHEMA)
    some = spark.createDataFrame([(i, label, v, "", 0) for i, (label, v) in table.items()], SCHEMA)
    assert hard_negatives.mine_hard_negatives(none, none).collect() == []
    assert hard_negatives.mine_hard_negatives(some, none).collect() == []
