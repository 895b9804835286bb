"""Hard negatives from an inverted multi-index over vector halves.

Vectors are cut into two halves with a codebook each, and a vector lies in the cell of its
two nearest codewords. An anchor's inner product with a half is bounded by the codeword's
own product plus the anchor's length times the codeword's radius, and a cell by the sum of
its two bounds. Each anchor visits cells in falling order of that sum, taken from a heap,
and stops once no further cell can change what it looks for. Vectors are stored by cell, and
an anchor is only sent to cells that it visits.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentmart.llm.vector_search import usable
from talentmart.session import checkpoint_dir

_WINDOWS = "array<struct<number:int,low:double,high:double>>"
_SCORES_AT_ONCE = 1 << 22


def cluster(rows: np.ndarray, codewords: int, steps: int = 12) -> np.ndarray:
    """Codewords for the rows by k-means, started from rows spread over the sample."""
    if not len(rows):
        return np.zeros((1, rows.shape[1]))
    centres = rows[np.linspace(0, len(rows) - 1, min(codewords, len(rows))).astype(int)].copy()
    for _ in range(steps):
        nearest = _nearest(rows, centres)
        for c in np.unique(nearest):
            centres[c] = rows[nearest == c].mean(axis=0)
    return np.unique(centres, axis=0)


def _nearest(rows: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return np.argmin((centres ** 2).sum(axis=1) - 2 * rows @ centres.T, axis=1)


class MultiIndex:
    """Two codebooks with the radius of every codeword and the vectors in every cell."""

    def __init__(self, length: int, sample: np.ndarray, codewords: int):
        self.length, self.cut = length, (length + 1) // 2
        self.codebooks = [cluster(half, codewords) for half in self.halves(sample)]
        self.radii = [np.zeros(len(book)) for book in self.codebooks]
        self.rows = np.zeros([len(book) for book in self.codebooks], dtype=np.int64)

    def matrix(self, vectors: pd.Series) -> np.ndarray:
        """Vectors as rows; a shorter one ends in zeros."""
        out = np.zeros((len(vectors), self.length))
        for row, vector in zip(out, vectors):
            row[:len(vector)] = vector
        return out

    def halves(self, rows: np.ndarray) -> list[np.ndarray]:
        return [rows[:, :self.cut], rows[:, self.cut:]]

    def place(self, vectors: pd.Series) -> pd.DataFrame:
        """Both codewords of every vector and its distances from them."""
        found = {}
        for name, half, book in zip("ab", self.halves(self.matrix(vectors)), self.codebooks):
            found[name] = _nearest(half, book)
            found[f"{name}_far"] = np.linalg.norm(half - book[found[name]], axis=1)
        return pd.DataFrame(found)

    def visits(self, anchor: np.ndarray) -> Iterator[tuple[float, int, int]]:
        """Cells that hold vectors, each after its upper bound, in falling order of it."""
        bounds, order = [], []
        for half, book, radius in zip(self.halves(anchor[None]), self.codebooks, self.radii):
            size = np.linalg.norm(half)
            # The last term covers rounding.
            bound = book @ half[0] + size * radius + 1e-9 * size * (np.linalg.norm(book, axis=1) + radius)
            order.append(np.argsort(-bound, kind="stable").tolist())
            bounds.append(bound[order[-1]].tolist())
        (one, two), (first, second) = bounds, order
        heap = [(-one[0] - two[0], 0, 0)]
        while heap:
            bound, x, y = heapq.heappop(heap)
            if self.rows[first[x], second[y]]:
                yield -bound, first[x], second[y]
            if y + 1 < len(two):
                heapq.heappush(heap, (-one[x] - two[y + 1], x, y + 1))
            if y == 0 and x + 1 < len(one):
                heapq.heappush(heap, (-one[x + 1] - two[0], x + 1, 0))

    def cells(self, anchor: np.ndarray, floor: float, opening: int, later: bool) -> list[int]:
        """The numbers of the cells to visit while their bound reaches ``floor``.

        The first part of a visit ends when ``opening`` vectors are covered; ``later`` gives
        the cells after that part.
        """
        out, covered = [], 0
        for bound, a, b in self.visits(anchor):
            if bound < floor or (covered >= opening and not later):
                break
            if (covered >= opening) == later:
                out.append(a * self.rows.shape[1] + b)
            covered += int(self.rows[a, b])
        return out


def _best(rows: pd.DataFrame, anchors: pd.DataFrame, index: MultiIndex, same: bool, k: int) -> pd.DataFrame:
    """The k best rows of a block in every window of every anchor."""
    parts = [pd.DataFrame({"anchor": anchors["id"][:0], "number": np.empty(0, int), "id": rows["id"][:0], "score": np.empty(0)})]
    if len(rows) and len(anchors):
        rows = rows.sort_values("id", ignore_index=True)
        vectors, ids, labels = index.matrix(rows["v"]), rows["id"].to_numpy(), rows["label"].to_numpy()
        windows = [(n, w["number"], w["low"], w["high"]) for n, ws in enumerate(anchors["windows"]) for w in ws]
        owner, number, low, high = (np.array(x) for x in zip(*windows))
        known, own, own_label = index.matrix(anchors["v"]), anchors["id"].to_numpy(), anchors["label"].to_numpy()
        step = max(1, _SCORES_AT_ONCE // len(rows))
        for at in range(0, len(owner), step):
            who = owner[at:at + step]
            score = known[who] @ vectors.T
            fits = ((labels == own_label[who][:, None]) == same) & (ids != own[who][:, None])
            fits &= (score >= low[at:at + step, None]) & (score <= high[at:at + step, None])
            score[~fits] = -np.inf
            if len(rows) > k:  # all rows that tie with the k-th stay until they are put in order
                fits &= score >= np.partition(score, -k, axis=1)[:, [-k]]
            window, row = np.nonzero(fits)
            found = score[window, row]
            order = np.lexsort((row, -found, window))
            window, row, found = window[order], row[order], found[order]
            place = np.arange(len(window)) - np.searchsorted(window, window)
            window, row, found = window[place < k], row[place < k], found[place < k]
            parts.append(pd.DataFrame({"anchor": own[who[window]], "number": number[at + window], "id": ids[row], "score": found}))
    return pd.concat(parts)


class _Search:
    """Vectors stored by cell, and searches over them."""

    def __init__(self, rows: DataFrame, codewords: int, sample_rows: int, block_rows: int,
                 block_anchors: int, opening: int):
        self._spark, self._block_anchors, self._opening = rows.sparkSession, block_anchors, opening
        total, length = rows.agg(F.count("*"), F.max(F.size("v"))).first()
        draw = F.pmod(F.xxhash64(F.col("id").cast("string"), F.lit("codebook sample")), F.lit(1 << 30))
        sample = (rows.where(draw < sample_rows / max(total, 1) * (1 << 30)).select(draw.alias("draw"), "id", "v")
                  .orderBy("draw", "id").collect())
        self.index = MultiIndex(length or 1, np.zeros((0, length or 1)), codewords)
        self.index = MultiIndex(length or 1, self.index.matrix(pd.Series([r.v for r in sample], dtype=object)), codewords)
        shipped = self._spark.sparkContext.broadcast(self.index)

        @F.pandas_udf("a int, b int, a_far double, b_far double")
        def place(vectors: pd.Series) -> pd.DataFrame:
            return shipped.value.place(vectors)

        placed = rows.withColumn("at", place("v")).checkpoint()
        # At most one row per pair of codewords.
        for r in placed.groupBy("at.a", "at.b").agg(
                F.count("*").alias("rows"), F.max("at.a_far").alias("a_far"), F.max("at.b_far").alias("b_far")).collect():
            self.index.rows[r.a, r.b] = r.rows
            for radius, code, far in zip(self.index.radii, (r.a, r.b), (r.a_far, r.b_far)):
                radius[code] = max(radius[code], far)
        self._index = self._spark.sparkContext.broadcast(self.index)
        blocks = -(-self.index.rows.ravel() // block_rows)
        self._blocks = F.broadcast(self._spark.createDataFrame(
            [(cell, int(n)) for cell, n in enumerate(blocks) if n], "cell int, blocks int"))
        cell = (F.col("at.a") * self.index.rows.shape[1] + F.col("at.b")).alias("cell")
        self._stored = (placed.select(cell, "id", "label", "v").join(self._blocks, "cell")
                        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int")).drop("blocks"))

    def _visit(self, asked: DataFrame, groups: int, same: bool, k: int, later: bool) -> DataFrame:
        """What the anchors find in the first cells on their way, or in all later ones."""
        known, opening = self._index, self._opening

        @F.pandas_udf("array<int>")
        def cells(vectors: pd.Series, floors: pd.Series) -> pd.Series:
            index = known.value
            return pd.Series([index.cells(v, floor, opening, later) for v, floor in zip(index.matrix(vectors), floors)], dtype=object)

        requests = (asked.withColumn("cell", F.explode(cells("v", F.array_min("windows.low"))))
                    .withColumn("group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int")))
        # Named anew, so that the two sides of the cogroup share no column.
        wanted = requests.select(*[F.col(c).alias(c) for c in ("cell", "group")]).distinct()
        requests = requests.join(self._blocks, "cell").withColumn("block", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))

        def meet(rows: pd.DataFrame, anchors: pd.DataFrame) -> pd.DataFrame:
            return _best(rows, anchors, known.value, same, k)

        kind = asked.schema["id"].dataType.simpleString()
        keys = ["cell", "block", "group"]
        return (self._stored.join(wanted, "cell").groupBy(*keys).cogroup(requests.drop("blocks").groupBy(*keys))
                .applyInPandas(meet, f"anchor {kind}, number int, id {kind}, score double"))

    def best(self, asked: DataFrame, same: bool, k: int) -> DataFrame:
        """``anchor``, window ``number``, ``rank``, ``id`` and ``score`` of the k best rows.

        ``asked`` has ``id``, ``label``, ``v`` and ``windows`` of allowed scores. Rows must have
        the anchor's label if ``same``, else another one.
        """
        asked = asked.checkpoint()
        groups = max(1, -(-asked.count() // self._block_anchors))
        best = Window.partitionBy("anchor", "number").orderBy(F.desc("score"), "id")
        top = lambda found: found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
        first = top(self._visit(asked, groups, same, k, later=False)).checkpoint()
        # A full window only needs what reaches its k-th score; ties may still have a smaller id.
        reached = (first.where(F.col("rank") == k).groupBy(F.col("anchor").alias("id"))
                   .agg(F.map_from_entries(F.collect_list(F.struct("number", "score"))).alias("reached")))
        raised = F.transform("windows", lambda w: F.struct(
            w["number"].alias("number"), F.greatest(w["low"], F.col("reached")[w["number"]]).alias("low"), w["high"].alias("high")))
        rest = asked.join(reached, "id", "left").withColumn("windows", raised.cast(_WINDOWS)).drop("reached")
        return top(first.drop("rank").unionByName(self._visit(rest, groups, same, k, later=True))).checkpoint()


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5,
                        lowest_percent: int = 80, codewords: int = 16, sample_rows: int = 20_000,
                        block_rows: int = 8192, block_anchors: int = 2048, opening: int = 4096,
                        id_col: str = "vec_id", label_col: str = "label", vector_col: str = "embedding") -> DataFrame:
    """For each anchor and positive, the rows of other labels that score closest below it.

    An anchor's positives are the ``positives`` other rows of its label with the highest
    inner products. Negatives of a positive have another label and a score from
    ``lowest_percent`` of the positive's up to the positive's own; the ``negatives`` highest
    are returned, or all if there are fewer. Equal scores go by the smaller id. Columns:
    ``anchor_id``, ``positive_id``, ``rank`` from 1, ``negative_id``, ``positive_score`` and
    ``negative_score``.

    ``anchors`` are rows like those of ``vectors``. Rows without an id, a label or a vector, and
    vectors that are empty or hold a component that is not a finite number, take no part. Of
    rows that share an id the one with the smallest label and vector counts. A shorter vector
    counts as if it ended in zeros. Other columns are ignored; empty tables give no rows.

    The codebooks are fitted on about ``sample_rows`` vectors, and all vectors are indexed.
    The result is exact whatever the codebooks are: they only decide how many cells an anchor
    visits. An anchor first visits cells with ``opening`` vectors, and what it finds there
    rules out most of the others where vectors form clusters. Cells and anchors meet in blocks
    of ``block_rows`` and ``block_anchors``, so a crowded cell is spread over many tasks.
    """
    checkpoint_dir(vectors.sparkSession)

    def clean(rows: DataFrame) -> DataFrame:
        return (rows.select(F.col(id_col).alias("id"), F.col(label_col).alias("label"),
                            F.col(vector_col).cast("array<double>").alias("v"))
                .where(F.col("id").isNotNull() & F.col("label").isNotNull() & usable(F.col("v")))
                .groupBy("id").agg(F.min(F.struct("label", "v")).alias("row")).select("id", "row.*"))

    search = _Search(clean(vectors).checkpoint(), codewords, sample_rows, block_rows, block_anchors, opening)
    asked = clean(anchors)
    everything = F.array(F.struct(F.lit(0), F.lit(float("-inf")), F.lit(float("inf")))).cast(_WINDOWS)
    positive = search.best(asked.withColumn("windows", everything), True, positives)
    window = F.struct(F.col("rank"), F.col("score") * lowest_percent / 100, F.col("score"))
    windows = positive.groupBy(F.col("anchor").alias("id")).agg(F.collect_list(window).cast(_WINDOWS).alias("windows"))
    negative = search.best(asked.join(windows, "id"), False, negatives)
    positive = positive.select("anchor", F.col("rank").alias("number"), F.col("id").alias("positive_id"),
                               F.col("score").alias("positive_score"))
    return negative.join(positive, ["anchor", "number"]).select(
        F.col("anchor").alias("anchor_id"), "positive_id", "rank", F.col("id").alias("negative_id"),
        "positive_score", F.col("score").alias("negative_score"))
