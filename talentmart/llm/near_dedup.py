"""Near-duplicate documents: SuperMinHash signatures, banding, verification, components.

1. Every text becomes its set of word shingles. Equal sets are one class.
2. A SuperMinHash signature per class is cut into bands. Classes that share a band are
   candidates, and chains of candidates form neighbourhoods.
3. Inside a neighbourhood the full sets are compared, tile against tile, so that no task
   holds more than two tiles. A tile pair reports a spanning forest of its links, not
   every pair.
4. Connected components over the confirmed links are the groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.llm.batches import bound_batches
from talentmart.llm.graph import components
from talentmart.llm.selection import keep_documents
from talentmart.llm.text_hash import mix, shingle_set
from talentmart.session import checkpoint_dir


def superminhash(elements: np.ndarray, size: int, at_once: int = 8192) -> np.ndarray:
    """The SuperMinHash signature of a set of 64-bit hashes.

    Every element deals its ranks 0, 1, 2, ... to the places of the signature in an order
    of its own; a place keeps its smallest rank plus fraction. Ranks that can no longer
    lower any place are never dealt. Two sets agree at a place with probability equal to
    their Jaccard similarity, with less variance than independent minima.
    """
    best = np.full(size, np.inf)
    for start in range(0, len(elements), at_once):
        state = elements[start:start + at_once]
        rows = np.arange(len(state))
        places = np.tile(np.arange(size, dtype=np.int16), (len(state), 1))
        for rank in range(size):
            if rank >= best.max():
                break
            state = mix(state)
            fraction = (state >> np.uint64(32)) / 2**32
            other = rank + ((state & np.uint64(0xFFFFFFFF)) * np.uint64(size - rank) >> np.uint64(32)).astype(np.int64)
            place = places[rows, other]
            places[rows, other] = places[:, rank]
            np.minimum.at(best, place, rank + fraction)
    return best


def band_hashes(signature: np.ndarray, bands: int) -> np.ndarray:
    """One 64-bit hash per band of the signature, different for equal values in other bands."""
    rows = signature.view(np.uint64).reshape(bands, -1)
    total = np.arange(1, bands + 1, dtype=np.uint64)
    for column in rows.T:
        total = mix(total ^ column)
    return total.view(np.int64)


def linked(sets: list[np.ndarray], percent: int) -> Iterator[tuple[int, int]]:
    """A spanning forest of the links between sets with 100 * overlap >= percent * union.

    Overlaps come from products of 0/1 matrices over the elements that several sets share.
    """
    sizes = np.array([len(s) for s in sets], dtype=np.int32)
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, holders = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    shared = holders > 1
    owner, column = owner[shared[column]], (np.cumsum(shared) - 1)[column[shared[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    overlap = np.zeros((len(sets), len(sets)), dtype=np.float32)
    for start in range(0, int(shared.sum()), 4096):
        part = slice(*np.searchsorted(column, [start, start + 4096]))
        has = np.zeros((len(sets), 4096), dtype=np.float32)
        has[owner[part], column[part] - start] = 1
        overlap += has @ has.T
    overlap = overlap.astype(np.int32)
    near = 100 * overlap >= percent * (sizes[:, None] + sizes[None, :] - overlap)
    waiting = np.ones(len(sets), dtype=bool)
    for start in range(len(sets)):
        reached = [start] if waiting[start] else []
        waiting[start] = False
        while reached:
            at = reached.pop()
            new = np.flatnonzero(near[at] & waiting)
            waiting[new] = False
            reached += new.tolist()
            yield from ((at, int(x)) for x in new)


def near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80, bands: int = 25,
                    rows_per_band: int = 5, tile_elements: int = 400_000,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with its group of near duplicates.

    Documents are linked when their sets of ``words``-word shingles (lower-cased A-Z, split
    at ASCII white space) have a Jaccard similarity of at least ``percent`` / 100, confirmed
    on the full sets. Columns: the id, ``n_shingles``, ``component_id`` (smallest id
    reachable) and ``kept`` (whether that is the document itself).

    Texts without words, NULL texts and NULL ids are linked with nothing. Repeated rows
    belong together and each get a row. Other columns are ignored; an empty table gives no
    rows. With the default bands a pair at 0.8 is missed with a probability of 5 in 100,000.
    Work within a neighbourhood grows with the square of its number of distinct texts, spread
    over tile pairs; the rows moved grow with its size times its number of tiles.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    id_type = rows.schema["id"].dataType.simpleString()

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in filter(len, batches):
            out = []
            for text in batch["text"]:
                found = shingle_set(text, words)
                low = int(np.bitwise_xor.reduce(mix(found))) if len(found) else 0
                high = int(np.add.reduce(mix(~found))) if len(found) else 0
                hashes = band_hashes(superminhash(found, bands * rows_per_band), bands) if len(found) else None
                out.append((len(found), f"{low:016x}{high:016x}", hashes))
            yield pd.DataFrame({"id": batch["id"], **dict(zip(("n", "same", "bands"), map(list, zip(*out))))})

    signed = rows.mapInPandas(sign, f"id {id_type}, n long, same string, bands array<long>").checkpoint()
    sets = (signed.where("n > 0 AND id IS NOT NULL").groupBy("same", "n")
            .agg(F.min("id").alias("node"), F.first("bands").alias("bands")).checkpoint())
    banded = sets.select("node", F.explode("bands").alias("band"))
    shared = banded.groupBy("band").agg(F.min("node").alias("a"), F.max("node").alias("b")).where("a <> b")
    near = components(banded.join(shared.select("band", "a"), "band").select("a", F.col("node").alias("b")))

    sized = near.join(sets.select("node", "n"), "node")
    tiles = sized.groupBy("component").agg(F.ceil(F.sum(F.col("n") + 500) / tile_elements).cast("int").alias("tiles"))
    dealt = (sized.join(tiles, "component")
             .withColumn("tile", F.pmod(F.xxhash64("node"), F.col("tiles")).cast("int"))
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)))
             .select("component", F.least("tile", "other").alias("one"), F.greatest("tile", "other").alias("two"),
                     F.col("node").alias("id")))
    texts = rows.join(dealt, "id")

    def compare(tile_pair: pd.DataFrame) -> pd.DataFrame:
        found = [shingle_set(text, words) for text in tile_pair["text"]]
        ids = tile_pair["id"].to_numpy()
        pairs = [(ids[a], ids[b]) for a, b in linked(found, percent)]
        return pd.DataFrame(pairs, columns=["a", "b"])

    links = texts.groupBy("component", "one", "two").applyInPandas(compare, f"a {id_type}, b {id_type}")
    groups = components(links)
    named = (sets.drop("bands").join(groups, "node", "left")
             .select("same", "n", F.coalesce("component", "node").alias("component")))
    alone = (F.col("n") == 0) | F.col("id").isNull()
    return (signed.drop("bands").join(named, ["same", "n"], "left")
            .withColumn("component", F.when(alone, F.col("id")).otherwise(F.col("component")))
            .select(F.col("id").alias(id_col), F.col("n").alias("n_shingles"),
                    F.col("component").alias("component_id"),
                    F.col("id").eqNullSafe(F.col("component")).alias("kept")))


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", **options) -> DataFrame:
    """The documents that stay, one per group, with all their columns."""
    return keep_documents(docs, near_duplicates(docs, id_col=id_col, **options).where("kept"), id_col)
