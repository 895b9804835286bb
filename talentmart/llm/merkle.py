"""A dataset manifest of content-addressed digests, with a proof for every document.

Every document has a digest. The documents of one tree, in order, are joined in runs of
``fanout``: each run is stored as a record from its own digest to its children's digests, and
the runs' digests are joined again until one is left. The trees' last digests, their
subroots, are the leaves of a further tree, whose last digest is the root of the dataset.

Proofs are found from the root. A request goes down the records by the digits of its leaf's
rank and notes at each level the children that it does not follow. Read in reverse, these
siblings lead from the leaf back to the root. Requests that pass through one record travel as
one row, so a proof of every document moves one row per run and not one per document.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentmart.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row's number in the low 33 bits
_PATH = "array<struct<before:string,after:string>>"


def digest_of(text: Column) -> Column:
    """The lower-case hexadecimal SHA-256 of a text in UTF-8."""
    return F.sha2(text, 256)


def row_digest(columns: list[Column]) -> Column:
    """A digest of values that keeps their borders: each is led by its length, NULL is ``-``."""
    written = [c.cast("string") for c in columns]
    return digest_of(F.concat(*[
        F.coalesce(F.concat(F.octet_length(w).cast("string"), F.lit(":"), w), F.lit("-")) for w in written]))


@dataclass
class Forest:
    """Trees over ordered leaves.

    ``leaves``: ``tree``, ``size`` (leaves of the tree), ``rank`` from 0, ``digest`` and
    ``row``. ``records``: per level, lowest first, ``digest`` and ``children``, once for each
    content. ``tops``: ``tree``, ``size`` and the ``digest`` left of each tree.
    """

    leaves: DataFrame
    records: list[DataFrame]
    tops: DataFrame


@dataclass
class Manifest:
    """The trees of all documents, and the tree of their subroots."""

    documents: Forest
    trees: Forest
    fanout: int


def _ranked(rows: DataFrame) -> DataFrame:
    """Number the rows of every tree by ``place``, and among equals by digest."""
    # Equal leaves are interchangeable, so a further key may spread them over tasks.
    keys = ["tree", "place", "digest", "tie"]
    # The first checkpoint spares the texts behind the digests a second reading for the ranges.
    ordered = (rows.checkpoint().withColumn("tie", F.monotonically_increasing_id()).repartitionByRange(*keys)
               .sortWithinPartitions(*keys).drop("place", "tie")
               .withColumn("at", F.monotonically_increasing_id()).checkpoint())
    ordered = ordered.withColumn("part", F.shiftright("at", _ROW_BITS))
    # A row per tree and partition: as many as there are trees and partitions together.
    pieces = ordered.groupBy("tree", "part").agg(F.min("at").alias("first"), F.count("*").alias("rows"))
    earlier = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    pieces = pieces.select("tree", "part", "first", F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
                           F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("before"))
    return ordered.join(pieces, ["tree", "part"]).select(
        "tree", "size", (F.col("at") - F.col("first") + F.col("before")).alias("rank"), "digest", "row")


def _grow(rows: DataFrame, fanout: int) -> Forest:
    """Join the leaves (``tree``, ``place``, ``digest``, ``row``) level by level."""
    leaves = _ranked(rows).checkpoint()
    largest = leaves.agg(F.max("size")).first()[0] or 0
    nodes = leaves.select("tree", "size", "rank", "digest")
    tops, records, width = nodes.where("size = 1"), [], 1
    while width < largest:
        run = F.array_sort(F.collect_list(F.struct("rank", "digest")))
        nodes = (nodes.where(F.col("size") > width)
                 .groupBy("tree", "size", F.floor(F.col("rank") / fanout).alias("up")).agg(run.alias("run"))
                 .select("tree", "size", F.col("up").alias("rank"), F.col("run.digest").alias("children"))
                 .withColumn("digest", digest_of(F.array_join("children", ""))).checkpoint())
        records.append(nodes.groupBy("digest").agg(F.first("children").alias("children")))
        width *= fanout
        tops = tops.unionByName(nodes.where(F.col("size") <= width).drop("children"))
    return Forest(leaves, records, tops.drop("rank"))


def build_manifest(rows: DataFrame, digest: str, tree: str, order: str, fanout: int = 8) -> Manifest:
    """The manifest of rows that have a column with their ``digest``.

    Rows with the same value of ``tree`` share a tree, in ascending order of ``order``; trees
    are in ascending order, and NULL comes first in both. Repeated rows are leaves of their
    own. All columns travel with the leaves, so select only those that proofs should show.
    A tree may hold all rows: ranks come from range partitions and runs are joined wherever
    they lie. An empty table has no root.
    """
    checkpoint_dir(rows.sparkSession)
    # A text that is never NULL and sorts as the tree's own value does.
    named = F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit(""))
    documents = _grow(rows.select(named.alias("tree"), F.col(order).alias("place"), F.col(digest).alias("digest"),
                                  F.struct(*[F.col(f"`{c}`") for c in rows.columns]).alias("row")), fanout)
    trees = _grow(documents.tops.select(F.lit("").alias("tree"), F.col("tree").alias("place"), "digest",
                                        F.struct("tree", "size").alias("row")), fanout)
    return Manifest(documents, trees, fanout)


def _descend(starts: DataFrame, forest: Forest, fanout: int, asked: DataFrame | None) -> DataFrame:
    """Go from ``starts`` (``tree``, ``size``, ``digest``, ``path``) down to the leaves.

    Gives every leaf of ``asked`` (``tree`` and ``rank``; None: all) with its ``path``, the
    siblings passed on the way in the order in which they were met.
    """
    def passed(children: str, digit: Column) -> Column:
        return F.struct(F.array_join(F.slice(children, F.lit(1), digit), "").alias("before"),
                        F.array_join(F.slice(children, digit + 2, F.lit(fanout)), "").alias("after"))

    def needed(rows: DataFrame, width: int) -> DataFrame:
        if asked is None:
            return rows
        up = F.floor(F.col("rank") / width).alias("rank")
        return rows.join(asked.select("tree", up).distinct(), ["tree", "rank"], "left_semi")

    at = starts.withColumn("rank", F.lit(0).cast("long"))
    for level in range(len(forest.records), 1, -1):
        width = fanout ** (level - 1)  # leaves below each child
        deeper = needed(at.where(F.col("size") > width), width * fanout).join(forest.records[level - 1], "digest")
        deeper = deeper.select("*", F.posexplode("children").alias("digit", "child")).select(
            *[c for c in at.columns if c not in ("digest", "path", "rank")], F.col("child").alias("digest"),
            F.array_append("path", passed("children", F.col("digit"))).alias("path"),
            (F.col("rank") * fanout + F.col("digit")).alias("rank"))
        at = deeper.unionByName(at.where(F.col("size") <= width))
    at = needed(at, fanout)
    if forest.records:
        at = at.join(forest.records[0], "digest", "left")
    else:
        at = at.withColumn("children", F.lit(None).cast("array<string>"))
    leaves = forest.leaves if asked is None else forest.leaves.join(asked.distinct(), ["tree", "rank"], "left_semi")
    digit = (F.col("rank") % fanout).cast("int")
    leaves = leaves.select("tree", F.floor(F.col("rank") / fanout).alias("up"), digit.alias("digit"),
                           F.col("digest").alias("leaf"), "row")
    found = leaves.join(at.withColumnRenamed("rank", "up").drop("digest"), ["tree", "up"])
    # A tree of one leaf has no run above it.
    path = F.when(F.col("size") > 1, F.array_append("path", passed("children", F.col("digit")))).otherwise(F.col("path"))
    return found.withColumn("path", path).drop("up", "digit", "children")


def prove(manifest: Manifest, requests: DataFrame | None = None) -> DataFrame:
    """The way from leaves to the root: ``row``, ``leaf``, ``subroot``, ``root`` and ``path``.

    ``requests`` has the ``tree`` and ``rank`` of leaves as in ``manifest.documents.leaves``;
    without it, every leaf is proved. ``path`` lists the texts ``before`` and ``after`` the
    own digest in each run, from the leaf upwards.
    """
    trees = manifest.trees
    roots = trees.tops.withColumns({"root": F.col("digest"), "path": F.array().cast(_PATH)})
    wanted = None
    if requests is not None:
        wanted = (trees.leaves.join(requests.select(F.col("tree").alias("name")).distinct(),
                                    F.col("row.tree") == F.col("name"), "left_semi").select("tree", "rank"))
    subroots = _descend(roots, trees, manifest.fanout, wanted).select(
        "row.tree", "row.size", F.col("leaf").alias("digest"), F.col("leaf").alias("subroot"), "root", "path")
    found = _descend(subroots, manifest.documents, manifest.fanout, requests)
    return found.select("row", "leaf", "subroot", "root", F.reverse("path").alias("path"))


def fold(leaf: Column, path: Column) -> Column:
    """The root that a leaf's digest leads to along a path."""
    return F.aggregate(path, leaf, lambda digest, run: digest_of(F.concat(run["before"], digest, run["after"])))


def path_digest(path: Column) -> Column:
    """A digest of all siblings on a path, from the leaf upwards and left to right."""
    return digest_of(F.array_join(F.transform(path, lambda run: F.concat(run["before"], run["after"])), ""))
