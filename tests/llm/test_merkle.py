"""The dataset manifest against trees built by hand, on rows made up for the tests."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from talentmart.llm import jobs, merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def climb(digests: list[str], fanout: int = 8) -> tuple[str, list[list[tuple[str, str]]]]:
    """The last digest, and for each leaf the digests before and after it in every run."""
    paths, below = [[] for _ in digests], [[i] for i in range(len(digests))]
    while len(digests) > 1:
        starts = range(0, len(digests), fanout)
        for at in starts:
            run = digests[at:at + fanout]
            for n in range(len(run)):
                for leaf in below[at + n]:
                    paths[leaf].append(("".join(run[:n]), "".join(run[n + 1:])))
        below = [sum(below[at:at + fanout], []) for at in starts]
        digests = [sha("".join(digests[at:at + fanout])) for at in starts]
    return digests[0], paths


def expected(rows: list[tuple], fanout: int = 8) -> list[tuple]:
    trees: dict = {}
    for tree, place, leaf in sorted(rows, key=lambda r: ((r[0] is not None, (r[0] or "").encode()), (r[1] is not None, r[1] or 0), r[2])):
        trees.setdefault(tree, []).append(leaf)
    grown = [(*climb(leaves, fanout), leaves) for leaves in trees.values()]
    root, upper = climb([top for top, _, _ in grown], fanout)
    return sorted((leaf, top, root, path + above) for (top, paths, leaves), above in zip(grown, upper)
                  for leaf, path in zip(leaves, paths))


def proofs(found) -> list[tuple]:
    return sorted((r.leaf, r.subroot, r.root, [tuple(run) for run in r.path]) for r in found.collect())


@pytest.fixture(scope="module")
def rows():
    """A tree of many levels, one of a single leaf, more trees than a run holds, and NULLs."""
    found = [("big", i * 7 % 151, sha(f"big {i}")) for i in range(151)]
    found += [(None, i, sha(f"none {i}")) for i in range(9)] + [("", 1, sha("empty")), ("É", None, sha("null place"))]
    found += [(f"t{i}", i, sha(f"t {i}")) for i in range(9)]
    return found + [("copies", 5, sha("copy"))] * 20


@pytest.mark.parametrize("fanout", [8, 3])
def test_proofs_equal_trees_built_by_hand(spark, rows, fanout):
    table = spark.createDataFrame(rows, "tree string, rank long, digest string").repartition(5)
    manifest = merkle.build_manifest(table, "digest", "tree", "rank", fanout)
    assert proofs(merkle.prove(manifest)) == expected(rows, fanout)


def test_only_requested_leaves_are_proved(spark, rows):
    table = spark.createDataFrame(rows, "lang string, doc_id long, leaf string")
    manifest = merkle.build_manifest(table, "leaf", "lang", "doc_id")
    asked = manifest.documents.leaves.where("row.lang = 'big' AND rank IN (3, 77, 150) OR row.lang = 't4'").select("tree", "rank")
    found = merkle.prove(manifest, asked)
    wanted = {sha(f"big {i}") for i in range(151) if i * 7 % 151 in (3, 77, 150)} | {sha("t 4")}
    assert proofs(found) == [p for p in expected(rows) if p[0] in wanted]
    folded = found.select((merkle.fold(F.col("leaf"), F.col("path")) == F.col("root")).alias("same")).collect()
    assert [r.same for r in folded] == [True] * 4


def test_audit_finds_altered_documents(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, received_text string, row string"
    docs = [(1, "One", "en", "a", 3, "One", "x"), (2, "Two", "en", None, 3, "two", "x"), (3, None, None, "b", None, None, "x"),
            (4, "", "de", "b", 0, None, "x"), (5, "É" * 100_000, "de", "b", 100_000, "É" * 100_000, "x")]
    found = {r.doc_id: r for r in jobs.audited_documents(spark.createDataFrame(docs, schema)).collect()}
    assert {i: r.verified for i, r in found.items()} == {1: True, 2: False, 3: True, 4: False, 5: True}
    assert found[2].leaf == sha("1:2-2:en1:33:Two") and found[3].subroot == found[3].leaf == sha("1:31:b---")
    tops = [found[3].leaf, sha(found[4].leaf + found[5].leaf), sha(found[1].leaf + found[2].leaf)]
    assert {r.root for r in found.values()} == {sha("".join(tops))}
    assert found[3].proof_sha256 == sha("".join(tops[1:]))
    assert jobs.audited_documents(spark.createDataFrame([], schema)).collect() == []
