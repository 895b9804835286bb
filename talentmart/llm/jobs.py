"""The corpus operators applied to the tables of a folder, with production parameters.

Each function takes a session and a folder that holds one Parquet table per name, and
returns the whole result as a DataFrame.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from talentmart.llm import (exact_dedup, hard_negatives, language, licenses, merkle, mixing, near_dedup,
                            packing, passages, quality, sharding, toxicity, vector_search)


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _held_out() -> Column:
    """A fifth of the ids, kept from training so that models can be judged on it."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def _whole(vector: str, scale: int) -> Column:
    """Components scaled and rounded down to whole numbers, so that scores are exact."""
    return F.transform(vector, lambda x: F.when(vector_search.finite(x), F.floor(scale * x.cast("double"))))


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where every piece of every document lies in the packed 1024-token sequences."""
    packed = packing.pack_documents(_table(spark, folder, "documents"), packing.vocabulary_path())
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"),
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, folder, "documents").select(
        "doc_id", "text", "lang", _held_out().alias("held_out"))
    model = language.train(docs.where(~F.col("held_out")))
    return language.identify_languages(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of every document the weighted mix of sources takes."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixed.select("doc_id", "size", "source_size", "target", "taken")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which document stays of every group of equal texts."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word shingles are at least 80% alike."""
    return near_dedup.near_duplicates(_table(spark, folder, "documents"), words=4)


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 embeddings with the largest inner product for every twentieth embedding.

    Components are scaled to whole numbers, so that scores are exact.
    """
    vectors = _table(spark, folder, "embeddings").select("vec_id", _whole("embedding", 64).alias("embedding"))
    found = vector_search.nearest_vectors(vectors, vectors.where("vec_id % 20 = 0"))
    return found.select("query_id", "rank", "vec_id", F.col("score").cast("long").alias("score"))


def license_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices in every document."""
    return licenses.scan_licenses(_table(spark, folder, "documents"))


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """The shard of every document, out of 256."""
    docs = _table(spark, folder, "documents").select("doc_id", "source", "n_chars")
    return sharding.assign_shards(docs, [f"shard-{n:03d}" for n in range(256)])


def toxic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity categories of every document, learned from the labelled ones."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels").select("doc_id", "toxic").distinct()
    # Only the texts of the few thousand labels drawn are read for training, and none is shuffled.
    drawn, sizes = toxicity.draw_labels(labels)
    labelled = toxicity.with_categories(docs.join(F.broadcast(drawn), "doc_id"))
    chain = [*toxicity.TERMS, "toxic"]
    return toxicity.score_toxicity(docs, toxicity.train(labelled, chain, sizes), chain)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 40 words or more that documents share with an earlier document."""
    return passages.shared_passages(_table(spark, folder, "documents"), min_words=40)


def embedding_hard_negatives(embeddings: DataFrame) -> DataFrame:
    """Hard negatives for every hundredth embedding and its five nearest of the same label."""
    vectors = embeddings.select("vec_id", "label", _whole("embedding", 256).alias("embedding"))
    found = hard_negatives.mine_hard_negatives(vectors, vectors.where("vec_id % 100 = 0"))
    return found.select("anchor_id", "positive_id", "rank", "negative_id",
                        *[F.col(c).cast("long").alias(c) for c in ("positive_score", "negative_score")])


def text_quality(spark: SparkSession, folder: str) -> DataFrame:
    """The quality of every document; a fifth of the ids is held out from training."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    model = quality.train(docs, _table(spark, folder, "labels").where(~_held_out()))
    return quality.score_quality(docs, model).select("doc_id", _held_out().alias("held_out"), "score", "predicted")


def audited_documents(docs: DataFrame) -> DataFrame:
    """Whether the text received for every document is the one in the dataset's manifest.

    ``docs`` has the columns of documents and ``received_text``. The manifest has a tree per
    language. A received document is right if its digest leads to the root by the way that the
    original's has.
    """
    digest = lambda text: merkle.row_digest([F.col(c) for c in ("doc_id", "source", "lang", "n_chars", text)])
    rows = docs.select("doc_id", "lang", digest("text").alias("leaf"), digest("received_text").alias("received"))
    proofs = merkle.prove(merkle.build_manifest(rows, "leaf", tree="lang", order="doc_id"))
    return proofs.select(
        "row.doc_id", "leaf", "subroot", "root", merkle.path_digest(F.col("path")).alias("proof_sha256"),
        merkle.fold(F.col("row.received"), F.col("path")).alias("folded_root")).withColumn(
        "verified", F.col("folded_root") == F.col("root"))
