"""Exact duplicate documents by distributed radix partitioning of their texts.

All documents start in one group. Each step splits every group by the next block of text,
and a group is finished once it has a single document or its texts have ended. Equality is
decided by the texts themselves, never by a digest. The first digit is the text's length in
bytes with its first block, which most distinct texts do not share, so that later steps
move only the few documents that are still together.
"""

from __future__ import annotations

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from talentmart.llm.batches import bound_batches
from talentmart.llm.selection import keep_documents
from talentmart.session import checkpoint_dir


@F.arrow_udf(StringType())
def fold_case(text: pa.Array) -> pa.Array:
    """Lower-case A-Z and keep every other character; NULL becomes empty."""
    return pc.fill_null(pc.ascii_lower(text), "")


def exact_duplicates(docs: DataFrame, first_block: int = 64, growth: int = 64,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the document kept of its group of equal texts.

    Texts are equal when they are identical after lower-casing A-Z; NULL counts as empty.
    The largest id of a group stays (a NULL id only if the group has no other). Columns:
    the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the lower-cased text.
    Rows that repeat an id with the same text each count and each get a row, all marked
    alike. Other columns are ignored, and an empty table gives no rows.

    Blocks grow by ``growth`` at each step, so a text of n characters is settled in about
    log(n) steps. A group is split by an aggregate that combines before its shuffle and is
    joined back, which adaptive execution splits when one group holds many documents.
    """
    checkpoint_dir(docs.sparkSession)
    bound_batches(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), fold_case(text_col).alias("body"))
    rows = rows.select("id", F.octet_length("body").alias("bytes"), "body")
    digit, digest = F.substring("body", 1, first_block), F.sha2("body", 256).alias("sha")
    heads = rows.select("id", "bytes", digest, digit.alias("block"))
    sizes = heads.groupBy("bytes", "block").agg(F.max("id").alias("keep"), F.count("*").alias("size"))
    sizes = sizes.checkpoint()
    longest = sizes.where("size > 1").agg(F.max("bytes")).first()[0] or 0
    ended = (F.col("size") == 1) | (F.col("bytes") <= first_block)
    done = [heads.join(sizes.where(ended), ["bytes", "block"]).select("id", "sha", "keep", "size")]
    # Groups are told apart by their number; the texts they share so far need not travel on.
    together = sizes.where(~ended).select(
        "bytes", "block", F.monotonically_increasing_id().alias("group")).checkpoint()
    still = (rows.withColumn("block", digit).join(together, ["bytes", "block"])
             .select("id", digest, "bytes", "group",
                     F.expr(f"substring(body, {first_block + 1})").alias("rest")))
    at, block = first_block, first_block * growth
    while at < longest:
        still = still.withColumn("block", F.substring("rest", 1, block)).checkpoint()
        at += block
        parts = (still.groupBy("group", "block")
                 .agg(F.max("id").alias("keep"), F.count("*").alias("size"), F.max("bytes").alias("bytes"))
                 .withColumn("next", F.monotonically_increasing_id()).checkpoint())
        ended = (F.col("size") == 1) | (F.col("bytes") <= at)
        done.append(still.drop("bytes", "rest").join(parts.where(ended), ["group", "block"])
                    .select("id", "sha", "keep", "size"))
        still = (still.drop("bytes").join(parts.where(~ended), ["group", "block"])
                 .select("id", "sha", "bytes", F.col("next").alias("group"),
                         F.expr(f"substring(rest, {block + 1})").alias("rest")))
        block *= growth
    settled = done[0]
    for more in done[1:]:
        settled = settled.unionByName(more)
    return settled.select(
        F.col("id").alias(id_col), F.col("keep").alias("keep_id"),
        F.col("size").alias("group_size"), F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("sha").alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id",
                          text_col: str = "text") -> DataFrame:
    """The documents that stay, once each, with all their columns."""
    marked = exact_duplicates(docs, id_col=id_col, text_col=text_col)
    return keep_documents(docs, marked.where("kept"), id_col, text_col)
