"""Mix sources to target weights by Sainte-Lague apportionment of equal blocks of words.

Targets are shares of a total, capped at a multiple of what a source holds. A source's
target becomes a whole number of blocks, dealt by highest quotients first among the sources
and then among the shards of a source. Inside a shard the documents stand in a seeded order
and the mix takes its blocks from the start of that row, going round again where it repeats.
Only DataFrame functions are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from talentmart.session import checkpoint_dir

WORD = r"[^\x20\x09-\x0D]+"


def water_filled(sources: DataFrame, total_share: float, cap: float) -> DataFrame:
    """Add ``target``: ``total_share`` of all sizes by weight, at most ``cap`` times the size.

    What capped sources leave goes to the others by weight. Sources are capped in the order
    of size over weight, so the level at which the rest is shared follows from running sums.
    ``sources`` has one row per source.
    """
    everyone = Window.partitionBy(F.lit(0))
    before = everyone.orderBy(F.col("source_size") / F.col("weight"), "rank").rowsBetween(
        Window.unboundedPreceding, -1)
    level = ((total_share * F.sum("source_size").over(everyone)
              - cap * F.coalesce(F.sum("source_size").over(before), F.lit(0)))
             / (F.sum("weight").over(everyone) - F.coalesce(F.sum("weight").over(before), F.lit(0))))
    room = cap * F.col("source_size") / F.col("weight")
    return (sources.withColumn("_level", level).withColumn("_room", room)
            .withColumn("_shared", F.max(F.when(F.col("_room") > F.col("_level"), F.col("_level"))).over(everyone))
            .withColumn("target", F.when(F.col("_room") <= F.coalesce("_shared", F.col("_room")),
                                         cap * F.col("source_size")).otherwise(F.col("weight") * F.col("_shared")))
            .drop("_level", "_room", "_shared"))


def apportion(parts: DataFrame, group: list[str], votes: str, seats: Column) -> DataFrame:
    """Add ``quota``: deal ``seats`` within each group to its parts by highest quotients.

    The quotients are votes / 1, votes / 3, votes / 5, ... The seats a part is sure to get
    follow from its share, so only about two quotients per part are compared.
    """
    group_of = Window.partitionBy(*[F.col(c) for c in group])
    share = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(group_of), F.lit(0)), F.lit(0.0))
    spread = share * F.count("*").over(group_of) / 2 + 1
    bounded = (parts.withColumn("_seats", seats)
               .withColumn("_sure", F.greatest(F.lit(0), F.floor(share * F.col("_seats") - spread)).cast("long"))
               .withColumn("_most", F.ceil(share * F.col("_seats") + spread).cast("long"))
               .withColumn("_left", F.col("_seats") - F.sum("_sure").over(group_of)))
    offers = bounded.withColumn("_seat", F.explode(F.sequence("_sure", "_most")))
    best = group_of.orderBy(F.desc(F.col(votes) / (2 * F.col("_seat") + 1)), "part")
    won = offers.withColumn("_won", (F.row_number().over(best) <= F.col("_left")).cast("long"))
    return (won.groupBy(*parts.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota")))


def drawn(seed: int, id_col: str, text_col: str) -> Column:
    """A seeded hash of a document's id and text, also where these are NULL."""
    return F.xxhash64(F.lit(seed), F.col(id_col), F.col(text_col))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total_share: float = 1.5,
                cap: float = 2.0, block_words: int = 16, shard_documents: int = 4_000,
                seed: int = 11, id_col: str = "doc_id", text_col: str = "text",
                source_col: str = "source") -> DataFrame:
    """One row per document with the number of its words that the mix takes.

    ``weights`` repeat over the sources in code point order, NULL last. Columns: the id,
    ``size`` (words split at ASCII white space; 0 for NULL), ``source``, ``source_size``,
    ``target`` (words wanted of the source), ``taken`` (repeats counted) and ``draw`` (a hash
    of id and text). No
    document gives more than ``cap`` times its words. Reruns agree. Repeated rows count
    each, NULL ids are kept, empty texts give nothing, and an empty table gives no rows.

    A source is split into shards of about ``shard_documents`` documents by a hash, so a
    source that holds a third of all rows is many small pieces of work. Windows without a
    partition see one row per source.
    """
    checkpoint_dir(docs.sparkSession)
    sized = docs.select(
        F.col(id_col).alias("id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        drawn(seed, id_col, text_col).alias("draw")).checkpoint()
    ranked = (sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
              .withColumn("rank", F.row_number().over(
                  Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last()))))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    weighted = ranked.withColumn("weight", F.element_at(cycle, ((F.col("rank") - 1) % len(weights) + 1).cast("int")))
    targets = water_filled(weighted, total_share, cap).withColumn("part", F.col("rank"))
    blocks = F.round(F.sum("target").over(Window.partitionBy("_all")) / block_words).cast("long")
    sources = (apportion(targets.withColumn("_all", F.lit(0)), ["_all"], "target", blocks)
               .withColumn("shards", F.ceil(F.col("documents") / shard_documents))
               .select("source", "source_size", "target", "shards", F.col("quota").alias("source_quota"))
               .checkpoint())

    dealt = (sized.join(sources, sized["source"].eqNullSafe(sources["source"])).drop(sources["source"])
             .withColumn("part", F.pmod("draw", F.col("shards"))))
    shards = dealt.groupBy("source", "part").agg(F.sum("size").alias("words"), F.first("source_quota").alias("source_quota"))
    quotas = apportion(shards, ["source"], "words", F.col("source_quota")).select(
        F.col("source").alias("_source"), F.col("part").alias("_part"), "words",
        F.least(F.col("quota") * block_words, F.floor(cap * F.col("words"))).alias("wanted"))
    placed = dealt.join(quotas, F.col("source").eqNullSafe(F.col("_source")) & (F.col("part") == F.col("_part")))
    order = Window.partitionBy("source", "part").orderBy(F.hash("draw", F.lit(seed)), "draw", "id")
    start = F.sum("size").over(order.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size")
    rounds = F.when(F.col("words") > 0, F.floor(F.col("wanted") / F.col("words"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), F.col("wanted") - F.col("_rounds") * F.col("words") - F.col("_start")))
    return (placed.withColumn("_start", start).withColumn("_rounds", rounds)
            .select(F.col("id").alias(id_col), "size", "source", "source_size", "target",
                    (F.col("_rounds") * F.col("size") + rest).cast("long").alias("taken"), "draw"))


def take_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             seed: int = 11, **options) -> DataFrame:
    """The mixed documents with all their columns: whole as often as they are taken whole,
    then cut after the last word taken once more.

    Documents meet their share by a hash of id and text, so those without an id take part and
    texts that share an id are told apart. Equal rows are numbered and get one share each.
    """
    mixed = mix_sources(docs, id_col=id_col, text_col=text_col, source_col=source_col, seed=seed, **options).select(
        F.col("draw").alias("_draw"), F.col("source").alias("_source"), F.col("size").alias("_size"),
        F.col("taken").alias("_taken"))
    number = lambda source: F.row_number().over(Window.partitionBy("_draw").orderBy(source))
    shares = mixed.withColumn("_nth", number("_source")).where("_taken > 0").drop("_source")
    numbered = docs.withColumn("_draw", drawn(seed, id_col, text_col)).withColumn("_nth", number(source_col))
    copies = numbered.join(shares, ["_draw", "_nth"]).withColumn(
        "_from", F.explode(F.expr("sequence(0L, _taken - 1, _size)")))
    words = F.regexp_extract_all(F.col(text_col), F.lit(r"[^\x20\x09-\x0D]+[\x20\x09-\x0D]*"), F.lit(0))
    left = (F.col("_taken") - F.col("_from")).cast("int")
    text = F.when(left >= F.col("_size"), F.col(text_col)).otherwise(F.array_join(F.slice(words, 1, left), ""))
    return copies.withColumn(text_col, text).select(docs.columns)
