"""Find licence notices in documents with ordered signature rules.

A text becomes its lower-case words with single spaces. Rules whose keyword and cue occur in
it are tried, and every match is kept with its start and end. A match that lies inside another
one is no detection; of two at the same place, the one of the earlier rule counts. Phrases that
must always be reported are counted apart from the rules.
Only DataFrame functions are used.
"""

from __future__ import annotations

import string
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart.llm.license_rules import Rule, rules

# Runs of ASCII characters that are neither letters nor digits part words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}
_FOUND = "array<struct<start:int,back:int,rank:int,label:string,confidence:double>>"


def _whole_words(pattern: str) -> str:
    return f"(?<= )(?:{pattern})(?= )"


def _spaces(text: Column) -> Column:
    return (F.length(text) - F.length(F.replace(text, F.lit(" "), F.lit("")))).cast("long")


def _hinted(text: str, signatures: list[Rule], phrases: dict[str, str]) -> Column:
    """Whether any rule's keyword and cue, or any phrase, occurs in a text."""
    by_cue: dict[str, set[str]] = {"": set(phrases)}
    for r in signatures:
        by_cue.setdefault(r.cue, set()).add(r.keyword)

    def any_of(words: set[str]) -> Column:
        # A word that holds another one of the set needs no test of its own.
        return reduce(or_, [F.contains(text, F.lit(w)) for w in sorted(words) if not any(o != w and o in w for o in words)])

    return reduce(or_, [F.contains(text, F.lit(cue)) & any_of(words) if cue else any_of(words)
                        for cue, words in sorted(by_cue.items())])


def _matches(text: Column, rule: Column) -> Column:
    """Every match of a rule with its place; ``back`` falls as the end moves on."""
    steps = F.arrays_zip(F.split(text, rule["pattern"]).alias("between"),
                         F.regexp_extract_all(text, rule["pattern"], F.lit(0)).alias("match"))

    def add(state: Column, step: Column) -> Column:
        start = state["at"] + F.length(step["between"])
        end = start + F.length(step["match"])
        place = F.struct(start.alias("start"), (-end).alias("back"), rule["rank"].alias("rank"),
                         rule["label"].alias("label"), rule["confidence"].alias("confidence"))
        # Behind the last match there is only text.
        return F.when(step["match"].isNull(), state).otherwise(
            F.struct(end.alias("at"), F.array_append(state["found"], place).cast(_FOUND).alias("found")))

    return F.aggregate(steps, F.struct(F.lit(0).alias("at"), F.array().cast(_FOUND).alias("found")), add, lambda s: s["found"])


def _detect(words: Column, signatures: list[Rule]) -> Column:
    """Labels and confidences found by the signatures, as an array of structs."""
    groups: dict[tuple[str, str], list[Column]] = {}
    for rank, r in enumerate(signatures):
        groups.setdefault((r.keyword, r.cue), []).append(F.struct(
            F.lit(r.label).alias("label"), F.lit(_whole_words(r.pattern)).alias("pattern"),
            F.lit(r.confidence).alias("confidence"), F.lit(rank).alias("rank")))
    known = F.array(*[F.struct(F.lit(keyword).alias("keyword"), F.lit(cue).alias("cue"), F.array(*rules).alias("rules"))
                      for (keyword, cue), rules in groups.items()])
    tried = F.flatten(F.transform(
        F.filter(known, lambda g: F.contains(words, g["keyword"]) & F.contains(words, g["cue"])), lambda g: g["rules"]))
    matching = F.filter(tried, lambda r: F.regexp_like(words, r["pattern"]))
    # In order of start and falling end, a match lies inside another if one before it ends as late.
    places = F.array_sort(F.flatten(F.transform(matching, lambda r: _matches(words, r))))
    nothing = F.array().cast("array<struct<label:string,confidence:double>>")

    def keep(state: Column, place: Column) -> Column:
        found = F.struct(place["label"].alias("label"), place["confidence"].alias("confidence"))
        return F.when(place["back"] < state["back"], F.struct(
            place["back"].alias("back"), F.array_union(state["found"], F.array(found)).alias("found"))).otherwise(state)

    return F.aggregate(places, F.struct(F.lit(0).alias("back"), nothing.alias("found")), keep, lambda s: s["found"])


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, signatures: list[Rule] | None = None,
                  id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document with the licence notices of its whole text.

    Columns: the id; ``n_words``; ``n_base``, the places where a phrase's words stand one
    after the other; ``first_word`` and ``last_word``, the smallest and largest start of
    these, NULL without any; ``base_labels`` of the phrases; ``labels`` of phrases and
    signatures, both distinct, sorted and joined by commas; ``score``, the confidence of the
    best detection, 1 with a phrase and 0 without any. A NULL text is an empty one. Repeated
    rows each get a row; other columns are ignored; an empty table gives no rows.
    """
    signatures = rules() if signatures is None else signatures
    bare = F.trim(F.regexp_replace(F.coalesce(F.col(text_col), F.lit("")), BETWEEN_WORDS, " "))
    words = docs.select(F.col(id_col).alias("id"), F.concat(F.lit(" "), bare, F.lit(" ")).alias("words"))
    counted = words.select("id", "words", F.when(F.col("words") == "  ", 0).otherwise(
        _spaces(F.col("words")) - 1).cast("long").alias("n_words"), F.lower("words").alias("any_case"))
    hinted = _hinted("any_case", signatures, phrases)
    text = F.when(hinted, F.translate("words", string.ascii_uppercase, string.ascii_lowercase))
    read = counted.select("id", "n_words", text.alias("text"))

    places, starts, ends, labels = [], [], [], []
    for phrase, label in phrases.items():
        there, around = F.contains("text", F.lit(f" {phrase} ")), f" {phrase} "
        places.append(F.when(there, F.regexp_count("text", F.lit(_whole_words(phrase)))).otherwise(0))
        starts.append(F.when(there, _spaces(F.substring_index("text", around, 1))))
        ends.append(F.when(there, F.col("n_words") - _spaces(F.substring_index("text", around, -1))
                           - len(phrase.split())))
        labels.append(F.when(there, F.lit(label)))
    joined = lambda found: F.array_join(F.array_sort(F.array_distinct(found)), ",")
    lowest = lambda found: F.array_min(F.array(*found))
    found = read.select(
        "id", "n_words", F.coalesce(reduce(lambda a, b: a + b, places), F.lit(0)).cast("long").alias("n_base"),
        lowest(starts).alias("first_word"), F.array_max(F.array(*ends)).alias("last_word"),
        F.array_compact(F.array(*labels)).alias("base"),
        F.when(F.col("text").isNotNull(), _detect(F.col("text"), signatures)).alias("more"))
    more = F.coalesce("more", F.array().cast("array<struct<label:string,confidence:double>>"))
    return found.select(
        F.col("id").alias(id_col), "n_words", "n_base", "first_word", "last_word",
        joined(F.col("base")).alias("base_labels"),
        joined(F.concat("base", F.transform(more, lambda d: d["label"]))).alias("labels"),
        F.when(F.col("n_base") > 0, 1.0).otherwise(
            F.coalesce(F.array_max(F.transform(more, lambda d: d["confidence"])), F.lit(0.0))).alias("score"))
