"""Repeatable random samples of postings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from talentmart.sources.tables import Sources, distinct_postings


def random_sample_postings(src: Sources, n: int = 10, seed: int = 42) -> DataFrame:
    """``n`` distinct postings drawn at random without replacement.

    Each posting's place in the draw is a seeded 64-bit hash of its job_id, so every
    posting is equally likely and the same seed gives the same sample however the
    data is partitioned. The draw only sees job_ids; the other columns are read for
    the postings drawn.
    """
    h = F.xxhash64(F.col("job_id"), F.lit(seed))
    drawn = src.jobs.select("job_id").distinct().orderBy(h, "job_id").limit(n)
    return distinct_postings(src.jobs.select("job_id", "job_title_short", "job_title").join(drawn, "job_id", "left_semi"))
