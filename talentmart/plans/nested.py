"""Per-posting skill lists, structs and text built with ordered collection.

Lists are collected per job_id, a group of at most a posting's skills. NULL values
are collected inside a one-field struct, because ``collect_list`` skips bare NULLs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from talentmart.operators.order import exact_medians
from talentmart.sources.tables import Sources, distinct_postings


def known_posting_skills(src: Sources) -> DataFrame:
    """(job_id, skill_id, skills, type) per posting and distinct known skill.

    Bridge rows of unknown postings or unknown skills are dropped. The bridge is
    hash-partitioned by job_id once; the de-duplication, the join with postings and
    the later grouping by job_id all reuse that partitioning.
    """
    posts = distinct_postings(src.jobs.select("job_id"))
    pairs = (src.bridge.select("job_id", "skill_id").repartition("job_id")
             .dropDuplicates(["job_id", "skill_id"]))
    skills = src.skills.select("skill_id", "skills", "type")
    return pairs.join(posts, "job_id").join(skills, "skill_id")


def posting_skill_lists(src: Sources) -> DataFrame:
    """Sorted skill names and (skill, type) records per posting with a known skill."""
    rows = known_posting_skills(src)
    # Sort keys put NULL last: a struct compares its fields in order, false before true.
    skill_null = F.col("skills").isNull().alias("_skill_null")
    records = F.struct(skill_null, F.col("skills").alias("skill"),
                       F.col("type").isNull().alias("_type_null"), F.col("type").alias("type"))
    grouped = rows.groupBy("job_id").agg(
        F.array_sort(F.collect_list(F.struct(skill_null, F.col("skills").alias("v")))).alias("_names"),
        F.array_sort(F.collect_list(records)).alias("_records"))
    names = F.transform("_names", lambda x: x["v"])
    structs = F.transform("_records", lambda x: F.struct(x["skill"].alias("skill"),
                                                         x["type"].alias("type")))
    return (grouped.select("job_id", names.alias("skill_names"), structs.alias("skills_struct"))
            .select("job_id", "skill_names",
                    F.element_at("skill_names", 1).alias("first_skill"),
                    "skills_struct",
                    F.try_element_at("skills_struct", F.lit(2))["type"].alias("second_skill_type")))


def posting_skill_text(src: Sources) -> DataFrame:
    """Each posting's known skill names, sorted and joined with ', '.

    ``listagg`` skips NULL names and gives NULL when a posting has none but NULLs.
    """
    rows = known_posting_skills(src)
    return (rows.groupBy("job_id")
            .agg(F.expr("listagg(skills, ', ') WITHIN GROUP (ORDER BY skills)").alias("skills_text")))


def job_skill_arrays(src: Sources) -> DataFrame:
    """Id, title, salary and skill-name list per posting, as a left join then collect.

    A posting without bridge rows gets a one-element list holding NULL; a bridge
    skill missing from the skill dimension adds a NULL element.
    """
    posts = distinct_postings(src.jobs.select("job_id", "job_title_short", "salary_year_avg"))
    pairs = (src.bridge.select("job_id", "skill_id").repartition("job_id")
             .dropDuplicates(["job_id", "skill_id"]))
    skills = src.skills.select("skill_id", "skills")
    joined = posts.join(pairs, "job_id", "left").join(skills, "skill_id", "left")
    return (joined.groupBy("job_id", "job_title_short", "salary_year_avg")
            .agg(F.collect_list(F.struct(F.col("skills").alias("v"))).alias("_s"))
            .select("job_id", "job_title_short", "salary_year_avg",
                    F.transform("_s", lambda x: x["v"]).alias("skills")))


def salary_by_skill_type(flat: DataFrame) -> DataFrame:
    """Median yearly salary per skill type; a posting counts once for each skill in its list.

    ``flat`` is the flat mart, whose stored lists are unnested.
    """
    rows = flat.select("salary_year_avg", F.inline("skills_and_types")).select(F.col("type").alias("skill_type"), "salary_year_avg")
    medians = exact_medians(rows, "salary_year_avg", "skill_type", "median_salary").withColumnRenamed("skill_type", "_type")
    counts = rows.groupBy("skill_type").agg(F.count("*").alias("skill_rows"))
    return (counts.join(medians, F.col("skill_type").eqNullSafe(F.col("_type")), "left")
            .select("skill_type", "median_salary", "skill_rows"))


def skill_pairs(flat: DataFrame) -> DataFrame:
    """Skill names that stand together in postings' lists, and how much more often than chance.

    ``flat`` is the flat mart. Every list gives its pairs of distinct names, and each name
    paired with itself, so that one count per pair also holds the postings of single names.
    Counts are combined before they are shuffled, so a skill in every posting costs one row per
    task. ``lift`` is 1 where two skills meet as often as they would by chance.
    """
    names = F.array_sort(F.array_distinct(F.filter(F.transform("skills_and_types", lambda s: s["name"]), lambda n: n.isNotNull())))
    pairs = F.flatten(F.transform(names, lambda a, i: F.transform(
        F.slice(names, i + 1, F.size(names)), lambda b: F.struct(a.alias("skill_a"), b.alias("skill_b")))))
    counts = flat.select(F.inline(pairs)).groupBy("skill_a", "skill_b").agg(F.count("*").alias("postings_count"))
    alone = F.when(F.col("skill_a") == F.col("skill_b"), F.col("postings_count"))
    # At most one row per pair of names in the skill dimension.
    counts = counts.withColumns({f"_{s}": F.max(alone).over(Window.partitionBy(s)) for s in ("skill_a", "skill_b")})
    postings = flat.agg(F.count("*")).scalar()
    return counts.where("skill_a <> skill_b").select(
        "skill_a", "skill_b", "postings_count",
        (F.col("postings_count") * postings / (F.col("_skill_a").cast("double") * F.col("_skill_b"))).alias("lift"))


_KNOWN = """(SELECT DISTINCT b.job_id, b.skill_id, s.skills, s.type
  FROM skills_job_dim b JOIN skills_dim s ON s.skill_id = b.skill_id
  WHERE b.job_id IN (SELECT job_id FROM job_postings_fact))"""

POSTING_SKILL_TEXT_SQL = f"""
SELECT job_id, string_agg(skills, ', ' ORDER BY skills) AS skills_text
FROM {_KNOWN} GROUP BY job_id
"""

SALARY_BY_SKILL_TYPE_SQL = f"""
SELECT k.type AS skill_type, median(p.salary_year_avg) AS median_salary,
       CAST(count(*) AS BIGINT) AS skill_rows
FROM {_KNOWN} k JOIN (SELECT DISTINCT job_id, salary_year_avg FROM job_postings_fact) p
  ON p.job_id = k.job_id
GROUP BY k.type
"""
