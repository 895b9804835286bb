"""Yearly pay estimated for every posting from those that state it.

The logarithm of yearly pay is a sum of effects: of the short title, the words of the full
title, the country, remote work, the pay period, the hourly pay if it is given, and every skill.
The effects are learned by ridge regression on salaried postings. Fields with very many values,
such as the company, are left out: they only let the model learn its postings by heart.
"""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, RegexTokenizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from talentmart.catalog import TableStore
from talentmart.sources.tables import Sources, distinct_bridge, distinct_postings

SALARY, HOURLY = "salary_year_avg", "salary_hour_avg"
FIELDS = ["job_title_short", "job_country", "job_work_from_home", "salary_rate"]


def posting_facts(src: Sources) -> DataFrame:
    """One row per posting with its pay, its full title and a list of what is known about it.

    A fact is a text such as ``job_country=France`` or ``skill=sql``. NULL fields give none.
    """
    posts = distinct_postings(src.jobs.select("job_id", "job_title", SALARY, HOURLY, *FIELDS))
    named = distinct_bridge(src.bridge).join(src.skills.select("skill_id", "skills"), "skill_id").where("skills IS NOT NULL")
    skills = named.groupBy("job_id").agg(F.collect_set(F.concat(F.lit("skill="), "skills")).alias("_skills"))
    fields = F.array_compact(F.array(*[F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in FIELDS]))
    facts = F.concat(fields, F.coalesce("_skills", F.array().cast("array<string>")))
    hourly = F.when(F.col(HOURLY) > 0, F.log(HOURLY))
    return posts.join(skills, "job_id", "left").select(
        "job_id", SALARY, F.coalesce("job_title", F.lit("")).alias("title"), facts.alias("facts"),
        F.coalesce(hourly, F.lit(0.0)).alias("hourly"), hourly.isNotNull().cast("double").alias("has_hourly"))


def held_out() -> Column:
    """A fifth of the postings, which the model does not learn from."""
    return F.col("job_id") % 5 == 0


def learn_pay(facts: DataFrame, buckets: int = 1 << 12, penalty: float = 0.05) -> PipelineModel | None:
    """Fit the effects on the known salaries that are not held out; None if there are none."""
    known = facts.where((F.col(SALARY) > 0) & ~held_out()).withColumn("pay", F.log(SALARY))
    if known.isEmpty():
        return None
    return Pipeline(stages=[
        RegexTokenizer(inputCol="title", outputCol="words", pattern=r"[^\p{L}\p{N}]+"),
        HashingTF(inputCol="words", outputCol="title_effects", numFeatures=buckets // 4, binary=True),
        HashingTF(inputCol="facts", outputCol="fact_effects", numFeatures=buckets, binary=True),
        VectorAssembler(inputCols=["hourly", "has_hourly", "title_effects", "fact_effects"], outputCol="effects"),
        LinearRegression(featuresCol="effects", labelCol="pay", predictionCol="log_pay", regParam=penalty, solver="l-bfgs"),
    ]).fit(known)


def estimate_pay(facts: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``job_id``, ``salary_year_avg`` and ``estimated_salary`` of every posting.

    Estimates stay between 1 and 10 million, whatever effects come together. Without a model
    they are 1.
    """
    found = model.transform(facts) if model else facts.withColumn("log_pay", F.lit(0.0))
    return found.select("job_id", SALARY, F.exp(F.greatest(F.lit(0.0), F.least("log_pay", F.lit(16.1)))).alias("estimated_salary"))


def publish_salary_estimates(store: TableStore, src: Sources) -> DataFrame:
    """Store the model and ``analysis.salary_estimates``, and return the table.

    The table's report has the mean absolute error on held-out salaries, and that of always
    answering the median of the learned ones, both in whole units of pay.
    """
    name = "analysis.salary_estimates"
    facts = posting_facts(src)
    model = learn_pay(facts)
    if model:
        model.write().save(f"{store.root}/_models/salary-{store.run_id}")
    path = store.stage(name, estimate_pay(facts, model))
    written = store.spark.read.parquet(path).where(F.col(SALARY) > 0)
    usual = written.where(~held_out()).agg(F.median(SALARY)).scalar()
    error = written.where(held_out()).agg(*[F.coalesce(F.round(F.avg(F.abs(F.col(SALARY) - guess))), F.lit(0)).cast("long").alias(n) for n, guess in (
        ("held_out_error", F.col("estimated_salary")), ("median_error", usual))]).first()
    return store.verify_and_register({name: path}, {}, {name: error.asDict()})[name]
