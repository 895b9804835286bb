"""Runnable jobs: each takes a Spark session and the folder holding the sources.

A job reads the warehouse sources from ``source_dir`` (one Parquet table per
source, named after it), runs one analysis or build with its default parameters
and returns the result as a DataFrame. Jobs that publish tables write them under
the session's warehouse folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from talentmart.catalog import TableStore
from talentmart.operators import changes
from talentmart.plans import (dates, deliveries, demand, employers, estimates, joins, marts, nested, pipeline, profile, salaries,
                              sampling, sets, skills, staging, text, warehouse, windows)
from talentmart.session import configure
from talentmart.sources import delivery
from talentmart.sources.csv import read_csv_sources
from talentmart.sources.tables import Sources, read_sources, read_table


def load(spark: SparkSession, source_dir: str) -> Sources:
    """Configure the session and read the warehouse sources."""
    configure(spark)
    return read_sources(spark, source_dir)


# Skill analyses -------------------------------------------------------------

def top_demanded_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten most demanded skills of remote Data Engineer postings."""
    return skills.top_demanded_skills(load(spark, source_dir))


def top_paying_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Twenty-five best-paid skills of remote Data Engineer postings (over 100 postings)."""
    return skills.top_paying_skills(load(spark, source_dir))


def optimal_skills_linear(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skills scored by median salary times salaried demand."""
    return skills.optimal_skills_linear(load(spark, source_dir))


def optimal_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skills ranked by median salary times the log of salaried demand."""
    return skills.optimal_skills(load(spark, source_dir))


def approx_skill_salary_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate per-skill median salary (rank error within 1%)."""
    return skills.approx_skill_salary_medians(load(spark, source_dir))


# Salary analyses -------------------------------------------------------------

def remote_vs_market_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote median salary per title beside the market median."""
    src = load(spark, source_dir)
    return salaries.remote_vs_market_median(src)

def titles_above_remote_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Titles whose remote median beats the overall remote median."""
    src = load(spark, source_dir)
    return salaries.titles_above_remote_median(src)

def remote_premium(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remote minus on-site median salary per title in the United States."""
    src = load(spark, source_dir)
    return salaries.remote_premium(src)

def market_median_beside_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salaried postings beside the market median salary."""
    src = load(spark, source_dir)
    return salaries.market_median_beside_salary(src)

def split_salary_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-title medians below and above 100,000."""
    src = load(spark, source_dir)
    return salaries.split_salary_medians(src)

def hourly_pay_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly pay bands per posting."""
    src = load(spark, source_dir)
    return salaries.hourly_pay_bands(src)

def standardized_salary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Paid postings on a yearly scale (hourly times 2080)."""
    src = load(spark, source_dir)
    return salaries.standardized_salary(src)

def annual_pay_bands(spark: SparkSession, source_dir: str) -> DataFrame:
    """Standardised pay bands, keeping unpaid postings as Missing."""
    src = load(spark, source_dir)
    return salaries.annual_pay_bands(src)

def salary_sentinels_to_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Zero salaries as unknown, with the first known pay."""
    src = load(spark, source_dir)
    return salaries.salary_sentinels_to_null(src)

def approx_market_median(spark: SparkSession, source_dir: str) -> DataFrame:
    """Approximate market median salary (rank error within 0.1%)."""
    src = load(spark, source_dir)
    return salaries.approx_market_median(src)

def top_hiring_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies with the most United States postings (over 3,000)."""
    src = load(spark, source_dir)
    return salaries.top_hiring_companies(src)


# Text, casts and JSON --------------------------------------------------------

def classify_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw-title categories by case-sensitive keywords."""
    src = load(spark, source_dir)
    return text.classify_titles(src)

def classify_titles_clean(spark: SparkSession, source_dir: str) -> DataFrame:
    """Categories of trimmed, lower-cased titles."""
    src = load(spark, source_dir)
    return text.classify_titles_clean(src)

def title_text_functions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Text functions applied to each full title."""
    src = load(spark, source_dir)
    return text.title_text_functions(src)

def job_board_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings per job board."""
    src = load(spark, source_dir)
    return text.job_board_counts(src)

def posting_casts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Posting fields converted between types."""
    src = load(spark, source_dir)
    return text.posting_casts(src)

def skill_json_parse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skills rendered as JSON and parsed back."""
    src = load(spark, source_dir)
    return text.skill_json_parse(src)

def companies_named(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies whose name is in a list: here the names held by more than one company id."""
    src = load(spark, source_dir)
    return text.companies_named(src, text.shared_company_names(src))


# Calendar analyses -----------------------------------------------------------

def monthly_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data Engineer postings by year and month."""
    src = load(spark, source_dir)
    return dates.monthly_postings(src)

def monthly_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Data Engineer postings per month of 2024."""
    src = load(spark, source_dir)
    return dates.monthly_trend(src)

def posting_hours(spark: SparkSession, source_dir: str) -> DataFrame:
    """New York postings by hour of day in EST."""
    src = load(spark, source_dir)
    return dates.posting_hours(src)

def posting_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Date parts and truncations of each posting time."""
    src = load(spark, source_dir)
    return dates.posting_date_parts(src)


# Set operations between years ------------------------------------------------

def postings_union_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023 and 2024 postings concatenated."""
    src = load(spark, source_dir)
    return sets.union_all_years(src)

def postings_union_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postings of 2023 or 2024."""
    src = load(spark, source_dir)
    return sets.union_years(src)

def postings_except_all_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """2023 postings minus 2024 postings, copy for copy."""
    src = load(spark, source_dir)
    return sets.except_all_years(src)

def postings_except_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct 2023 postings not seen in 2024."""
    src = load(spark, source_dir)
    return sets.except_years(src)

def postings_intersect_years(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct postings seen in both years."""
    src = load(spark, source_dir)
    return sets.intersect_years(src)


# Joins -----------------------------------------------------------------------

def postings_with_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings with at least one skill row."""
    src = load(spark, source_dir)
    return joins.postings_with_skills(src)

def postings_without_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings with no skill row."""
    src = load(spark, source_dir)
    return joins.postings_without_skills(src)

def postings_skills_full_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings and skill rows, unmatched rows of both kept."""
    src = load(spark, source_dir)
    return joins.postings_skills_full_join(src)

def postings_right_join_companies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings and companies, every company kept."""
    src = load(spark, source_dir)
    return joins.postings_right_join_companies(src)


# Nested skill lists ----------------------------------------------------------

def posting_skill_lists(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted skill lists and records per posting."""
    src = load(spark, source_dir)
    return nested.posting_skill_lists(src)

def posting_skill_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sorted, comma-separated skill names per posting."""
    src = load(spark, source_dir)
    return nested.posting_skill_text(src)

def job_skill_arrays(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill-name arrays per posting, as a left join then collect."""
    src = load(spark, source_dir)
    return nested.job_skill_arrays(src)

def salary_by_skill_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """Median salary per skill type, from the skill lists stored in the flat mart."""
    return nested.salary_by_skill_type(flat_postings(spark, source_dir))


def skill_pairs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skills that are asked for together, from the skill lists stored in the flat mart."""
    return nested.skill_pairs(flat_postings(spark, source_dir))


# Window analyses -------------------------------------------------------------

def title_avg_hourly_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Hourly-paid postings with their title's mean hourly pay."""
    src = load(spark, source_dir)
    return windows.title_avg_hourly_pay(src)

def running_avg_hourly_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running mean hourly pay of Data Engineer postings."""
    src = load(spark, source_dir)
    return windows.running_avg_hourly_pay(src)

def running_sum_hourly_pay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Running total hourly pay of Data Engineer postings."""
    src = load(spark, source_dir)
    return windows.running_sum_hourly_pay(src)

def top_hourly_pay_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Postings ranked in the top ten by hourly pay."""
    src = load(spark, source_dir)
    return windows.top_hourly_pay_rank(src)

def top_hourly_pay_rank_in_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Best-paid hourly postings with their in-title rank."""
    src = load(spark, source_dir)
    return windows.top_hourly_pay_rank_in_title(src)

def hourly_pay_dense_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dense rank of every hourly-paid posting."""
    src = load(spark, source_dir)
    return windows.hourly_pay_dense_rank(src)

def postings_numbered_by_age(spark: SparkSession, source_dir: str) -> DataFrame:
    """The twenty oldest postings, numbered."""
    src = load(spark, source_dir)
    return windows.postings_numbered_by_age(src)

def company_salary_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salaried postings with the company's previous salary."""
    src = load(spark, source_dir)
    return windows.company_salary_lag(src)

def company_salary_lead(spark: SparkSession, source_dir: str) -> DataFrame:
    """Salaried postings with the company's next salary."""
    src = load(spark, source_dir)
    return windows.company_salary_lead(src)


def random_sample_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Ten postings drawn at random with seed 42."""
    return sampling.random_sample_postings(load(spark, source_dir))


# Warehouse and marts -----------------------------------------------------------
#
# These jobs publish tables under the session's warehouse folder (see
# ``talentmart.catalog``) and return the published rows.

def _store(spark: SparkSession, source_dir: str) -> tuple[TableStore, Sources]:
    src = load(spark, source_dir)
    return TableStore(spark), src


def warehouse_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the four sources into checked warehouse tables; rows read, loaded and rejected."""
    store, src = _store(spark, source_dir)
    return warehouse.load_warehouse(store, src)


def warehouse_load_csv(spark: SparkSession, csv_dir: str) -> DataFrame:
    """Load the four headed CSV sources in ``csv_dir`` into checked warehouse tables."""
    configure(spark)
    return warehouse.load_warehouse(TableStore(spark), read_csv_sources(spark, csv_dir))


def key_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every primary- and foreign-key violation in the four sources."""
    return warehouse.key_violations(load(spark, source_dir))


def flat_postings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the flat mart: one row per posting with company and skill list."""
    store, src = _store(spark, source_dir)
    return marts.publish_flat_mart(store, src)


def staging_flat(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the staging table of postings with company names."""
    store, src = _store(spark, source_dir)
    table = staging.publish_staging(store, src)
    own = [c for c in staging.STAGING_COLUMNS if c not in ("company_id", "company_name")]
    return table.select(*own, "company_id", "company_name")


def skill_demand_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the skills mart; return its monthly skill demand fact."""
    store, src = _store(spark, source_dir)
    return marts.publish_skills_mart(store, src)


def skills_dim_date_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The skills mart's month dimension with quarter labels."""
    return marts.skills_dim_date_month(load(spark, source_dir))


def priority_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the priority roles and the initial priority snapshot."""
    store, src = _store(spark, source_dir)
    return marts.publish_priority_mart(store, src, src.priority_roles)


def priority_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the initial snapshot, then merge in the revised role rules."""
    store, src = _store(spark, source_dir)
    marts.publish_priority_mart(store, src, src.priority_roles)
    return marts.refresh_priority_mart(store, src, src.priority_roles_next)


def priority_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per-title summary of the refreshed priority snapshot."""
    return marts.priority_summary(priority_refresh(spark, source_dir))


def company_hiring_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Publish the company mart; return its monthly hiring fact."""
    store, src = _store(spark, source_dir)
    return marts.publish_company_mart(store, src)["company_mart.fact_company_hiring_monthly"]


def dim_job_title_short(spark: SparkSession, source_dir: str) -> DataFrame:
    """Short job titles numbered 1..n in ascending order."""
    return marts.dim_job_title_short(load(spark, source_dir))


def dim_job_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full job titles numbered 1..n in ascending order."""
    return marts.dim_job_title(load(spark, source_dir))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """(country, location) pairs numbered 1..n in ascending order."""
    return marts.dim_location(load(spark, source_dir))


def dim_company(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company dimension with the name column renamed."""
    return marts.dim_company(load(spark, source_dir))


def company_dim_date_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company mart's month dimension."""
    return marts.company_dim_date_month(load(spark, source_dir))


def bridge_company_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (company, location id) pairs."""
    src = load(spark, source_dir)
    return marts.bridge_company_location(src, marts.dim_location(src))


def bridge_job_title(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct (short-title id, full-title id) pairs."""
    src = load(spark, source_dir)
    return marts.bridge_job_title(src, marts.dim_job_title_short(src), marts.dim_job_title(src))


def company_locations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The company-location bridge with company and place names."""
    src = load(spark, source_dir)
    locations = marts.dim_location(src)
    return marts.company_locations(marts.dim_company(src), locations,
                                   marts.bridge_company_location(src, locations))


def title_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    """Full titles found under the short title Data Engineer."""
    src = load(spark, source_dir)
    shorts, titles = marts.dim_job_title_short(src), marts.dim_job_title(src)
    return marts.title_variants(shorts, titles, marts.bridge_job_title(src, shorts, titles))


def top_hiring_months(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten company hiring fact rows with the most postings."""
    src = load(spark, source_dir)
    shorts = marts.dim_job_title_short(src)
    return marts.top_hiring_months(marts.fact_company_hiring_monthly(src, shorts),
                                   marts.dim_company(src), shorts)


def build_all(spark: SparkSession, source_dir: str, build_id: str | None = None) -> DataFrame:
    """Rebuild the warehouse and all four marts; row count per published table.

    A build that stopped goes on from its first unfinished steps when it is started again with
    the same ``build_id``.
    """
    src = load(spark, source_dir)
    return pipeline.build_all(spark, src, build_id=build_id)


# Staging table and role tables ----------------------------------------------------

def delete_postings_before_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all postings, then delete those dated before 2024."""
    store, src = _store(spark, source_dir)
    staging.publish_staging(store, src)
    return staging.delete_postings_before(store)


def reload_postings_from_2024(spark: SparkSession, source_dir: str) -> DataFrame:
    """Stage all postings, then replace them with the postings from 2024 on."""
    store, src = _store(spark, source_dir)
    staging.publish_staging(store, src)
    return staging.reload_postings_from(store, src)


def priority_live_view(spark: SparkSession, source_dir: str) -> DataFrame:
    """A catalog view of staged postings whose title is a priority-1 role (revised rules)."""
    store, src = _store(spark, source_dir)
    staging.publish_staging(store, src)
    return staging.create_priority_view(store, src.priority_roles_next,
                                        "staging.priority_1_postings", "staging.priority_rules")


def frozen_copy_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Counts of a table, a view and a frozen copy across a delete and a reload."""
    store, src = _store(spark, source_dir)
    return staging.frozen_copy_counts(store, src, src.priority_roles)


def roles_schema_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Evolve the role table's schema step by step."""
    store, src = _store(spark, source_dir)
    return staging.roles_schema_change(store, src.priority_roles)


def roles_upsert(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the revised role rows into the stored role table."""
    store, src = _store(spark, source_dir)
    return staging.roles_upsert(store, src.priority_roles, src.priority_roles_next)


def priority_merge_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rows updated, inserted, deleted and unchanged by merging the revised role rules."""
    store, src = _store(spark, source_dir)
    marts.publish_priority_mart(store, src, src.priority_roles)
    marts.refresh_priority_mart(store, src, src.priority_roles_next)
    merged = store.reported("priority_mart.priority_jobs_snapshot")
    return spark.createDataFrame([(outcome, merged[outcome]) for outcome in changes.OUTCOMES], "outcome string, row_count long")


# Reports on demand and employers ---------------------------------------------------

def skill_demand_change(spark: SparkSession, source_dir: str) -> DataFrame:
    """Month-over-month change in postings per skill and short title."""
    return demand.skill_demand_change(skill_demand_monthly(spark, source_dir))


def skill_demand_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Skill demand with subtotals at every level of time, skill and title."""
    fact = skill_demand_monthly(spark, source_dir)
    return demand.skill_demand_rollup(fact, load(spark, source_dir).skills)


def company_master(spark: SparkSession, source_dir: str) -> DataFrame:
    """Companies held under several ids mapped to one master id."""
    return employers.company_master(load(spark, source_dir))


def reposted_jobs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Jobs advertised more than once, with the longest pause between two postings."""
    return employers.reposted_jobs(load(spark, source_dir))


def salary_estimates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly pay estimated for every posting; the learned model is stored for later ones."""
    store, src = _store(spark, source_dir)
    return estimates.publish_salary_estimates(store, src)


# Checks before loading -------------------------------------------------------------

def warehouse_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Missing, blank and distinct values and the range of every source column."""
    return profile.warehouse_profile(load(spark, source_dir))


def _delivery(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(configure(spark), source_dir, "delivery_csv")


def csv_cast_failures(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered CSV records with values that do not convert to their column's type."""
    return delivery.delivery_cast_failures(_delivery(spark, source_dir))


def csv_column_types(spark: SparkSession, source_dir: str) -> DataFrame:
    """The type of every delivered CSV column, detected from all its values."""
    return delivery.detected_types(_delivery(spark, source_dir))


def delivery_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, append the next delivery, and give every record's outcome."""
    store, src = _store(spark, source_dir)
    warehouse.load_warehouse(store, src)
    return deliveries.load_delivery(store, _delivery(spark, source_dir), store.run_id)


def masked_job_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Delivered job titles with the user names of e-mail addresses removed."""
    return delivery.masked_job_titles(_delivery(spark, source_dir))
