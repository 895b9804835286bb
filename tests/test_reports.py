"""Deliveries, employers, reposted jobs and demand reports on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt

from talentmart import schemas
from talentmart.plans import demand, employers, profile
from talentmart.sources import delivery
from talentmart.sources.tables import Sources


def posting(job_id, company_id=1, title="Analyst", posted=None):
    values = dict.fromkeys(schemas.FACT_COLUMNS)
    return tuple((values | {"job_id": job_id, "company_id": company_id, "job_title": title,
                            "job_posted_date": posted}).values())


def job_record(job_id, title="", work_from_home="", posted="", pay=""):
    return f"{job_id},7,Data Analyst,{title},,,,{work_from_home},,{posted},,,,,{pay},"


DELIVERED = [
    (1, "company_dim", '5,"Smith, ""Ann"" & Co"'),
    (2, "company_dim", "5x,Plain"),
    (3, "company_dim", "5"),
    (4, "company_dim", '6,"'),
    (5, "job_postings_fact", job_record(9, '"Analyst\n apply: ka.lo@example.com"', "TRUE", "2026-01-31 08:00:00", "1e5")),
    (6, "job_postings_fact", job_record(10, '""', "maybe", "2026-02-30 08:00:00", "120k")),
    (7, "unknown", "1,2"),
    (8, "company_dim", "9223372036854775808,Too large"),
]


def test_delivered_records_are_split_checked_and_masked(spark):
    rows = spark.createDataFrame(DELIVERED, "record_id long, source string, record string")
    values = {r.record_id: [v.value for v in r["values"]] for r in delivery.delivered_values(rows).collect()}
    assert sorted(values) == [1, 2, 5, 6, 8]
    assert values[1] == ["5", 'Smith, "Ann" & Co']
    bad = {r.record_id: [tuple(v) for v in r.bad_values] for r in delivery.delivery_cast_failures(rows).collect()}
    assert bad == {
        2: [("company_id", "5x")],
        6: [("job_work_from_home", "maybe"), ("job_posted_date", "2026-02-30 08:00:00"), ("salary_year_avg", "120k")],
        8: [("company_id", "9223372036854775808")]}
    titles = {r.record_id: r.masked_title for r in delivery.masked_job_titles(rows).collect()}
    assert titles == {5: "Analyst\n apply: @example.com", 6: None}


def test_types_are_detected_from_all_values(spark):
    rows = spark.createDataFrame(DELIVERED, "record_id long, source string, record string")
    found = {(r.source, r.column_name): tuple(r)[2:] for r in delivery.detected_types(rows).collect()}
    assert found["job_postings_fact", "job_id"] == (2, 2, 2, 0, 0, "bigint")
    assert found["job_postings_fact", "salary_year_avg"] == (2, 0, 1, 0, 0, "string")
    assert found["job_postings_fact", "job_via"] == (0, 0, 0, 0, 0, "string")
    assert found["company_dim", "company_id"] == (3, 1, 2, 0, 0, "string")


def test_company_names_differing_in_case_and_spaces_are_one_employer(spark):
    companies = spark.createDataFrame(
        [(1, "Acme  Ltd"), (2, "\u00a0acme\u00a0LTD "), (3, None), (4, " "), (5, "Acme, Ltd"), (6, None)], schemas.COMPANY_DIM)
    jobs = spark.createDataFrame(
        [posting(1, 1), posting(1, 1), posting(2, 2), posting(3, 3), posting(4, None), posting(5, 99)], schemas.JOB_POSTINGS_FACT)
    got = sorted(map(tuple, employers.company_master(Sources(companies, None, jobs, None)).collect()))
    assert got == [(1, 1, 2, 2), (2, 1, 2, 2), (3, 3, 1, 1), (4, 4, 1, 0), (5, 5, 1, 0), (6, 6, 1, 0)]


def test_reposted_jobs_report_the_longest_pause_in_whole_days(spark):
    day = dt.datetime
    jobs = spark.createDataFrame([
        posting(1, posted=day(2024, 1, 1, 12)), posting(1, posted=day(2024, 1, 1, 12)), posting(2, posted=day(2024, 1, 1, 20)),
        posting(3, posted=day(2024, 1, 11, 19)), posting(4), posting(5, title=None), posting(6, title=None, posted=day(2024, 1, 1)),
        posting(7, title="Once"), posting(8, title="Close", posted=day(2024, 1, 1, 23)), posting(9, title="Close", posted=day(2024, 1, 2, 1)),
    ], schemas.JOB_POSTINGS_FACT)
    got = {r.first_job_id: tuple(r)[3:] for r in employers.reposted_jobs(Sources(None, None, jobs, None)).collect()}
    assert got == {1: (4, day(2024, 1, 1, 12), day(2024, 1, 11, 19), 9), 5: (2, day(2024, 1, 1), day(2024, 1, 1), None),
                   8: (2, day(2024, 1, 1, 23), day(2024, 1, 2, 1), 0)}


def fact(spark):
    rows = [(1, dt.date(2024, 1, 1), "A", 5, 1, 2, 3), (1, dt.date(2024, 2, 1), "A", 7, 0, 0, 0),
            (2, dt.date(2024, 1, 1), "A", 4, 0, 0, 0), (2, dt.date(2024, 4, 1), "B", 1, 1, 1, 1)]
    return spark.createDataFrame(rows, "skill_id long, month_start_date date, job_title_short string, " +
                                 ", ".join(f"{c} long" for c in demand.COUNTS))


def test_demand_changes_compare_neighbouring_months_only(spark):
    got = sorted((r[0], r[1], r[2].month, *r[3:]) for r in demand.skill_demand_change(fact(spark)).collect())
    assert got == [(1, "A", 1, 5, None, None), (1, "A", 2, 7, 5, 2), (1, "A", 3, 0, 7, -7),
                   (2, "A", 1, 4, None, None), (2, "A", 2, 0, 4, -4), (2, "B", 4, 1, 0, 1)]


def test_demand_has_the_same_total_at_every_level(spark):
    skills = spark.createDataFrame([(1, "sql", None)], schemas.SKILLS_DIM)
    rows = demand.skill_demand_rollup(fact(spark), skills).collect()
    totals = {}
    for r in rows:
        totals[r[:3]] = totals.get(r[:3], 0) + r.postings_count
    assert len(totals) == 18 and set(totals.values()) == {17}
    assert len({r[:8] for r in rows}) == len(rows)
    assert [tuple(r)[3:9] for r in rows if r[:3] == ("all", "type", "all")] == [(None, None, None, None, None, 17)]


def test_profile_counts_missing_blank_and_distinct_values(spark):
    rows = spark.createDataFrame([(1, "b"), (2, None), (3, "\u00a0"), (3, "b"), (10, "")], schemas.COMPANY_DIM)
    got = sorted(tuple(r)[1:] for r in profile.table_profile(rows, "company_dim").collect())
    assert got == [("company_id", 1, 5, 0, 0, 4, "1", "10"), ("name", 2, 5, 1, 2, 3, "", "\u00a0")]
