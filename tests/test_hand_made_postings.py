"""Reports and table jobs on a few postings, with results worked out by hand."""

import datetime as dt

import pytest

from jobsignal.operators.terms import unknown_term_candidates
from jobsignal.plans import jobs

ARRAY = "id string, position string, company string, location string, apply_url string, url string, description string, tags string, epoch string, salary_min string, salary_max string"
PAGED = "slug string, title string, company_name string, location string, url string, description string, tags string, remote string, created_at string, visa_sponsorship string"
LOADED = "_ingested_at string, _source string, ingestion_date date, _bronze_ingested_at timestamp, _source_file string"


def seen(source, day, load=None):
    at = dt.datetime(2026, 3, load or day, 4)
    return (f"2026-03-{day:02}T03:00:00Z", source, dt.date(2026, 3, day), at, f"{source}-{day}-{load or day}")


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Bronze tables with made-up postings: two of the first board, four of the second."""
    folder = str(tmp_path_factory.mktemp("tables"))
    etl = ("Acme", "Remote", None, "u1", "<p>Spark &amp; SQL</p>", '["sql", "etl"]', "1772409600", None, None)
    array = [
        ("1", "Data Engineer", *etl, *seen("remoteok", 2)),
        ("1", "Data Engineer (edited)", *etl, *seen("remoteok", 4)),
        ("2", "Data Scientist", "Beta", None, "apply", "u2", "SQL, Excel", "broken", "n/a", None, None, *seen("remoteok", 4)),
        (None, "No id", "Beta", None, None, None, None, None, None, None, None, *seen("remoteok", 4)),
    ]
    paged = [
        ("a", "ETL Architect", "Acme", "Berlin", "v1", "Kafka", "[]", "true", "1772409600", None, *seen("arbeitnow", 2)),
        ("b", "VERKÄUFERIN", "Gamma", "Bonn", "v2", "", None, "false", "1772323200", None, *seen("arbeitnow", 2)),
        ("c", "HR Recruiter", "Gamma", "Bonn", "v3", "Excel", "[]", "True", "1772409600", None, *seen("arbeitnow", 4)),
        ("d", "Gardener", "Gamma", "Bonn", "v4", "roses", "[]", None, "1772409600", None, *seen("arbeitnow", 4)),
    ]
    spark.createDataFrame(array, f"{ARRAY}, {LOADED}").write.parquet(f"{folder}/array_sightings.parquet")
    spark.createDataFrame(paged, f"{PAGED}, {LOADED}").write.parquet(f"{folder}/paged_sightings.parquet")
    return folder


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def check(df, expected):
    assert rows(df) == sorted(expected, key=repr)


DE, DA, NONE = "data engineer", "data analyst", "other/uncategorized"
IT, ADMIN, RETAIL = "IT Support & Infrastructure", "Administrative/Support", "Retail & Customer Service"
POSTED = dt.datetime(2026, 3, 2)


def test_both_boards_map_to_one_schema(spark, root):
    check(jobs.normalize_array_feed(spark, root).drop("_bronze_ingested_at", "_source_file"), [
        ("remoteok", "1", "Data Engineer", "Acme", "Remote", "u1", "<p>Spark &amp; SQL</p>", ["sql", "etl"], True, POSTED, dt.date(2026, 3, 2)),
        ("remoteok", "1", "Data Engineer (edited)", "Acme", "Remote", "u1", "<p>Spark &amp; SQL</p>", ["sql", "etl"], True, POSTED, dt.date(2026, 3, 4)),
        ("remoteok", "2", "Data Scientist", "Beta", None, "apply", "SQL, Excel", None, True, None, dt.date(2026, 3, 4)),
        ("remoteok", None, "No id", "Beta", None, None, None, None, True, None, dt.date(2026, 3, 4)),
    ])
    check(jobs.normalize_paged_feed(spark, root).select("job_id", "title", "company", "url", "tags", "remote", "posted_at"), [
        ("a", "ETL Architect", "Acme", "v1", [], True, POSTED),
        ("b", "VERKÄUFERIN", "Gamma", "v2", None, False, dt.datetime(2026, 3, 1)),
        ("c", "HR Recruiter", "Gamma", "v3", [], False, POSTED),
        ("d", "Gardener", "Gamma", "v4", [], None, POSTED),
    ])


def test_labels_and_the_stage_that_decided_them(spark, root):
    check(jobs.label_decision_stage(spark, root).select("job_id", "label_kind", "label", "stage"), [
        ("1", "domain", DE, "title"), ("1", "broad_field", "Other", "default"),
        ("2", "domain", DA, "title"), ("2", "broad_field", "Other", "default"),
        ("a", "domain", DE, "title"), ("a", "broad_field", IT, "title"),
        ("b", "domain", NONE, "default"), ("b", "broad_field", RETAIL, "title"),
        ("c", "domain", NONE, "default"), ("c", "broad_field", ADMIN, "title"),
        ("d", "domain", NONE, "default"), ("d", "broad_field", "Other", "default"),
    ])


def test_mentions_carry_category_and_labels(spark, root):
    check(jobs.mentions_with_labels(spark, root).drop("source"), [
        ("1", "SQL", "language", DE, "Other"), ("1", "Spark", "data_tool", DE, "Other"),
        ("2", "SQL", "language", DA, "Other"), ("2", "Excel", "bi_tool", DA, "Other"),
        ("a", "Kafka", "data_tool", DE, IT), ("c", "Excel", "bi_tool", NONE, ADMIN),
    ])


def test_skill_reports(spark, root):
    check(jobs.top_n_skills_per_broad_field(spark, root), [(ADMIN, "Excel", 1, 1), (IT, "Kafka", 1, 1)])
    ranked = jobs.ranked_skill_demand(spark, root).where("label IN ('data engineer', 'Other')").drop("category")
    check(ranked, [
        ("domain", DE, "Kafka", 1, 1), ("domain", DE, "SQL", 1, 2), ("domain", DE, "Spark", 1, 3),
        ("broad_field", "Other", "SQL", 2, 1), ("broad_field", "Other", "Excel", 1, 2), ("broad_field", "Other", "Spark", 1, 3),
    ])
    check(jobs.field_skill_series(spark, root), [(ADMIN, 1, 1, [("Excel", 1)]), (IT, 2, 1, [("Kafka", 1)]), (RETAIL, 3, 1, [])])
    check(jobs.skill_share_by_domain(spark, root), [
        (DE, "SQL", 1, 2, 0.5), (DE, "Spark", 1, 2, 0.5), (DE, "Kafka", 1, 2, 0.5),
        (DA, "SQL", 1, 1, 1.0), (DA, "Excel", 1, 1, 1.0), (NONE, "Excel", 1, 3, 1 / 3),
    ])


def test_feed_reports(spark, root):
    check(jobs.domain_summary_by_feed(spark, root), [
        ("remoteok", DE, 1, 0.5), ("remoteok", DA, 1, 0.5), ("arbeitnow", DE, 1, 0.25), ("arbeitnow", NONE, 3, 0.75)])
    check(jobs.approx_distinct_postings(spark, root), [
        ("remoteok", dt.date(2026, 3, 2), 1), ("remoteok", dt.date(2026, 3, 4), 2),
        ("arbeitnow", dt.date(2026, 3, 2), 2), ("arbeitnow", dt.date(2026, 3, 4), 2)])
    # Ages of 0, 1, 2 and 2 days; of the first board only one posting says when it was posted.
    check(jobs.approx_posting_age_quantiles(spark, root), [("remoteok", 1, 0, 0), ("arbeitnow", 4, 1, 2)])
    check(jobs.quarantine_bad_sightings(spark, root).select("source", "reason", "title"), [("remoteok", "null_id", "No id")])


def test_written_tables_and_their_counts(spark, root):
    check(jobs.build_gold(spark, root).drop("category"), [
        ("domain_summary", DE, None, 2), ("domain_summary", DA, None, 1), ("domain_summary", NONE, None, 3),
        ("broad_field_summary", "Other", None, 3), *[("broad_field_summary", f, None, 1) for f in (IT, ADMIN, RETAIL)],
        *[("skill_demand_by_domain", DE, s, 1) for s in ("SQL", "Spark", "Kafka")], *[("skill_demand_by_domain", DA, s, 1) for s in ("SQL", "Excel")],
        ("skill_demand_by_domain", NONE, "Excel", 1), ("skill_demand_by_broad_field", "Other", "SQL", 2),
        *[("skill_demand_by_broad_field", f, s, 1) for f, s in (("Other", "Spark"), ("Other", "Excel"), (ADMIN, "Excel"), (IT, "Kafka"))],
    ])
    assert dict(rows(jobs.table_row_counts(spark, root))) == {
        "array_sightings": 4, "paged_sightings": 4, "cleaned_postings": 6, "posting_skills": 6, "skill_dictionary": 65,
        "domain_summary": 3, "broad_field_summary": 4, "skill_demand_by_domain": 6, "skill_demand_by_broad_field": 5}


def test_report_dataset_has_all_sections(spark, root):
    got = {(r.section, r.label): (r.position, r.value, [tuple(s) for s in r.skills or []]) for r in jobs.report_dataset(spark, root).collect()}
    assert len(got) == 5 + 2 + 3 + 6 + 3
    assert got["headline", "total_postings"] == (1, 6, []) and got["headline", "field_total_postings"] == (5, 3, [])
    assert got["domain_overview", DE] == (1, 2, []) and got["field_overview", RETAIL] == (3, 1, [])
    assert got["domain_skills", DE] == (1, 2, [("Kafka", 1), ("SQL", 1), ("Spark", 1)]) and got["domain_skills", "mobile"] == (6, 0, [])


def test_proposed_terms_move_postings_between_labels(spark, root):
    moved = jobs.rule_change_impact(spark, root, {DE: ("recruiter",), RETAIL: ("gardener",)}).where("old_label <> new_label")
    check(moved, [("domain", NONE, DE, 1), ("broad_field", "Other", RETAIL, 1)])


def test_unknown_tools_are_counted_by_posting(spark):
    # Made-up descriptions; Python and K8s are in the dictionary.
    texts = [("a", "1", DE, "Dev", "NodeJS, NodeJS and Python with F# on K8s"), ("b", "2", DE, "Dev", "NodeJS or F# for ERP"), ("b", "3", DA, "Dev", "ERP, CRM, Python")]
    labelled = spark.createDataFrame(texts, "source string, job_id string, domain string, title string, description_clean string").selectExpr("*", "array('x') AS tags")
    check(unknown_term_candidates(labelled), [("NodeJS", 2, 2, 1), ("F#", 2, 2, 1), ("ERP", 2, 1, 2)])
