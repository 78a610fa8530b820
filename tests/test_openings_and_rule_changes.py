"""Openings, rule changes and the landing proof on small hand-built inputs."""

import datetime as dt

import pytest

from jobsignal.operators.openings import job_openings
from jobsignal.operators.rule_changes import relabelled

D = dt.date


def test_reposted_ads_join_over_short_gaps(spark):
    rows = [
        ("a", "1", "Cook", "Inn", None, D(2026, 3, 1), D(2026, 3, 30)),
        ("a", "2", "Cook", "Inn", "", D(2026, 3, 2), D(2026, 3, 3)),  # within 1
        ("a", "3", "cook ", "INN", "", D(2026, 4, 13), D(2026, 4, 14)),  # 14 days after 1
        ("a", "4", "Cook", "Inn", "", D(2026, 4, 29), D(2026, 4, 29)),  # 15 days after 3
        ("b", "1", "Cook", "Inn", "", D(2026, 3, 1), D(2026, 3, 1)),  # another feed
        ("a", "5", None, "Inn", "", D(2026, 3, 1), D(2026, 3, 1)),
        ("a", "6", None, "Inn", "", D(2026, 3, 1), D(2026, 3, 1)),
    ]
    schema = "source string, job_id string, title string, company string, location string, first_seen_ingestion_date date, last_seen_ingestion_date date"
    got = {(r.source, r.job_id): (r.opened_on, r.last_listed_on, r.opening_postings, r.opening_job_id)
           for r in job_openings(spark.createDataFrame(rows, schema)).collect()}
    joined = (D(2026, 3, 1), D(2026, 4, 14), 3, "1")
    alone = (D(2026, 3, 1), D(2026, 3, 1), 1)
    assert got == {
        ("a", "1"): joined, ("a", "2"): joined, ("a", "3"): joined, ("a", "4"): (D(2026, 4, 29), D(2026, 4, 29), 1, "4"),
        ("b", "1"): (*alone, "1"), ("a", "5"): (*alone, "5"), ("a", "6"): (*alone, "6"),
    }


def _land_late(tmp_path):
    folder = tmp_path / "landing" / "source=arbeitnow" / "ingestion_date=2026-03-04"
    folder.mkdir()
    (folder / "part.jsonl").write_text('{"slug": "d"}\n')
