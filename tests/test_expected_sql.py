"""Queries compared with their SQL statement, run by DuckDB on the same tables."""

from __future__ import annotations

import datetime as dt
import os

import duckdb
import pytest

from jobsignal.plans import ingest_job, jobs
from jobsignal.expected_sql import EXPECTED_SQL, expected_sql

TABLES = ("array_sightings", "paged_sightings", "landing_lines", "feed_pulls", "reviewed_labels")
JOBS = {
    "posting_recurrence": jobs.posting_recurrence,
    "daily_posting_flow": jobs.daily_posting_flow,
    "posting_content_changes": jobs.posting_content_changes,
    "review_consensus": jobs.review_consensus,
    "discover_landing_keys": ingest_job.discover_landing_keys,
}


def _norm(v):
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    return v


def _duck(folder: str, sql: str, columns: list[str]):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rows = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})").fetchall()
    return sorted(repr(tuple(_norm(v) for v in r)) for r in rows)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(EXPECTED_SQL))
def test_matches_sql_statement(spark, name, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    df = JOBS[name](spark, folder)
    got = sorted(repr(tuple(_norm(v) for v in r)) for r in df.collect())
    assert got == _duck(folder, expected_sql(name), df.columns)
