"""First-seen content and recurrence on hand-made sightings."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from jobsignal.operators import dedup
from jobsignal.operators.feeds import SIGHTING_COLUMNS

SCHEMA = ("source string, job_id string, title string, company string, location string, url string, "
          "description string, tags array<string>, remote boolean, posted_at timestamp, ingestion_date date, "
          "_bronze_ingested_at timestamp, _source_file string")


def row(source, job_id, title, day, load_hour, company=None, file="f1"):
    d = dt.date(2026, 1, day)
    return (source, job_id, title, company, "Berlin", "u", "<p>x</p>", [], True, None, d,
            dt.datetime(2026, 1, day, load_hour), file)


def test_first_seen_rules(spark):
    rows = [
        # One id on Jan 1 (title A), then twice on Jan 3 (title B).
        row("arbeitnow", "a", "A", 1, 4), row("arbeitnow", "a", "B", 3, 4), row("arbeitnow", "a", "B", 3, 15),
        # Twice on one date with different load times: the earlier load wins.
        row("arbeitnow", "b", "late", 2, 15), row("arbeitnow", "b", "early", 2, 4),
        # A null company first, filled later: stays null.
        row("remoteok", "c", "T", 1, 4, company=None), row("remoteok", "c", "T", 2, 4, company="Acme"),
        # The same id on both feeds: two postings.
        row("remoteok", "a", "R", 5, 4),
        # Null id: no posting.
        row("remoteok", None, "N", 1, 4),
        # Exact text: a padded id is another posting.
        row("remoteok", " c", "P", 1, 4),
        # Same date and load, different files: the lesser file wins.
        row("remoteok", "d", "second", 1, 4, file="f2"), row("remoteok", "d", "first", 1, 4, file="f1"),
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    got = {(r.source, r.job_id): r for r in dedup.dedup_postings(df).collect()}
    assert set(got) == {("arbeitnow", "a"), ("arbeitnow", "b"), ("remoteok", "c"), ("remoteok", "a"),
                        ("remoteok", " c"), ("remoteok", "d")}
    a = got[("arbeitnow", "a")]
    assert (a.title, a.first_seen_ingestion_date, a.last_seen_ingestion_date, a.times_seen) == (
        "A", dt.date(2026, 1, 1), dt.date(2026, 1, 3), 2)
    assert (got[("arbeitnow", "b")].title, got[("arbeitnow", "b")].times_seen) == ("early", 1)
    assert got[("remoteok", "c")].company is None
    assert got[("remoteok", "d")].title == "first"
    assert got[("remoteok", "a")].description_clean == "x"


def test_dedup_ignores_order_and_partitioning(spark, sf001):
    from jobsignal.plans.silver import bronze_sightings

    sightings = bronze_sightings(spark, sf001)
    rows = sightings.collect()
    random.Random(7).shuffle(rows)
    shuffled = spark.createDataFrame(rows, sightings.schema).repartition(13)
    a = {repr(tuple(r)) for r in dedup.dedup_postings(sightings).collect()}
    b = {repr(tuple(r)) for r in dedup.dedup_postings(shuffled).collect()}
    assert a == b


def test_recurrence_counts_distinct_dates(spark, sf001):
    from jobsignal.plans.silver import bronze_sightings

    sightings = bronze_sightings(spark, sf001)
    rec = dedup.posting_recurrence(sightings)
    expected = (
        sightings.where(F.col("job_id").isNotNull())
        .groupBy("source", "job_id").agg(F.countDistinct("ingestion_date").alias("n"))
    )
    diff = rec.join(expected, ["source", "job_id"]).where(F.col("times_seen") != F.col("n"))
    assert diff.count() == 0
    assert rec.count() == expected.count()
    assert list(dedup.dedup_postings(sightings).columns) == list(dedup.POSTING_COLUMNS)
    assert list(sightings.columns) == list(SIGHTING_COLUMNS)
