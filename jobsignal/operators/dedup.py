"""From sightings to postings: first-seen content plus recurrence.

A posting is seen on many dates, sometimes twice a day, and replayed files
repeat rows.  The first sighting (by ingestion date, then load time, then
file) supplies all content, nulls included; recurrence counts distinct dates.

Both results come from one aggregation keyed on (source, job_id): the first
sighting is the minimum of a struct that starts with the ordering columns, so
ties are broken deterministically by content, and partial aggregation runs
before the shuffle, which keeps a posting seen millions of times from landing
whole on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.text import clean_description
from jobsignal.operators.feeds import CONTENT_COLUMNS, KEY_COLUMNS

ORDER_COLUMNS = ("ingestion_date", "_bronze_ingested_at", "_source_file")
RECURRENCE_COLUMNS = ("first_seen_ingestion_date", "last_seen_ingestion_date", "times_seen")
POSTING_COLUMNS = (*KEY_COLUMNS, *CONTENT_COLUMNS, "description_clean", *RECURRENCE_COLUMNS)


def keyed_sightings(sightings: DataFrame) -> DataFrame:
    """Sightings that can form a posting: a null id never does."""
    return sightings.where(F.col("job_id").isNotNull())


def _first_struct() -> F.Column:
    return F.min(F.struct(*[F.col(c) for c in (*ORDER_COLUMNS, *CONTENT_COLUMNS)])).alias("_first")


def _recurrence_aggs() -> list[F.Column]:
    # Distinct dates per posting are bounded by the calendar, not by volume.
    return [
        F.min("ingestion_date").alias("first_seen_ingestion_date"),
        F.max("ingestion_date").alias("last_seen_ingestion_date"),
        F.size(F.collect_set("ingestion_date")).cast("long").alias("times_seen"),
    ]


def first_seen(sightings: DataFrame) -> DataFrame:
    """One row per (source, job_id): the content of its earliest sighting."""
    agg = keyed_sightings(sightings).groupBy(*KEY_COLUMNS).agg(_first_struct())
    return agg.select(*KEY_COLUMNS, *[F.col(f"_first.{c}").alias(c) for c in CONTENT_COLUMNS])


def posting_recurrence(sightings: DataFrame) -> DataFrame:
    """First and last date seen and the number of distinct dates, per posting."""
    return keyed_sightings(sightings).groupBy(*KEY_COLUMNS).agg(*_recurrence_aggs())


def dedup_postings(sightings: DataFrame) -> DataFrame:
    """One row per posting: first-seen content, cleaned description, recurrence.

    Cleaning runs after the shuffle, once per posting instead of once per
    sighting.
    """
    agg = keyed_sightings(sightings).groupBy(*KEY_COLUMNS).agg(_first_struct(), *_recurrence_aggs())
    return agg.select(
        *KEY_COLUMNS,
        *[F.col(f"_first.{c}").alias(c) for c in CONTENT_COLUMNS],
        clean_description(F.col("_first.description")).alias("description_clean"),
        *RECURRENCE_COLUMNS,
    )
