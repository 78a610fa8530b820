"""Ingestion jobs: stored pulls to landed JSON Lines, and landed lines to
Bronze lineage and key inventories."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession

from jobsignal.session import configure
from jobsignal.sources import landing, payloads
from jobsignal.sources.tables import new_scratch_folder, read_table


def _pulls(spark: SparkSession, root: str) -> DataFrame:
    return read_table(configure(spark), root, "feed_pulls")


def unnest_array_payload(spark: SparkSession, root: str) -> DataFrame:
    return payloads.unnest_array_payload(_pulls(spark, root)).select("pull_id", "element_index", "record")


def unnest_paged_payload(spark: SparkSession, root: str) -> DataFrame:
    return payloads.unnest_paged_payload(_pulls(spark, root)).select("pull_id", "page", "element_index", "record")


def stamp_provenance(spark: SparkSession, root: str) -> DataFrame:
    return payloads.stamped_records(_pulls(spark, root))


def land_jsonl(spark: SparkSession, root: str, landing_root: str | None = None) -> DataFrame:
    """Land both boards' stored pulls as JSON Lines and read the files back.

    ``landing_root`` defaults to a new folder under the session's shared
    scratch root.  Appends only: a second run adds files beside the first.
    """
    target = landing_root or new_scratch_folder(configure(spark), "landing")
    landing.land_jsonl(payloads.stamped_records(_pulls(spark, root)), target)
    return landing.landed_rows(spark, target)


def add_lineage(spark: SparkSession, root: str, landing_root: str | None = None, loaded_at=None) -> DataFrame:
    """Load instant and source path for every landed line of the table; one
    instant for the whole load."""
    instant = loaded_at or _dt.datetime.now(_dt.timezone.utc)
    lines = read_table(configure(spark), root, "landing_lines")
    return landing.add_lineage(lines, landing_root or new_scratch_folder(spark, "landing"), instant)


def discover_landing_keys(spark: SparkSession, root: str) -> DataFrame:
    return landing.discover_landing_keys(read_table(configure(spark), root, "landing_lines"))
