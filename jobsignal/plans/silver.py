"""Silver: labelled postings from all Bronze history.

normalize both feeds -> union -> dedup (first-seen content, recurrence) ->
clean description -> extract skills -> domain and broad field.
"""

from __future__ import annotations

import dataclasses
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.operators.dedup import POSTING_COLUMNS, dedup_postings
from jobsignal.operators.feeds import normalize_array_feed, normalize_paged_feed, union_feeds
from jobsignal.operators.labels import with_labels, with_skills
from jobsignal.sources.tables import (
    BRONZE_TABLES,
    complete_writes,
    is_written,
    read_bronze,
    read_table,
    scratch_root,
    snapshot,
    table_path,
    table_version,
)
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

CLEANED_POSTING_COLUMNS = (*POSTING_COLUMNS, "domain", "broad_field")


def bronze_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Both Bronze tables, normalized and unioned."""
    return union_feeds(
        normalize_array_feed(read_bronze(spark, root, "remoteok")),
        normalize_paged_feed(read_bronze(spark, root, "arbeitnow")),
    )


def label_postings(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, with_stages: bool = False) -> DataFrame:
    """Skills, domain and broad field for deduplicated postings."""
    return with_labels(with_skills(postings, vocab), vocab, with_stages=with_stages)


def labelled_postings(sightings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, with_stages: bool = False) -> DataFrame:
    """cleaned_postings columns plus the ``skills`` array, from sightings."""
    return label_postings(dedup_postings(sightings), vocab, with_stages)


def silver_postings(spark: SparkSession, root: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Labelled postings straight from the Bronze tables under ``root``."""
    return labelled_postings(bronze_sightings(spark, root), vocab)


def cleaned_postings(labelled: DataFrame, processed_at=None) -> DataFrame:
    """The published posting table: labelled postings without ``skills``,
    stamped with one processing instant."""
    stamp = F.current_timestamp() if processed_at is None else F.lit(processed_at).cast("timestamp")
    return labelled.select(*CLEANED_POSTING_COLUMNS, stamp.alias("_silver_processed_at"))


def bronze_version(spark: SparkSession, root: str) -> str:
    """Identity of both Bronze tables as they are now under ``root``."""
    found = [complete_writes(spark, root, table) or table_version(spark, [table_path(root, table)]) for table in BRONZE_TABLES.values()]
    return json.dumps(found)


_SNAPSHOTS: dict[tuple, str] = {}


def silver_snapshot(spark: SparkSession, root: str, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Labelled postings (with skills and deciding stages) of the Bronze
    tables under ``root``.

    Every report reads this table instead of re-running extraction: the text
    rules run once per posting, filters on labels cannot be pushed back into
    the rule expressions, and a lost executor recomputes from written files.
    Where Silver has been built under ``root``, it is that table, as of its last
    build; neither Bronze nor rules are looked at.  Otherwise it is written to
    the session's shared checkpoint folder, once per process and version of the
    Bronze tables and rules.
    """
    if is_written(spark, root, "labelled_postings"):
        return read_table(spark, root, "labelled_postings")
    rules = json.dumps(dataclasses.asdict(vocab), default=sorted)
    key = (scratch_root(spark), root, bronze_version(spark, root), rules)
    path = _SNAPSHOTS.get(key)
    if path is None:
        labelled = labelled_postings(bronze_sightings(spark, root), vocab, with_stages=True)
        path = snapshot(labelled, spark, "silver")
        _SNAPSHOTS[key] = path
    return spark.read.parquet(path)
