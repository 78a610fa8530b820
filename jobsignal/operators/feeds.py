"""Map each board's Bronze sightings to one common posting schema.

The two boards name their fields differently; a :class:`FeedMapping` states
the correspondence and :func:`normalize_feed` applies it with one projection,
so adding a board is a new mapping, not new code.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.parsing import epoch_to_timestamp, parse_tags, remote_flag, url_fallback

# Common sighting schema, in column order.
SIGHTING_COLUMNS = (
    "source", "job_id", "title", "company", "location", "url", "description", "tags",
    "remote", "posted_at", "ingestion_date", "_bronze_ingested_at", "_source_file",
)
CONTENT_COLUMNS = ("title", "company", "location", "url", "description", "tags", "remote", "posted_at")
KEY_COLUMNS = ("source", "job_id")


@dataclass(frozen=True)
class FeedMapping:
    """Field names of one board's Bronze table.

    ``remote`` None means every posting of the board is remote;
    ``fallback_url`` is used where ``url`` is null.
    """

    source: str
    id: str
    title: str
    company: str
    epoch: str
    url: str
    fallback_url: str | None = None
    remote: str | None = None


ARRAY_FEED = FeedMapping(source="remoteok", id="id", title="position", company="company",
                         epoch="epoch", url="apply_url", fallback_url="url")
PAGED_FEED = FeedMapping(source="arbeitnow", id="slug", title="title", company="company_name",
                         epoch="created_at", url="url", remote="remote")
FEEDS = {ARRAY_FEED.source: ARRAY_FEED, PAGED_FEED.source: PAGED_FEED}


def feed_mapping(source: str) -> FeedMapping:
    """The mapping of a known feed; an unknown name is an error."""
    if source not in FEEDS:
        raise ValueError(f"unknown feed {source!r}; expected one of {sorted(FEEDS)}")
    return FEEDS[source]


def _text(df: DataFrame, name: str) -> Column:
    # A mapped key that no landed file has supplied yet reads as null.
    return F.col(name) if name in df.columns else F.lit(None).cast("string")


def normalize_feed(df: DataFrame, m: FeedMapping) -> DataFrame:
    """One common-schema row per Bronze row, repeats kept, text unchanged."""
    url = _text(df, m.url)
    if m.fallback_url:
        url = url_fallback(url, _text(df, m.fallback_url))
    remote = F.lit(True) if m.remote is None else remote_flag(_text(df, m.remote))
    return df.select(
        F.lit(m.source).alias("source"),
        _text(df, m.id).alias("job_id"),
        _text(df, m.title).alias("title"),
        _text(df, m.company).alias("company"),
        _text(df, "location").alias("location"),
        url.alias("url"),
        _text(df, "description").alias("description"),
        parse_tags(_text(df, "tags")).alias("tags"),
        remote.alias("remote"),
        epoch_to_timestamp(_text(df, m.epoch)).alias("posted_at"),
        F.col("ingestion_date").cast("date").alias("ingestion_date"),
        F.col("_bronze_ingested_at").cast("timestamp").alias("_bronze_ingested_at"),
        F.col("_source_file").alias("_source_file"),
    )


def normalize_array_feed(df: DataFrame) -> DataFrame:
    """First board (one JSON array per pull, remote only) to the common schema."""
    return normalize_feed(df, ARRAY_FEED)


def normalize_paged_feed(df: DataFrame) -> DataFrame:
    """Second board (paged API, mostly German) to the common schema."""
    return normalize_feed(df, PAGED_FEED)


def union_feeds(*frames: DataFrame) -> DataFrame:
    """Bag union by column name; duplicates stay, keys differ by source."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.select(*SIGHTING_COLUMNS)
