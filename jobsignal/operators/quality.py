"""Data-quality checks on Bronze and the quarantine of unusable sightings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.parsing import epoch_to_timestamp, parse_tags
from jobsignal.operators.feeds import FeedMapping

_SPACE = r"[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]"

CHECKS = (
    "null_id", "blank_id", "padded_id", "bad_tags", "bad_epoch",
    "null_title", "null_description", "repeated_row", "late_load",
)


def strip_space(col: Column) -> Column:
    """Remove leading and trailing whitespace (any Unicode space)."""
    return F.regexp_replace(col, rf"^{_SPACE}+|{_SPACE}+$", "")


def is_blank(col: Column) -> Column:
    return col.isNotNull() & (strip_space(col) == F.lit(""))


def validate_bronze(bronze: DataFrame, m: FeedMapping) -> DataFrame:
    """Rows failing each of the nine checks in one feed's Bronze table.

    One scan: every row gets its check flags and a SHA-256 digest of its
    full JSON form (null fields are omitted by name, so equal rows and only
    equal rows share a digest).  Rows are counted per digest with map-side
    combining, so the shuffle carries a digest and a few flags, never row
    content; identical rows share every flag, so flag totals are sums of
    copies, and repeated rows are copies beyond the first.  All nine checks
    are reported, zeros included.
    """
    idc, title, desc, tags, epoch = (F.col(m.id), F.col(m.title), F.col("description"), F.col("tags"),
                                     F.col(m.epoch))
    flags = {
        "null_id": idc.isNull(),
        "blank_id": is_blank(idc),
        "padded_id": idc.isNotNull() & ~is_blank(idc) & (strip_space(idc) != idc),
        "bad_tags": tags.isNotNull() & parse_tags(tags).isNull(),
        "bad_epoch": epoch.isNotNull() & epoch_to_timestamp(epoch).isNull(),
        "null_title": title.isNull(),
        "null_description": desc.isNull() | (desc == F.lit("")),
        "late_load": F.datediff(F.to_date(F.col("_bronze_ingested_at")), F.col("ingestion_date")) > 1,
    }
    digest = F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in bronze.columns]), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}), 256)
    per_row = bronze.select(digest.alias("_row"), *[F.coalesce(v, F.lit(False)).alias(k) for k, v in flags.items()])
    groups = per_row.groupBy("_row", *flags).agg(F.count("*").alias("copies"))
    totals = groups.agg(
        *[F.sum(F.when(F.col(k), F.col("copies")).otherwise(0)).alias(k) for k in flags],
        F.sum(F.col("copies") - 1).alias("repeated_row"),
    )
    pairs = F.array(*[
        F.struct(F.lit(c).alias("check_name"), F.coalesce(F.col(c), F.lit(0)).cast("long").alias("row_count"))
        for c in CHECKS
    ])
    return totals.select(F.lit(m.source).alias("source"), F.inline(pairs))


def quarantine_reason(job_id: Column) -> Column:
    """Why a sighting cannot form a posting, or null when it can."""
    return F.when(job_id.isNull(), F.lit("null_id")).when(is_blank(job_id), F.lit("blank_id"))


def split_quarantine(sightings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(passed, quarantined): sightings that can form a posting, unchanged,
    and the rest with their reason.  Together they hold every input row."""
    reason = quarantine_reason(F.col("job_id"))
    passed = sightings.where(reason.isNull())
    quarantined = sightings.where(reason.isNotNull()).select(
        "source", reason.alias("reason"), "title", "ingestion_date", "_bronze_ingested_at", "_source_file")
    return passed, quarantined
