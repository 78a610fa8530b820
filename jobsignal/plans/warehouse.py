"""Table-writing jobs: Silver, Gold, quarantine and the daily refresh.

Silver is a full recompute from all Bronze history: labelled postings (with
skills and deciding stages, which the reports read) are written once, and the
three Silver tables come from that one table, so every posting_skills key
exists in cleaned_postings.  Gold is a
full recompute of four count tables from Silver.  Both replace rows and
schema.  Rows are counted while they are written.
"""

from __future__ import annotations

import datetime as _dt
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.operators import demand, labels, quality
from jobsignal.operators.report import stored_report
from jobsignal.operators.feeds import normalize_array_feed, normalize_paged_feed, union_feeds
from jobsignal.plans.silver import cleaned_postings, labelled_postings
from jobsignal.sources.tables import overwrite_table, read_table, snapshot
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

SILVER_TABLES = ("cleaned_postings", "posting_skills", "skill_dictionary")
GOLD_TABLES = ("domain_summary", "skill_demand_by_domain", "broad_field_summary", "skill_demand_by_broad_field")


def skill_dictionary(spark: SparkSession, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The dictionary as a table (skill, category), in dictionary order."""
    return spark.createDataFrame([(s.name, s.category) for s in vocab.skills], "skill string, category string")


@dataclass
class SilverResult:
    warehouse: str
    row_counts: dict[str, int]


def build_silver(spark: SparkSession, array_bronze: DataFrame, paged_bronze: DataFrame, warehouse: str,
                 vocab: Vocabulary = DEFAULT_VOCABULARY, processed_at=None) -> SilverResult:
    """Recompute cleaned_postings, posting_skills and skill_dictionary from
    both Bronze tables in full and replace them under ``warehouse``."""
    sightings = union_feeds(normalize_array_feed(array_bronze), normalize_paged_feed(paged_bronze))
    overwrite_table(labelled_postings(sightings, vocab, with_stages=True), warehouse, "labelled_postings")
    staged = read_table(spark, warehouse, "labelled_postings")
    instant = processed_at or _dt.datetime.now(_dt.timezone.utc)
    return SilverResult(warehouse, write_tables(warehouse, {
        "cleaned_postings": cleaned_postings(staged, instant),
        "posting_skills": labels.posting_skills(staged),
        "skill_dictionary": skill_dictionary(spark, vocab).coalesce(1),
    }))


def write_tables(warehouse: str, tables: dict[str, DataFrame]) -> dict[str, int]:
    """Replace several tables at the same time; returns their row counts."""
    with ThreadPoolExecutor(len(tables)) as pool:
        counts = pool.map(lambda name: overwrite_table(tables[name], warehouse, name), tables)
        return dict(zip(tables, counts, strict=True))


def gold_tables(postings: DataFrame, mentions: DataFrame) -> dict[str, DataFrame]:
    """The four count tables.  Postings and mentions are each read once: their
    grouping sets count by domain and by broad field in one pass."""
    keys = ["domain", "broad_field"]
    summaries = postings.groupingSets([["domain"], ["broad_field"]], *keys).agg(
        F.grouping("domain").alias("by_field"), F.count(F.lit(1)).alias("posting_count"))
    demands = mentions.groupingSets([["domain", "skill", "category"], ["broad_field", "skill", "category"]], *keys, "skill", "category").agg(
        F.grouping("domain").alias("by_field"), F.count(F.lit(1)).alias("mention_count"))
    spark, found = postings.sparkSession, {}
    with ThreadPoolExecutor(2) as pool:
        counts = list(pool.map(lambda df: spark.read.schema(df.schema).parquet(snapshot(df, spark, "counts")), (summaries, demands)))
    names = (("domain_summary", "broad_field_summary"), ("skill_demand_by_domain", "skill_demand_by_broad_field"))
    for counted, pair, columns in zip(counts, names, (["posting_count"], ["skill", "category", "mention_count"]), strict=True):
        for by_field, name in enumerate(pair):
            found[name] = counted.where(F.col("by_field") == by_field).select(keys[by_field], *columns).coalesce(1)
    return found


def build_gold(spark: SparkSession, warehouse: str) -> dict[str, int]:
    """Recompute the four Gold count tables from the Silver tables under
    ``warehouse`` and replace them."""
    postings = read_table(spark, warehouse, "cleaned_postings")
    mentions = demand.mentions_from_tables(
        read_table(spark, warehouse, "posting_skills"), postings, read_table(spark, warehouse, "skill_dictionary"))
    return write_tables(warehouse, gold_tables(postings, mentions))


def warehouse_report(spark: SparkSession, warehouse: str, n: int = 10) -> DataFrame:
    """The published page's figures, read from the stored Silver and Gold tables alone."""
    tables = ("cleaned_postings", "skill_dictionary", "domain_summary", "broad_field_summary",
              "skill_demand_by_domain", "skill_demand_by_broad_field")
    return stored_report(*[read_table(spark, warehouse, name) for name in tables], n)


def gold_long_form(spark: SparkSession, warehouse: str) -> DataFrame:
    """The four Gold tables as one long table: table, label, skill, category, count."""
    parts = []
    for name in GOLD_TABLES:
        df = read_table(spark, warehouse, name)
        label = "domain" if "domain" in df.columns else "broad_field"
        is_summary = "posting_count" in df.columns
        parts.append(df.select(
            F.lit(name).alias("table_name"), F.col(label).alias("label"),
            (F.lit(None).cast("string") if is_summary else F.col("skill")).alias("skill"),
            (F.lit(None).cast("string") if is_summary else F.col("category")).alias("category"),
            F.col("posting_count" if is_summary else "mention_count").alias("count"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def quarantine_sightings(sightings: DataFrame, warehouse: str, table: str = "quarantined_sightings") -> DataFrame:
    """Write sightings that cannot form a posting, with the reason, to a side
    table; return the sightings that pass, unchanged."""
    passed, quarantined = quality.split_quarantine(sightings)
    overwrite_table(quarantined, warehouse, table)
    return passed
