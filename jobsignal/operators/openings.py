"""Openings: reposted ads of one job, joined over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions.text import normalized_key
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

AD_COLUMNS = ("source", "title_key", "company_key", "location_key", "own_key")
PERIOD_COLUMNS = ("first_seen_ingestion_date", "last_seen_ingestion_date")


def job_openings(postings: DataFrame, gap_days: int = 14, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The opening of each posting: how long the job was listed, under how many ads.

    Ads of one feed with the same title, company and location belong together
    when their listed periods overlap or lie at most ``gap_days`` days apart,
    also through other ads.  An ad without title or company stands alone.

    Equal periods of the same ad are folded before they are put in order, so
    the ordering task of a company that reposts one ad without end holds at most
    one row for each pair of dates.
    """
    def key(name: str) -> F.Column:
        return F.coalesce(normalized_key(F.col(name), vocab.invisible_chars), F.lit(""))

    keyed = postings.select(
        "source", "job_id", *PERIOD_COLUMNS, key("title").alias("title_key"), key("company").alias("company_key"),
        key("location").alias("location_key"),
    ).withColumn("own_key", F.when((F.col("title_key") == "") | (F.col("company_key") == ""), F.col("job_id")).otherwise(""))
    first, last = (F.col(c) for c in PERIOD_COLUMNS)
    periods = keyed.groupBy(*AD_COLUMNS, *PERIOD_COLUMNS).agg(F.count("*").alias("n"), F.min("job_id").alias("least_id"))

    order = Window.partitionBy(*AD_COLUMNS).orderBy(*PERIOD_COLUMNS)
    listed_until = F.max(last).over(order.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.datediff(first, listed_until) > gap_days, F.lit(True))
    numbered = periods.withColumn("begins", begins.cast("int")).withColumn("opening", F.sum("begins").over(order))
    opening = Window.partitionBy(*AD_COLUMNS, "opening")
    openings = numbered.select(
        *AD_COLUMNS, *PERIOD_COLUMNS,
        F.min(first).over(opening).alias("opened_on"), F.max(last).over(opening).alias("last_listed_on"),
        F.sum("n").over(opening).alias("opening_postings"),
        F.min(F.struct(first, "least_id")).over(opening)["least_id"].alias("opening_job_id"),
    )
    return keyed.join(openings, [*AD_COLUMNS, *PERIOD_COLUMNS]).select(
        "source", "job_id", "opened_on", "last_listed_on", "opening_postings", "opening_job_id")
