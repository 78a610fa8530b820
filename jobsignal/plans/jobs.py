"""Ready-to-run jobs over a warehouse folder.

Each function takes a session and the folder holding the Bronze tables
(``array_sightings``, ``paged_sightings``) and returns a lazy DataFrame; the
caller decides when to run it.  Table writes are done by
:mod:`jobsignal.plans.warehouse` (Silver, Gold, quarantine), incremental
Silver by :mod:`jobsignal.plans.merge`, the daily run by
:mod:`jobsignal.plans.refresh`, and ingestion by
:mod:`jobsignal.plans.ingest_job` and :mod:`jobsignal.streaming`.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.functions.parsing import epoch_to_timestamp as _epoch_col
from jobsignal.functions.parsing import parse_tags as parse_tags_col
from jobsignal.functions.text import clean_description as clean_description_col
from jobsignal.operators import analytics, demand, learned, learning_path, openings, quality, report, reports, reviews, rule_changes, similarity, terms
from jobsignal.operators import dedup as dedup_ops
from jobsignal.operators import feeds, labels
from jobsignal.plans.silver import (
    CLEANED_POSTING_COLUMNS,
    bronze_sightings,
    silver_snapshot,
)
from jobsignal.session import configure
from jobsignal.plans import history
from jobsignal.plans import warehouse as warehouse_jobs
from jobsignal.sources.tables import new_scratch_folder, overwrite_table, read_bronze, read_table, snapshot
from jobsignal.vocabulary import DEFAULT_VOCABULARY


def _sightings(spark: SparkSession, root: str) -> DataFrame:
    return bronze_sightings(configure(spark), root)


def labelled_postings(spark: SparkSession, root: str) -> DataFrame:
    """Labelled postings (cleaned_postings columns, skills and the deciding
    stages) from the Silver snapshot of the Bronze tables under ``root``."""
    return silver_snapshot(configure(spark), root, DEFAULT_VOCABULARY)


def _labelled(spark: SparkSession, root: str) -> DataFrame:
    return labelled_postings(spark, root)


def _postings(spark: SparkSession, root: str) -> DataFrame:
    return _labelled(spark, root).select(*CLEANED_POSTING_COLUMNS)


def _mentions(spark: SparkSession, root: str) -> DataFrame:
    return demand.mentions_with_labels(_labelled(spark, root))


# -- Bronze to common schema ------------------------------------------------

def normalize_array_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_array_feed(read_bronze(configure(spark), root, "remoteok"))


def normalize_paged_feed(spark: SparkSession, root: str) -> DataFrame:
    return feeds.normalize_paged_feed(read_bronze(configure(spark), root, "arbeitnow"))


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    return _sightings(spark, root)


def _distinct_texts(spark: SparkSession, root: str, remoteok_col: str, arbeitnow_col: str, name: str) -> DataFrame:
    a = read_bronze(configure(spark), root, "remoteok").select(F.col(remoteok_col).alias(name))
    b = read_bronze(spark, root, "arbeitnow").select(F.col(arbeitnow_col).alias(name))
    return a.unionByName(b).where(F.col(name).isNotNull()).distinct()


def parse_tags(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct tags text of both feeds with its parsed array."""
    texts = _distinct_texts(spark, root, "tags", "tags", "tags_text")
    return texts.select("tags_text", parse_tags_col(F.col("tags_text")).alias("tags"))


def epoch_to_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct epoch text of both feeds with its timestamp."""
    texts = _distinct_texts(spark, root, "epoch", "created_at", "epoch_text")
    return texts.select("epoch_text", _epoch_col(F.col("epoch_text")).alias("posted_at"))


def clean_description(spark: SparkSession, root: str) -> DataFrame:
    """Every distinct description of both feeds with its cleaned text."""
    texts = _distinct_texts(spark, root, "description", "description", "description")
    return texts.select("description", clean_description_col(F.col("description")).alias("description_clean"))


# -- Postings ---------------------------------------------------------------

def first_seen(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ops.first_seen(_sightings(spark, root))


def posting_recurrence(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ops.posting_recurrence(_sightings(spark, root))


def dedup_postings(spark: SparkSession, root: str) -> DataFrame:
    return dedup_ops.dedup_postings(_sightings(spark, root))


def matching_text(spark: SparkSession, root: str) -> DataFrame:
    postings = dedup_ops.dedup_postings(_sightings(spark, root))
    return labels.with_matching_text(postings).select("source", "job_id", "matching_text")


def extract_skills(spark: SparkSession, root: str) -> DataFrame:
    """Skills per posting, as extracted once into the Silver snapshot."""
    return _labelled(spark, root).select("source", "job_id", "skills")


def posting_skills(spark: SparkSession, root: str) -> DataFrame:
    return labels.posting_skills(_labelled(spark, root))


def classify_domain(spark: SparkSession, root: str) -> DataFrame:
    return labels.classify_domain(_labelled(spark, root))


def classify_broad_field(spark: SparkSession, root: str) -> DataFrame:
    return labels.classify_broad_field(_labelled(spark, root))


def label_decision_stage(spark: SparkSession, root: str) -> DataFrame:
    return labels.label_decision_stage(_labelled(spark, root))


def cleaned_postings(spark: SparkSession, root: str) -> DataFrame:
    """cleaned_postings rows as Silver publishes them, without the run stamp."""
    return _postings(spark, root)


# -- Gold and reports ---------------------------------------------------------

def mentions_with_labels(spark: SparkSession, root: str) -> DataFrame:
    return _mentions(spark, root)


def domain_summary(spark: SparkSession, root: str) -> DataFrame:
    return demand.domain_summary(_postings(spark, root))


def broad_field_summary(spark: SparkSession, root: str) -> DataFrame:
    return demand.broad_field_summary(_postings(spark, root))


def skill_demand_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return demand.skill_demand_by_domain(_mentions(spark, root))


def skill_demand_by_broad_field(spark: SparkSession, root: str) -> DataFrame:
    return demand.skill_demand_by_broad_field(_mentions(spark, root))


def uncategorized_by_broad_field(spark: SparkSession, root: str) -> DataFrame:
    return demand.uncategorized_by_broad_field(_postings(spark, root))


def top_five_skills_per_domain(spark: SparkSession, root: str) -> DataFrame:
    """The project's headline answer."""
    return reports.top_five_skills_per_domain(skill_demand_by_domain(spark, root))


def top_n_skills_per_domain(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_n_skills_per_domain(skill_demand_by_domain(spark, root), n)


def top_n_skills_per_broad_field(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return reports.top_n_skills_per_broad_field(skill_demand_by_broad_field(spark, root), n)


def ranked_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    mentions = _mentions(spark, root)
    return reports.ranked_skill_demand(
        demand.skill_demand_by_domain(mentions), demand.skill_demand_by_broad_field(mentions)
    )


def domain_overview_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.domain_overview_order(domain_summary(spark, root))


def field_overview_order(spark: SparkSession, root: str) -> DataFrame:
    return reports.field_overview_order(broad_field_summary(spark, root))


def group_skill_series(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    labelled = _labelled(spark, root)
    top = reports.top_n_skills_per_domain(demand.skill_demand_by_domain(demand.mentions_with_labels(labelled)), n)
    return reports.group_skill_series(spark, demand.domain_summary(labelled), top)


def field_skill_series(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    labelled = _labelled(spark, root)
    top = reports.top_n_skills_per_broad_field(
        demand.skill_demand_by_broad_field(demand.mentions_with_labels(labelled)), n
    )
    return reports.field_skill_series(reports.field_overview_order(demand.broad_field_summary(labelled)), top)


def headline_metrics(spark: SparkSession, root: str) -> DataFrame:
    return reports.headline_metrics(_postings(spark, root), len(DEFAULT_VOCABULARY.skills))


# -- Market analytics ---------------------------------------------------------

def posting_content_changes(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posting_content_changes(_sightings(spark, root))


def daily_posting_flow(spark: SparkSession, root: str) -> DataFrame:
    return analytics.daily_posting_flow(_sightings(spark, root))


def domain_summary_by_feed(spark: SparkSession, root: str) -> DataFrame:
    return analytics.domain_summary_by_feed(_postings(spark, root))


def skill_share_by_domain(spark: SparkSession, root: str) -> DataFrame:
    labelled = _labelled(spark, root)
    return analytics.skill_share_by_domain(
        demand.skill_demand_by_domain(demand.mentions_with_labels(labelled)), demand.domain_summary(labelled))


def skill_category_mix(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skill_category_mix(_labelled(spark, root))


def skill_cooccurrence(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skill_cooccurrence(_labelled(spark, root))


def remote_share_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return analytics.remote_share_by_domain(_postings(spark, root))


def unclassified_title_counts(spark: SparkSession, root: str) -> DataFrame:
    return analytics.unclassified_title_counts(_postings(spark, root))


def tag_frequencies(spark: SparkSession, root: str) -> DataFrame:
    return analytics.tag_frequencies(_postings(spark, root))


def top_companies_by_domain(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    return analytics.top_companies_by_domain(_postings(spark, root), n).select(
        "domain", "company", "posting_count", F.col("rank").cast("int"))


def active_skill_demand(spark: SparkSession, root: str) -> DataFrame:
    return analytics.active_skill_demand(_labelled(spark, root))


def skill_demand_over_time(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skill_demand_over_time(_labelled(spark, root))


def posting_lifetime_stats(spark: SparkSession, root: str) -> DataFrame:
    return analytics.posting_lifetime_stats(_postings(spark, root))


def cross_feed_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return analytics.cross_feed_duplicates(_postings(spark, root))


def approx_distinct_postings(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_distinct_postings(_sightings(spark, root))


def approx_posting_age_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return analytics.approx_posting_age_quantiles(_postings(spark, root))


# -- Reviews ------------------------------------------------------------------

def review_consensus(spark: SparkSession, root: str) -> DataFrame:
    return reviews.review_consensus(read_table(configure(spark), root, "reviewed_labels"))


def rule_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return reviews.rule_accuracy(read_table(configure(spark), root, "reviewed_labels"), _postings(spark, root))


# -- Data quality ---------------------------------------------------------------

def validate_bronze(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return quality.validate_bronze(read_bronze(spark, root, "remoteok"), feeds.ARRAY_FEED).unionByName(
        quality.validate_bronze(read_bronze(spark, root, "arbeitnow"), feeds.PAGED_FEED))


def quarantined_sightings(spark: SparkSession, root: str) -> DataFrame:
    """Sightings that cannot form a posting, with the reason."""
    return quality.split_quarantine(_sightings(spark, root))[1]


# -- Table-writing jobs ---------------------------------------------------------

def _bronze_frames(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    configure(spark)
    return read_bronze(spark, root, "remoteok"), read_bronze(spark, root, "arbeitnow")


def build_silver(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild the Silver tables from all Bronze history under ``root`` into
    ``warehouse`` (default: a new folder under the shared scratch root) and
    return cleaned_postings as written, without the run stamp."""
    target = warehouse or new_scratch_folder(configure(spark), "warehouse")
    warehouse_jobs.build_silver(spark, *_bronze_frames(spark, root), target)
    return read_table(spark, target, "cleaned_postings").select(*CLEANED_POSTING_COLUMNS)


def build_gold(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild Silver, then the four Gold tables, and return Gold in long form."""
    target = warehouse or new_scratch_folder(configure(spark), "warehouse")
    warehouse_jobs.build_silver(spark, *_bronze_frames(spark, root), target)
    warehouse_jobs.build_gold(spark, target)
    return warehouse_jobs.gold_long_form(spark, target)


def quarantine_bad_sightings(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Write the sightings that cannot form a posting to a side table and
    return that table."""
    target = warehouse or new_scratch_folder(configure(spark), "warehouse")
    warehouse_jobs.quarantine_sightings(_sightings(spark, root), target)
    return read_table(spark, target, "quarantined_sightings")


# -- Near-duplicate descriptions ------------------------------------------------

def near_duplicate_postings(spark: SparkSession, root: str) -> DataFrame:
    return similarity.near_duplicate_counts(spark, _postings(spark, root))


def duplicate_posting_groups(spark: SparkSession, root: str) -> DataFrame:
    return similarity.duplicate_groups(spark, _postings(spark, root))


# -- Learned suggestions, dictionary growth, report -------------------------------

def _suggest(spark: SparkSession, root: str, kind: str) -> DataFrame:
    cascade = getattr(DEFAULT_VOCABULARY, kind)
    labelled = _labelled(spark, root)
    rows = learned.training_rows(labelled, read_table(spark, root, "reviewed_labels"), kind, cascade)
    # Fitting scans the training rows once per stage and per iteration:
    # keep them in executor memory (spilling to disk) for the fit only.
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        if rows.select("label").distinct().limit(2).count() < 2:
            # Nothing to tell apart: no suggestion can be made.
            return spark.createDataFrame(
                [], f"source string, job_id string, suggested_{kind} string, confidence double")
        model = learned.train(rows)
    finally:
        rows.unpersist()
    return learned.suggest(model, labelled, kind, cascade)


def learned_domain_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Suggested domains for postings the rules leave uncategorized."""
    return _suggest(spark, root, "domain")


def learned_broad_field_classifier(spark: SparkSession, root: str) -> DataFrame:
    """Suggested broad fields for postings the field rules send to Other."""
    return _suggest(spark, root, "broad_field")


def unknown_term_candidates(spark: SparkSession, root: str) -> DataFrame:
    return terms.unknown_term_candidates(_labelled(spark, root))


def report_dataset(spark: SparkSession, root: str, output: str | None = None) -> DataFrame:
    """Everything the published page shows, in one table; written as JSON
    to ``output`` when given."""
    data = report.report_dataset(spark, _labelled(spark, root))
    if output:
        data.coalesce(1).write.mode("errorifexists").json(output)
    return data


def skill_demand_by_feed(spark: SparkSession, root: str) -> DataFrame:
    return analytics.skill_demand_by_feed(_labelled(spark, root))


def weekly_label_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.weekly_label_share(_labelled(spark, root))


def learned_label_accuracy(spark: SparkSession, root: str) -> DataFrame:
    """Held-out precision and recall of the learned suggestions, per label
    kind and label, so a team can judge them before acting on them."""
    labelled = _labelled(spark, root)
    reviews = read_table(spark, root, "reviewed_labels")
    domain, field = (
        learned.held_out_accuracy(learned.training_rows(labelled, reviews, kind, getattr(DEFAULT_VOCABULARY, kind)), kind)
        for kind in ("domain", "broad_field"))
    return domain.unionByName(field)


def table_row_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Rebuild Silver and Gold and report the row count of every table: the
    two Bronze tables read and the seven tables written."""
    target = warehouse or new_scratch_folder(configure(spark), "warehouse")
    array_bronze, paged_bronze = _bronze_frames(spark, root)
    silver = warehouse_jobs.build_silver(spark, array_bronze, paged_bronze, target)
    counts = {"array_sightings": array_bronze.count(), "paged_sightings": paged_bronze.count()}
    counts.update(silver.row_counts)
    counts.update(warehouse_jobs.build_gold(spark, target))
    return spark.createDataFrame(sorted(counts.items()), "table_name string, row_count long")


def visa_sponsorship_share(spark: SparkSession, root: str) -> DataFrame:
    return analytics.visa_sponsorship_share(read_bronze(configure(spark), root, "arbeitnow"), _labelled(spark, root))


def salary_by_domain(spark: SparkSession, root: str) -> DataFrame:
    return analytics.salary_by_domain(read_bronze(configure(spark), root, "remoteok"), _labelled(spark, root))


def job_openings(spark: SparkSession, root: str, gap_days: int = 14) -> DataFrame:
    """The opening of each posting, with renewed ads joined."""
    return openings.job_openings(_postings(spark, root), gap_days)


def rule_change_impact(spark: SparkSession, root: str, terms_by_label: dict[str, tuple[str, ...]] | None = None,
                       warehouse: str | None = None) -> DataFrame:
    """Postings per old and new label under a proposed rule change.

    The postings that move are listed in the table ``moved_postings`` of
    ``warehouse`` (default: a new folder under the shared scratch root).
    Stored Silver and Gold are not touched.
    """
    target = warehouse or new_scratch_folder(configure(spark), "rule-change")
    added = rule_changes.PROPOSED_TERMS if terms_by_label is None else terms_by_label
    both = spark.read.parquet(snapshot(rule_changes.relabelled(_labelled(spark, root), added), spark, "relabelled"))
    overwrite_table(both.where("old_label <> new_label"), target, "moved_postings")
    return rule_changes.rule_change_impact(both)


def skill_learning_path(spark: SparkSession, root: str) -> DataFrame:
    """For each domain, the order in which to learn skills so that early steps
    already cover all skills of many postings."""
    return learning_path.skill_learning_path(_labelled(spark, root))


def gold_history(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Gold as it stood after each load date, kept in the table ``gold_history``
    of ``warehouse`` (default: a new folder under the shared scratch root)."""
    sightings = _sightings(spark, root)
    return history.keep_gold_history(spark, sightings, warehouse or new_scratch_folder(spark, "gold-history"))
