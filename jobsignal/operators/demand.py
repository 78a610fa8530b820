"""Skill demand: mentions with their labels and the Gold count tables.

All counts are plain grouped aggregates; Spark combines partial counts before
each shuffle, so a label holding most postings costs one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.functions.rules import category_of
from jobsignal.operators.labels import explode_skills
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

MENTION_COLUMNS = ("source", "job_id", "skill", "category", "domain", "broad_field")


def mentions_with_labels(labelled: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """One row per posting and skill, with the skill's category and the
    posting's domain and broad field.

    Mentions are exploded from the same labelled postings that carry the
    labels, so no join back to the posting table is needed; the category is a
    lookup in the fixed-size dictionary.
    """
    mentions = explode_skills(labelled, "domain", "broad_field")
    return mentions.select(
        "source", "job_id", "skill", category_of(F.col("skill"), vocab).alias("category"), "domain", "broad_field"
    )


def mentions_from_tables(posting_skills: DataFrame, postings: DataFrame, dictionary: DataFrame) -> DataFrame:
    """The same from stored Silver tables: mentions of known postings, with a
    left lookup of the category (an unknown skill keeps a null category).
    """
    dims = postings.select("source", "job_id", "domain", "broad_field")
    lookup = dictionary.select("skill", "category")
    return (
        posting_skills.join(dims, ["source", "job_id"], "inner")
        .join(lookup, "skill", "left")
        .select(*MENTION_COLUMNS)
    )


def label_summary(postings: DataFrame, label: str) -> DataFrame:
    return postings.groupBy(label).agg(F.count(F.lit(1)).alias("posting_count"))


def domain_summary(postings: DataFrame) -> DataFrame:
    """Postings per domain, other/uncategorized included."""
    return label_summary(postings, "domain")


def broad_field_summary(postings: DataFrame) -> DataFrame:
    """Postings per broad field, Other included."""
    return label_summary(postings, "broad_field")


def skill_demand(mentions: DataFrame, label: str) -> DataFrame:
    return mentions.groupBy(label, "skill", "category").agg(F.count(F.lit(1)).alias("mention_count"))


def skill_demand_by_domain(mentions: DataFrame) -> DataFrame:
    """Postings of each domain that mention each skill (presence, not repeats)."""
    return skill_demand(mentions, "domain")


def skill_demand_by_broad_field(mentions: DataFrame) -> DataFrame:
    """Postings of each broad field that mention each skill, any skill."""
    return skill_demand(mentions, "broad_field")


def uncategorized_by_broad_field(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Broad-field breakdown of postings without a technical domain."""
    return (
        postings.where(F.col("domain") == F.lit(vocab.domain.default))
        .groupBy("broad_field")
        .agg(F.count(F.lit(1)).alias("n"))
    )
