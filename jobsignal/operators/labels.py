"""Skill extraction and the two label cascades, as DataFrame operators.

Skills are extracted from the matching text (title, cleaned description and
tags); the domain and the broad field are then decided independently by their
cascades: title rules, then skill signals, then tag rules, then a default.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.functions import rules
from jobsignal.functions.text import join_tags, matching_text, rule_text
from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary


def with_matching_text(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    return postings.withColumn(
        "matching_text",
        matching_text(F.col("title"), F.col("description_clean"), F.col("tags"), vocab.invisible_chars),
    )


def _skill_column(vocab: Vocabulary) -> Column:
    return rules.skill_array(F.col("matching_text"), vocab, lowered=F.col("_folded"))


def _label_columns(vocab: Vocabulary) -> tuple[Column, Column, Column, Column]:
    """Domain and its stage, broad field and its stage."""
    title = rule_text(F.col("title"), vocab.invisible_chars)
    tags = rule_text(join_tags(F.col("tags")), vocab.invisible_chars)
    return (*rules.cascade_columns(title, tags, F.col("skills"), vocab.domain),
            *rules.cascade_columns(title, tags, F.col("skills"), vocab.broad_field))


def with_skills(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, keep_text: bool = False) -> DataFrame:
    """Add ``skills``: dictionary skills found in the matching text.

    The context-free skills are computed in one projection and the gated one
    in the next, so the large match expression is evaluated once per row.
    """
    text = matching_text(F.col("title"), F.col("description_clean"), F.col("tags"), vocab.invisible_chars)
    staged = (
        postings.withColumn("matching_text", text)
        .withColumn("_folded", rules.folded_lower(F.col("matching_text")))
        .withColumn("_found", _skill_column(vocab))
    )
    gated = rules.gated_skill(F.col("matching_text"), F.col("_found"), vocab, lowered=F.col("_folded"))
    out = staged.withColumn(
        "skills",
        F.concat(F.col("_found"), F.when(gated, F.array(F.lit(vocab.go.skill))).otherwise(
            F.array().cast("array<string>"))),
    ).drop("_found", "_folded")
    return out if keep_text else out.drop("matching_text")


def with_labels(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY, with_stages: bool = False) -> DataFrame:
    """Add ``domain`` and ``broad_field`` (and, on request, the deciding stages)
    from title, tags and the ``skills`` column."""
    domain, domain_stage, field, field_stage = _label_columns(vocab)
    cols = {"domain": domain, "broad_field": field}
    if with_stages:
        cols.update({"domain_stage": domain_stage, "broad_field_stage": field_stage})
    return postings.withColumns(cols)


def extract_skills(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """(source, job_id, skills) for every posting."""
    return with_skills(postings, vocab).select(*KEY_COLUMNS, "skills")


def explode_skills(labelled: DataFrame, *keep: str) -> DataFrame:
    """One row per posting and skill; postings without skills give no row.

    ``explode_outer`` plus a null filter keeps Catalyst from copying the
    extraction expression into an inferred pre-filter.
    """
    return (
        labelled.select(*KEY_COLUMNS, *keep, F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
    )


def posting_skills(labelled: DataFrame) -> DataFrame:
    """Fact table: (source, job_id, skill), each at most once."""
    return explode_skills(labelled)


def classify_domain(labelled: DataFrame) -> DataFrame:
    return labelled.select(*KEY_COLUMNS, "domain")


def classify_broad_field(labelled: DataFrame) -> DataFrame:
    return labelled.select(*KEY_COLUMNS, "broad_field")


def label_decision_stage(staged: DataFrame) -> DataFrame:
    """Two rows per posting, one per label kind, with the deciding stage."""
    kinds = F.array(
        F.struct(F.lit("domain").alias("label_kind"), F.col("domain").alias("label"),
                 F.col("domain_stage").alias("stage")),
        F.struct(F.lit("broad_field").alias("label_kind"), F.col("broad_field").alias("label"),
                 F.col("broad_field_stage").alias("stage")),
    )
    return staged.select(*KEY_COLUMNS, F.inline(kinds))
