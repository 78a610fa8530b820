"""The published report's data in one table.

Sections: headline numbers, the two overviews and the per-group skill
series.  Each row is one item of one section; array columns carry a group's
top skills.  Everything derives from the same Silver snapshot.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.operators import demand, reports
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

_SKILLS = "array<struct<skill:string,mention_count:bigint>>"


def report_dataset(spark: SparkSession, labelled: DataFrame, n: int = 10,
                   vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """(section, label, position, value, skills) rows for the report page."""
    postings = labelled
    mentions = demand.mentions_with_labels(labelled, vocab)
    d_summary = demand.domain_summary(postings)
    f_summary = demand.broad_field_summary(postings)
    head = reports.headline_metrics(postings, len(vocab.skills), vocab)
    metrics = ["total_postings", "skill_count", "domain_count", "field_count", "field_total_postings"]
    headline = head.select(F.inline(F.array(*[
        F.struct(F.lit("headline").alias("section"), F.lit(m).alias("label"),
                 F.lit(i + 1).alias("position"), F.col(m).cast("long").alias("value"))
        for i, m in enumerate(metrics)
    ]))).withColumn("skills", F.lit(None).cast(_SKILLS))
    d_order = reports.domain_overview_order(d_summary, vocab)
    f_order = reports.field_overview_order(f_summary, vocab)
    d_series = reports.group_skill_series(
        spark, d_summary, reports.top_n_skills_per_domain(demand.skill_demand_by_domain(mentions), n, vocab))
    f_series = reports.field_skill_series(
        f_order, reports.top_n_skills_per_broad_field(demand.skill_demand_by_broad_field(mentions), n, vocab))
    positions = F.array_position(F.array(*[F.lit(x) for x in reports.DOMAIN_DISPLAY_ORDER]), F.col("domain"))
    parts = [
        headline,
        d_order.select(F.lit("domain_overview").alias("section"), F.col("domain").alias("label"), "position",
                       F.col("posting_count").alias("value"), F.lit(None).cast(_SKILLS).alias("skills")),
        f_order.select(F.lit("field_overview").alias("section"), F.col("broad_field").alias("label"), "position",
                       F.col("posting_count").alias("value"), F.lit(None).cast(_SKILLS).alias("skills")),
        d_series.select(F.lit("domain_skills").alias("section"), F.col("domain").alias("label"),
                        positions.cast("int").alias("position"), F.col("posting_count").alias("value"), "skills"),
        f_series.select(F.lit("field_skills").alias("section"), F.col("broad_field").alias("label"), "position",
                        F.col("posting_count").alias("value"), "skills"),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.select("section", "label", F.col("position").cast("int"), F.col("value").cast("long"), "skills")


def stored_report(postings: DataFrame, dictionary: DataFrame, domain_summary: DataFrame, field_summary: DataFrame,
                  domain_demand: DataFrame, field_demand: DataFrame, n: int = 10,
                  vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The page's figures from stored Silver and Gold tables, one row for each.

    Nothing is extracted or labelled again, so Bronze need not exist any more.
    Gives ``section``, ``label``, ``skill``, ``position`` and ``value``.
    """
    head = reports.headline_metrics(postings, 0, vocab).crossJoin(dictionary.agg(F.count("*").alias("skills")))  # one row each
    head = head.withColumn("skill_count", F.col("skills")).drop("skills")
    figures = F.array(*[F.struct(F.lit(c).alias("label"), F.col(c).cast("long").alias("value")) for c in head.columns])
    empty = F.lit(None)
    parts = [head.select(F.inline(figures)).select(F.lit("headline").alias("section"), "label", empty.alias("skill"), empty.alias("position"), "value")]
    for section, label, ordered in (("domain_overview", "domain", reports.domain_overview_order(domain_summary, vocab)),
                                    ("field_overview", "broad_field", reports.field_overview_order(field_summary, vocab))):
        parts.append(ordered.select(F.lit(section), label, empty, "position", "posting_count"))
    for section, label, top in (("domain_skills", "domain", reports.top_n_skills_per_domain(domain_demand, n, vocab)),
                                ("field_skills", "broad_field", reports.top_n_skills_per_broad_field(field_demand, n, vocab))):
        parts.append(top.select(F.lit(section), label, "skill", "rank", "mention_count"))
    return reduce(DataFrame.union, parts).select(
        "section", "label", F.col("skill").cast("string"), F.col("position").cast("int"), F.col("value").cast("long"))
