"""Hand-checked labels: reviewer consensus and rule accuracy.

Labels are compared trimmed and lower-cased, so case and padding typed by a
reviewer do not matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.operators.feeds import KEY_COLUMNS

LABEL_KINDS = ("domain", "broad_field")


def normalize_label(col: Column) -> Column:
    """Trim whitespace (any Unicode space) at both ends and lower-case."""
    return F.lower(F.regexp_replace(col, r"^[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+|[\t-\r\x{1c}-\x{1f}\x{85}\p{Z}]+$", ""))


def _judgments(reviews: DataFrame) -> DataFrame:
    """One row per review and label kind with a non-null normalized label."""
    stacked = F.array(*[
        F.struct(F.lit(k).alias("label_kind"), normalize_label(F.col(k)).alias("label")) for k in LABEL_KINDS
    ])
    return reviews.select(*KEY_COLUMNS, "review_id", F.inline(stacked)).where(F.col("label").isNotNull())


def review_consensus(reviews: DataFrame) -> DataFrame:
    """One row per reviewed posting: review count, the majority label of
    each kind (null on a tie or when all are null) and whether the non-null
    labels of both kinds all agree."""
    votes = _judgments(reviews).groupBy(*KEY_COLUMNS, "label_kind", "label").agg(F.count("*").alias("n"))
    w = Window.partitionBy(*KEY_COLUMNS, "label_kind")
    ranked = votes.withColumn("top", F.max("n").over(w)).withColumn("labels", F.count("*").over(w))
    winners = ranked.where(F.col("n") == F.col("top")).groupBy(*KEY_COLUMNS, "label_kind").agg(
        F.when(F.count("*") == 1, F.first("label")).alias("winner"),
        F.max("labels").alias("labels"),
    )
    per_kind = winners.groupBy(*KEY_COLUMNS).agg(
        *[F.max(F.when(F.col("label_kind") == k, F.col("winner"))).alias(k) for k in LABEL_KINDS],
        F.max("labels").alias("max_labels"),
    )
    counts = reviews.groupBy(*KEY_COLUMNS).agg(F.count("*").alias("reviews"))
    return counts.join(per_kind, list(KEY_COLUMNS), "left").select(
        *KEY_COLUMNS, "reviews", *LABEL_KINDS,
        (F.coalesce(F.col("max_labels"), F.lit(0)) <= 1).alias("agreed"),
    )


def rule_accuracy(reviews: DataFrame, postings: DataFrame) -> DataFrame:
    """Precision and recall of the rule labels against reviewed labels, per
    label kind and label."""
    predicted_labels = postings.select(
        *KEY_COLUMNS, *[normalize_label(F.col(k)).alias(f"predicted_{k}") for k in LABEL_KINDS])
    judged = _judgments(reviews).join(predicted_labels, list(KEY_COLUMNS), "inner").select(
        "label_kind",
        F.col("label").alias("reviewed"),
        F.when(F.col("label_kind") == "domain", F.col("predicted_domain"))
        .otherwise(F.col("predicted_broad_field")).alias("predicted"),
    )
    by_reviewed = judged.groupBy("label_kind", F.col("reviewed").alias("label")).agg(
        F.count("*").alias("reviewed"), F.count_if(F.col("reviewed") == F.col("predicted")).alias("agreed"))
    by_predicted = judged.where(F.col("predicted").isNotNull()).groupBy(
        "label_kind", F.col("predicted").alias("label")).agg(F.count("*").alias("predicted"))
    both = by_reviewed.join(by_predicted, ["label_kind", "label"], "full_outer")
    reviewed = F.coalesce("reviewed", F.lit(0).cast("long"))
    predicted = F.coalesce("predicted", F.lit(0).cast("long"))
    agreed = F.coalesce("agreed", F.lit(0).cast("long"))
    return both.select(
        "label_kind", "label",
        reviewed.alias("reviewed"), predicted.alias("predicted"), agreed.alias("agreed"),
        F.when(predicted > 0, agreed / predicted).alias("precision"),
        F.when(reviewed > 0, agreed / reviewed).alias("recall"),
    )
