"""Report shaping: catch-all exclusion, per-group top-N, display orders,
chart series and headline numbers.

Positions are explicit columns, because a DataFrame's row order is not part
of its result.  Ties are always broken by name (code-point order).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.vocabulary import DEFAULT_VOCABULARY, DOMAIN_DISPLAY_ORDER, Vocabulary


def exclude_catch_all(df: DataFrame, label: str, default: str) -> DataFrame:
    """Rows whose label is not the catch-all; the stored tables keep it."""
    return df.where(F.col(label) != F.lit(default))


def top_n_per_group(df: DataFrame, group: str, value: str, name: str, n: int = 10, rank_col: str = "rank") -> DataFrame:
    """The top ``n`` rows of each group by ``value`` descending, ties by ``name``.

    ``row_number`` with a ``<= n`` filter is planned as a per-group limit
    (``WindowGroupLimit``) before the shuffle, so each partition sends at most
    ``n`` rows per group.
    """
    w = Window.partitionBy(group).orderBy(F.col(value).desc(), F.col(name).asc())
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= n)


def rank_within(df: DataFrame, group: list[str], value: str, name: str, rank_col: str = "position") -> DataFrame:
    """Every row with its 1-based place in its group (no gaps, no ties)."""
    w = Window.partitionBy(*group).orderBy(F.col(value).desc(), F.col(name).asc())
    return df.withColumn(rank_col, F.row_number().over(w))


def top_skills(demand: DataFrame, label: str, default: str, n: int) -> DataFrame:
    real = exclude_catch_all(demand, label, default)
    return top_n_per_group(real, label, "mention_count", "skill", n).select(label, "skill", "mention_count", "rank")


def top_five_skills_per_domain(demand_by_domain: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """The headline answer: five most-mentioned skills of each real domain."""
    return top_skills(demand_by_domain, "domain", vocab.domain.default, 5)


def top_n_skills_per_domain(demand_by_domain: DataFrame, n: int = 10, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    return top_skills(demand_by_domain, "domain", vocab.domain.default, n)


def top_n_skills_per_broad_field(demand_by_field: DataFrame, n: int = 10, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    return top_skills(demand_by_field, "broad_field", vocab.broad_field.default, n)


def ranked_skill_demand(demand_by_domain: DataFrame, demand_by_field: DataFrame) -> DataFrame:
    """Both demand tables in one long table with positions within each label."""
    long = demand_by_domain.select(
        F.lit("domain").alias("dimension"), F.col("domain").alias("label"), "skill", "category", "mention_count"
    ).unionByName(
        demand_by_field.select(
            F.lit("broad_field").alias("dimension"), F.col("broad_field").alias("label"), "skill", "category",
            "mention_count",
        )
    )
    out = rank_within(long, ["dimension", "label"], "mention_count", "skill")
    return out.select("dimension", "label", "skill", "category", "mention_count", F.col("position").cast("int"))


def order_by_list(key: Column, order: tuple[str, ...]) -> Column:
    """Sort key: place in ``order`` (1-based), unknown keys after all listed."""
    pos = F.array_position(F.array(*[F.lit(x) for x in order]), key)
    return F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1))


def domain_overview_order(domain_summary: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY,
                          order: tuple[str, ...] = DOMAIN_DISPLAY_ORDER) -> DataFrame:
    """Real domains in the fixed display order; others after, by name."""
    real = exclude_catch_all(domain_summary, "domain", vocab.domain.default)
    w = Window.orderBy(order_by_list(F.col("domain"), order), F.col("domain"))
    # One row per label: a global window over a handful of rows.
    return real.select("domain", "posting_count", F.row_number().over(w).cast("int").alias("position"))


def field_overview_order(field_summary: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Named broad fields, largest first, ties by name."""
    real = exclude_catch_all(field_summary, "broad_field", vocab.broad_field.default)
    w = Window.orderBy(F.col("posting_count").desc(), F.col("broad_field"))
    return real.select("broad_field", "posting_count", F.row_number().over(w).cast("int").alias("position"))


def _series(top: DataFrame, label: str) -> DataFrame:
    """Top rows of each group as one ordered array of (skill, mention_count).

    Each group holds at most N rows (the top-N cut comes first).
    """
    return top.groupBy(label).agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("rank", "skill", "mention_count"))),
            lambda s: F.struct(s["skill"].alias("skill"), s["mention_count"].alias("mention_count")),
        ).alias("skills")
    )


_EMPTY_SERIES = "array<struct<skill:string,mention_count:bigint>>"


def group_skill_series(spark: SparkSession, domain_summary: DataFrame, top: DataFrame,
                       groups: tuple[str, ...] = DOMAIN_DISPLAY_ORDER) -> DataFrame:
    """Every expected domain, present even without postings: its posting
    count (0 when absent) and its top skills (empty when none)."""
    expected = spark.createDataFrame([(g,) for g in groups], "domain string")
    series = _series(top, "domain")
    counts = domain_summary.select("domain", "posting_count")
    return (
        expected.join(counts, "domain", "left")
        .join(series, "domain", "left")
        .select(
            "domain",
            F.coalesce(F.col("posting_count"), F.lit(0).cast("long")).alias("posting_count"),
            F.coalesce(F.col("skills"), F.array().cast(_EMPTY_SERIES)).alias("skills"),
        )
    )


def field_skill_series(field_order: DataFrame, top: DataFrame) -> DataFrame:
    """Every named field present, in field display order, with its top skills."""
    series = _series(top, "broad_field")
    return field_order.join(series, "broad_field", "left").select(
        "broad_field", "position", "posting_count",
        F.coalesce(F.col("skills"), F.array().cast(_EMPTY_SERIES)).alias("skills"),
    )


def headline_metrics(postings: DataFrame, dictionary_size: int, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Postings, tracked skills, the fixed number of domains, named fields
    present and the postings in them, as one row from one global aggregate."""
    named = F.when(F.col("broad_field") != F.lit(vocab.broad_field.default), F.col("broad_field"))
    return postings.agg(
        F.count(F.lit(1)).alias("total_postings"),
        F.lit(dictionary_size).cast("long").alias("skill_count"),
        F.lit(len(vocab.domain.rules)).cast("int").alias("domain_count"),
        F.count_distinct(named).alias("field_count"),
        F.count(named).alias("field_total_postings"),
    )
