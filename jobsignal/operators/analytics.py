"""Market analytics over sightings, postings and mentions.

Every operator is a grouped aggregate, a window partitioned by its group, or
an equi-join on keys; nothing gathers a whole table into one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.functions.rules import category_of
from jobsignal.functions.text import normalized_key
from jobsignal.operators.dedup import ORDER_COLUMNS, keyed_sightings
from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary



def posting_content_changes(sightings: DataFrame) -> DataFrame:
    """Postings whose content differs between sightings, and which fields.

    A version is a distinct combination of the content columns (nulls equal
    to nulls).  Versions and fields are compared by SHA-256 digests, so the
    shuffles carry 32-byte keys instead of descriptions; a null field has its
    own marker, so null counts as a value.
    """
    content = ["title", "company", "location", "url", "description", "tags", "remote", "posted_at"]

    def digest(c: str) -> F.Column:
        return F.coalesce(F.sha2(F.col(c), 256), F.lit("null"))

    versions = keyed_sightings(sightings).select(
        *KEY_COLUMNS,
        F.sha2(F.to_json(F.struct(*content)), 256).alias("_version"),
        digest("title").alias("_title"), digest("company").alias("_company"),
        digest("description").alias("_description"),
    ).dropDuplicates([*KEY_COLUMNS, "_version"])
    return (
        versions.groupBy(*KEY_COLUMNS)
        .agg(
            F.count("*").alias("versions"),
            (F.min("_title") != F.max("_title")).alias("title_changed"),
            (F.min("_company") != F.max("_company")).alias("company_changed"),
            (F.min("_description") != F.max("_description")).alias("description_changed"),
        )
        .where(F.col("versions") >= 2)
    )


def daily_posting_flow(sightings: DataFrame) -> DataFrame:
    """Per feed and date: postings seen, first seen and last seen that date.

    One pipeline over one scan: distinct (posting, date) pairs; each pair
    learns its posting's first and last date from a window per posting (at
    most one row per date, so bounded by the calendar); then one grouping
    per (feed, date) counts the pairs, the pairs on their posting's first
    date and those on its last date.
    """
    pairs = keyed_sightings(sightings).select("source", "job_id", "ingestion_date").dropDuplicates()
    posting = Window.partitionBy("source", "job_id")
    spans = pairs.select(
        "source", "ingestion_date",
        (F.col("ingestion_date") == F.min("ingestion_date").over(posting)).alias("is_first"),
        (F.col("ingestion_date") == F.max("ingestion_date").over(posting)).alias("is_last"),
    )
    return spans.groupBy("source", "ingestion_date").agg(
        F.count("*").alias("seen"),
        F.count_if("is_first").alias("new"),
        F.count_if("is_last").alias("last_seen"),
    )


def domain_summary_by_feed(postings: DataFrame) -> DataFrame:
    """Postings per feed and domain with the domain's share of the feed."""
    counts = postings.groupBy("source", "domain").agg(F.count("*").alias("posting_count"))
    total = F.sum("posting_count").over(Window.partitionBy("source"))
    return counts.withColumn("share", F.col("posting_count") / total)


def skill_share_by_domain(demand_by_domain: DataFrame, domain_summary: DataFrame) -> DataFrame:
    """Share of each domain's postings that mention each skill."""
    return demand_by_domain.join(domain_summary, "domain", "inner").select(
        "domain", "skill", "mention_count", "posting_count",
        (F.col("mention_count") / F.col("posting_count")).alias("share"),
    )


def skill_category_mix(labelled: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Per domain and category: mentions, and postings with any such skill.

    Each posting counts its own mentions by category, so only these counts
    are grouped, never the postings' keys.
    """
    categories = labelled.select("domain", F.transform("skills", lambda s: category_of(s, vocab)).alias("all"))
    per_posting = categories.select("domain", "all", F.explode(F.array_distinct("all")).alias("category"))
    mentions = F.size(F.filter("all", lambda c: c.eqNullSafe(F.col("category"))))
    return per_posting.groupBy("domain", "category").agg(
        F.sum(mentions).alias("mention_count"),
        F.count("*").alias("posting_count"),
    )


def skill_cooccurrence(labelled: DataFrame) -> DataFrame:
    """Skill pairs mentioned together, per domain, with the postings that
    mention both.

    Postings are first counted per (domain, skill set), so a template
    repeated by thousands of postings is paired once; pairs are then built
    inside each set with array functions (no join), at most 65 x 64 / 2 per
    set because a set holds dictionary skills only.
    """
    sets = (
        labelled.where(F.size("skills") >= 2)
        .groupBy("domain", F.array_sort(F.array_distinct("skills")).alias("skill_set"))
        .agg(F.count("*").alias("n"))
    )
    pairs = F.flatten(F.transform(
        F.col("skill_set"),
        lambda x, i: F.transform(
            F.slice(F.col("skill_set"), i + 2, F.size("skill_set")),
            lambda y: F.struct(x.alias("skill_a"), y.alias("skill_b")),
        ),
    ))
    return (
        sets.select("domain", "n", F.inline(pairs))
        .groupBy("domain", "skill_a", "skill_b").agg(F.sum("n").alias("postings"))
    )


def remote_share_by_domain(postings: DataFrame) -> DataFrame:
    """Postings of each domain marked remote, not remote, or unknown."""
    return postings.groupBy("domain").agg(
        F.count("*").alias("postings"),
        F.count_if(F.col("remote") == F.lit(True)).alias("remote_true"),
        F.count_if(F.col("remote") == F.lit(False)).alias("remote_false"),
        F.count_if(F.col("remote").isNull()).alias("remote_unknown"),
    )


def unclassified_title_counts(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Titles of postings with neither a domain nor a field, most frequent
    first in a report; exact text, a null title is its own group."""
    rest = postings.where(
        (F.col("domain") == F.lit(vocab.domain.default)) & (F.col("broad_field") == F.lit(vocab.broad_field.default))
    )
    return rest.groupBy("title").agg(
        F.count("*").alias("posting_count"),
        F.count_distinct("source").cast("int").alias("sources"),
    )


def tag_frequencies(postings: DataFrame) -> DataFrame:
    """Postings carrying each tag per feed (a repeated tag counts once)."""
    tags = postings.select("source", "job_id", F.explode(F.array_distinct("tags")).alias("tag"))
    return tags.where(F.col("tag").isNotNull()).groupBy("source", "tag").agg(F.count("*").alias("posting_count"))


def top_companies_by_domain(postings: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` companies with the most postings in each domain."""
    counts = (
        postings.where(F.col("company").isNotNull() & (F.col("company") != F.lit("")))
        .groupBy("domain", "company").agg(F.count("*").alias("posting_count"))
    )
    w = Window.partitionBy("domain").orderBy(F.col("posting_count").desc(), F.col("company"))
    return counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)


def active_skill_demand(labelled: DataFrame) -> DataFrame:
    """Skill demand among postings still listed on the latest ingestion date.

    The latest date is a one-row aggregate, broadcast to filter postings.
    """
    latest = labelled.agg(F.max("last_seen_ingestion_date").alias("latest_date"))
    active = labelled.join(F.broadcast(latest), F.col("last_seen_ingestion_date") == F.col("latest_date"))
    per_domain = active.groupBy("domain").agg(F.count("*").alias("active_postings"))
    mentions = (
        active.select("domain", F.explode_outer("skills").alias("skill")).where(F.col("skill").isNotNull())
        .groupBy("domain", "skill").agg(F.count("*").alias("active_mentions"))
    )
    return mentions.join(per_domain, "domain", "inner").select("domain", "skill", "active_mentions", "active_postings")


def skill_demand_over_time(labelled: DataFrame) -> DataFrame:
    """Weekly skill demand per domain, by the Monday of the week a posting
    was first seen (mentions carry the posting's date; no join needed)."""
    week = F.date_trunc("week", F.col("first_seen_ingestion_date")).cast("date")
    return (
        labelled.select(week.alias("week_start"), "domain", F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("week_start", "domain", "skill").agg(F.count("*").alias("mention_count"))
    )


def posting_lifetime_stats(postings: DataFrame) -> DataFrame:
    """How long postings stay listed and how often they are seen."""
    span = F.datediff("last_seen_ingestion_date", "first_seen_ingestion_date")
    return postings.groupBy("source", "domain").agg(
        F.count("*").alias("postings"),
        F.avg(span).alias("avg_span_days"),
        F.max(span).cast("int").alias("max_span_days"),
        F.avg("times_seen").alias("avg_times_seen"),
        F.count_if(F.col("times_seen") == 1).alias("single_date"),
    )


def cross_feed_duplicates(postings: DataFrame, vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Title and company pairs listed on both boards, with counts per board."""
    keyed = postings.select(
        "source",
        normalized_key(F.col("title"), vocab.invisible_chars).alias("title_key"),
        normalized_key(F.col("company"), vocab.invisible_chars).alias("company_key"),
    ).where(
        F.col("title_key").isNotNull() & (F.col("title_key") != "")
        & F.col("company_key").isNotNull() & (F.col("company_key") != "")
    )
    counts = keyed.groupBy("title_key", "company_key").agg(
        F.count_if(F.col("source") == "remoteok").alias("remoteok_postings"),
        F.count_if(F.col("source") == "arbeitnow").alias("arbeitnow_postings"),
    )
    return counts.where((F.col("remoteok_postings") > 0) & (F.col("arbeitnow_postings") > 0))


def approx_distinct_postings(sightings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct postings per feed and date.

    Mergeable sketches: partial sketches combine before the shuffle, so the
    cost is one sketch per group per partition whatever the volume.
    """
    return keyed_sightings(sightings).groupBy("source", "ingestion_date").agg(
        F.approx_count_distinct("job_id", rsd).alias("distinct_postings"))


def approx_posting_age_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile of days between posting and first sighting,
    per feed, from a mergeable quantile sketch (rank error 1/accuracy)."""
    age = F.datediff(F.col("first_seen_ingestion_date"), F.to_date(F.col("posted_at")))
    dated = postings.where(F.col("posted_at").isNotNull()).select("source", age.alias("age_days"))
    return dated.groupBy("source").agg(
        F.count("*").alias("postings"),
        F.percentile_approx("age_days", 0.5, accuracy).cast("int").alias("p50_age_days"),
        F.percentile_approx("age_days", 0.9, accuracy).cast("int").alias("p90_age_days"),
    )


def skill_demand_by_feed(labelled: DataFrame) -> DataFrame:
    """Skill demand per feed and domain with the share of the feed's domain
    postings that mention the skill, to tell board effects from market
    effects."""
    postings = labelled.groupBy("source", "domain").agg(F.count("*").alias("postings"))
    mentions = (
        labelled.select("source", "domain", F.explode_outer("skills").alias("skill"))
        .where(F.col("skill").isNotNull())
        .groupBy("source", "domain", "skill").agg(F.count("*").alias("mention_count"))
    )
    return mentions.join(postings, ["source", "domain"], "inner").select(
        "source", "domain", "skill", "mention_count", "postings",
        (F.col("mention_count") / F.col("postings")).alias("share"),
    )


def weekly_label_share(labelled: DataFrame) -> DataFrame:
    """Per first-seen week, each label's postings and share of the week, for
    both label kinds; a label whose share drifts shows where rules lag."""
    week = F.date_trunc("week", F.col("first_seen_ingestion_date")).cast("date")
    kinds = F.array(
        F.struct(F.lit("domain").alias("label_kind"), F.col("domain").alias("label")),
        F.struct(F.lit("broad_field").alias("label_kind"), F.col("broad_field").alias("label")),
    )
    counts = labelled.select(week.alias("week_start"), F.inline(kinds)).groupBy(
        "week_start", "label_kind", "label").agg(F.count("*").alias("postings"))
    total = F.sum("postings").over(Window.partitionBy("week_start", "label_kind"))
    return counts.withColumn("share", F.col("postings") / total)


def visa_sponsorship_share(paged_bronze: DataFrame, labelled: DataFrame) -> DataFrame:
    """Per domain, second-board postings that offer visa sponsorship.

    A posting's value is its most recent non-null ``visa_sponsorship`` (the
    key only appears in later pulls); one grouping per posting, then one per
    domain.
    """
    order = F.struct("ingestion_date", "_bronze_ingested_at", "_source_file")
    visa = (
        paged_bronze.where(F.col("slug").isNotNull() & F.col("visa_sponsorship").isNotNull())
        .groupBy(F.col("slug").alias("job_id"))
        .agg(F.max_by("visa_sponsorship", order).alias("visa"))
        .withColumn("source", F.lit("arbeitnow"))
    )
    postings = labelled.where(F.col("source") == "arbeitnow").select("source", "job_id", "domain")
    joined = postings.join(visa, ["source", "job_id"], "left")
    return joined.groupBy("domain").agg(
        F.count("*").alias("postings"),
        F.count_if(F.lower(F.col("visa")) == "true").alias("offering"),
        F.count_if(F.col("visa").isNull()).alias("unknown"),
    ).withColumn("share", F.col("offering") / F.col("postings"))


def salary_by_domain(array_bronze: DataFrame, labelled: DataFrame) -> DataFrame:
    """Stated pay beside demand, per domain (null ``skill``) and per skill in it.

    Only the first board states pay.  A posting's pay is the pair of its
    earliest sighting in which both ends are positive whole numbers, even if
    earlier sightings state none; ``demand`` counts postings of both boards.
    """
    def amount(c: str) -> F.Column:
        digits = F.trim(F.col(c))
        return F.when(digits.rlike(r"\A[0-9]+\z"), digits.try_cast("bigint")).alias(c)

    stated = array_bronze.select(F.col("id").alias("job_id"), *ORDER_COLUMNS, amount("salary_min"), amount("salary_max"))
    pay = (
        stated.where("job_id IS NOT NULL AND salary_min > 0 AND salary_max > 0")
        .groupBy("job_id").agg(F.min(F.struct(*ORDER_COLUMNS, "salary_min", "salary_max")).alias("first"))
        .select(F.lit("remoteok").alias("source"), "job_id", "first.salary_min", "first.salary_max")
    )
    no_skill = F.array(F.lit(None).cast("string"))
    covered = labelled.select("source", "job_id", "domain", "skills").join(pay, ["source", "job_id"], "left").select(
        "domain", "salary_min", "salary_max", F.explode(F.concat(no_skill, F.coalesce("skills", F.array()))).alias("skill"))
    return covered.groupBy("domain", "skill").agg(
        F.count("*").alias("demand"),
        F.count("salary_min").alias("paid_postings"),
        F.min("salary_min").alias("salary_low"),
        F.max("salary_max").alias("salary_high"),
        F.median("salary_min").alias("median_min"),
        F.median("salary_max").alias("median_max"),
    )
