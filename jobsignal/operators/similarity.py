"""Near-duplicate descriptions: exact Jaccard links and their groups.

Words are maximal runs of Unicode letters and digits, lower-cased; a
posting's shingles are the set of its consecutive 5-word sequences.  Two
postings are near duplicates when the Jaccard similarity of their shingle
sets is at least the threshold (0.8).

The links are found exactly, without comparing all pairs:

1. Postings with identical shingle sets are collapsed to one set with a
   multiplicity; an agency template repeated verbatim costs one row.
2. Prefix filtering: with shingles ordered rare-first (by how many sets hold
   them), two sets with Jaccard >= t share at least one shingle among the
   first ``n - ceil(t * n) + 1`` of either set.  Only sets sharing such a
   prefix shingle become candidates, and only when their sizes allow the
   threshold; rare-first order keeps prefix groups small.
3. Each candidate is verified with the exact intersection size.

Groups are the connected components of the links.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from jobsignal.operators.components import connected_components
from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.sources.tables import snapshot

SHINGLE_WORDS = 5
THRESHOLD = 0.8
WORD_PATTERN = r"[\p{L}\p{N}]+"


def shingle_sets(postings: DataFrame, text: str = "description_clean", k: int = SHINGLE_WORDS) -> DataFrame:
    """(source, job_id, shingles) for postings with at least ``k`` words.

    A shingle is the 64-bit hash of its words, a fifth of their length or less.
    Two sets of 1,000 shingles have a chance of about one in 10**13 to share a hash
    without sharing the words.
    """
    words = F.regexp_extract_all(F.lower(F.col(text)), F.lit(WORD_PATTERN), 0)
    docs = postings.select(*KEY_COLUMNS, words.alias("w")).where(F.size("w") >= k)
    shingles = F.array_distinct(F.transform(
        F.sequence(F.lit(0), F.size("w") - k),
        lambda i: F.xxhash64(F.slice(F.col("w"), i + 1, k)),
    ))
    return docs.select(*KEY_COLUMNS, F.array_sort(shingles).alias("shingles"))


def collapse_identical(sets: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, distinct): each posting's set id, and each distinct set with
    its size, multiplicity and least member key."""
    keyed = sets.withColumn("set_id", F.unhex(F.md5(F.array_join(F.col("shingles").cast("array<string>"), " "))))
    members = keyed.select(*KEY_COLUMNS, "set_id")
    distinct = keyed.groupBy("set_id").agg(
        F.first("shingles").alias("shingles"),
        F.count("*").alias("m"),
        F.min(F.struct(*KEY_COLUMNS)).alias("least"),
    ).withColumn("n", F.size("shingles"))
    return members, distinct


def _ratio(t: float) -> tuple[int, int]:
    # The threshold as an exact fraction, so every comparison is integer math.
    f = Fraction(t).limit_denominator(1000)
    return f.numerator, f.denominator


def _prefix_tokens(distinct: DataFrame, t: float) -> DataFrame:
    num, den = _ratio(t)
    tokens = distinct.select("set_id", "n", F.explode("shingles").alias("shingle"))
    freq = tokens.groupBy("shingle").agg(F.count("*").alias("df"))
    ranked = tokens.join(freq, "shingle")
    w = Window.partitionBy("set_id").orderBy("df", "shingle")
    # n - ceil(t * n) + 1, with ceil(num * n / den) in integers.
    prefix_len = F.col("n") - F.floor((F.col("n") * num + (den - 1)) / den) + 1
    return ranked.withColumn("pos", F.row_number().over(w)).where(F.col("pos") <= prefix_len).select(
        "set_id", "n", "shingle")


def _sizes_fit(a: str, b: str, t: float) -> F.Column:
    """Whether sets of these sizes can reach the threshold at all."""
    num, den = _ratio(t)
    return (F.col(b) * den >= F.col(a) * num) & (F.col(a) * den >= F.col(b) * num)


def _verified(candidates: DataFrame, distinct: DataFrame, t: float) -> DataFrame:
    """The candidate pairs (a, b) whose Jaccard similarity is at least ``t``."""
    num, den = _ratio(t)
    sets = distinct.select("set_id", "shingles", "n")
    pairs = (
        candidates.join(sets.select(F.col("set_id").alias("a"), F.col("shingles").alias("sa"), F.col("n").alias("na")), "a")
        .join(sets.select(F.col("set_id").alias("b"), F.col("shingles").alias("sb"), F.col("n").alias("nb")), "b")
    )
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.col("na") + F.col("nb") - inter
    return pairs.where(inter * den >= union * num).select("a", "b")


def set_links(distinct: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """All pairs of distinct sets (a < b) with Jaccard >= t, found exactly."""
    prefix = _prefix_tokens(distinct, t)
    a = prefix.select(F.col("set_id").alias("a"), F.col("n").alias("na"), "shingle")
    b = prefix.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), "shingle")
    candidates = a.join(b, "shingle").where((F.col("a") < F.col("b")) & _sizes_fit("na", "nb", t)).select("a", "b").distinct()
    return _verified(candidates, distinct, t)


def pairs_with_first(prefix: DataFrame, t: float) -> DataFrame:
    """Each set with the first one that shares a prefix shingle with it."""
    first = F.min(F.struct(F.col("set_id").alias("a"), F.col("n").alias("na")))
    heads = prefix.groupBy("shingle").agg(first.alias("head"), F.count("*").alias("sets")).where("sets > 1").select("shingle", "head.*")
    joined = prefix.join(heads, "shingle").where((F.col("set_id") != F.col("a")) & _sizes_fit("na", "n", t))
    return joined.select("a", F.col("set_id").alias("b")).distinct()


def pairs_still_apart(prefix: DataFrame, components: DataFrame, t: float) -> DataFrame:
    """Sets that share a prefix shingle and lie in different components."""
    placed = prefix.join(components.select(F.col("node").alias("set_id"), "component"), "set_id", "left").withColumn(
        "component", F.coalesce("component", "set_id"))
    apart = placed.groupBy("shingle").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    rows = placed.join(apart.select("shingle"), "shingle")
    a = rows.select(F.col("set_id").alias("a"), F.col("n").alias("na"), F.col("component").alias("ca"), "shingle")
    b = rows.select(F.col("set_id").alias("b"), F.col("n").alias("nb"), F.col("component").alias("cb"), "shingle")
    return a.join(b, "shingle").where((F.col("a") < F.col("b")) & (F.col("ca") != F.col("cb")) & _sizes_fit("na", "nb", t)).select("a", "b").distinct()


def connecting_links(spark: SparkSession, distinct: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """Links that connect the same sets as all of :func:`set_links` do.

    Variants of one template mostly resemble the first of them, so each is
    compared with that one, and with each other only where this leaves them
    apart.  Ten times the variants then cost about ten times the pairs.
    """
    prefix = _written(spark, _prefix_tokens(distinct, t), "prefixes")
    first = _written(spark, _verified(pairs_with_first(prefix, t), distinct, t), "links")
    return first.unionByName(_verified(pairs_still_apart(prefix, connected_components(first, "a", "b"), t), distinct, t))


def _written(spark: SparkSession, df: DataFrame, purpose: str) -> DataFrame:
    # Computed once and read back: later steps read it several times.
    return spark.read.parquet(snapshot(df, spark, purpose))


def shingled(spark: SparkSession, postings: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(members, distinct sets), both read from written tables.

    The shingle arrays are written before anything filters or joins on
    them: otherwise Catalyst may push an inferred filter below the shingling
    projection and inline the word list into the shingle lambda, re-running
    word extraction once per shingle.
    """
    sets = _written(spark, shingle_sets(postings), "shingles")
    members, distinct = collapse_identical(sets)
    return members, _written(spark, distinct, "shingle-sets")


def near_duplicate_counts(spark: SparkSession, postings: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """For each posting with shingles, how many other postings are its near
    duplicates: copies of its own set plus the members of linked sets."""
    members, distinct = shingled(spark, postings)
    links = set_links(distinct, t)
    both_ways = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    linked = both_ways.join(distinct.select(F.col("set_id").alias("b"), "m"), "b").groupBy("a").agg(
        F.sum("m").alias("linked"))
    per_set = distinct.select("set_id", "m").join(linked.withColumnRenamed("a", "set_id"), "set_id", "left")
    counts = per_set.select("set_id", (F.col("m") - 1 + F.coalesce("linked", F.lit(0))).alias("near_duplicates"))
    return members.join(counts, "set_id").select(*KEY_COLUMNS, F.col("near_duplicates").cast("long"))


def duplicate_groups(spark: SparkSession, postings: DataFrame, t: float = THRESHOLD) -> DataFrame:
    """Postings in groups of two or more linked by near-identical
    descriptions (transitively), with the group's least member and size."""
    members, distinct = shingled(spark, postings)
    links = connecting_links(spark, distinct, t)
    # Vertices are named by their set's least member key, unique per set.
    vid = distinct.select("set_id", F.col("least").alias("vid"))
    named = (
        links.join(vid.withColumnRenamed("set_id", "a").withColumnRenamed("vid", "va"), "a")
        .join(vid.withColumnRenamed("set_id", "b").withColumnRenamed("vid", "vb"), "b")
        .select(F.col("va").alias("a"), F.col("vb").alias("b"))
    )
    # Only sets with links take part; the rest keep their own label.
    components = connected_components(named, "a", "b").select(F.col("node").alias("vid"), F.col("component").alias("label"))
    labels = vid.join(distinct.select("set_id", "m"), "set_id").join(components, "vid", "left").select(
        "set_id", "m", F.coalesce("label", "vid").alias("label"))
    sizes = labels.groupBy("label").agg(F.sum("m").alias("group_size"))
    grouped = labels.join(sizes, "label").where(F.col("group_size") >= 2)
    return members.join(grouped, "set_id").select(
        *KEY_COLUMNS,
        F.col("label.source").alias("group_source"), F.col("label.job_id").alias("group_job_id"),
        F.col("group_size").cast("long"),
    )
