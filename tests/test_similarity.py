"""Near-duplicate descriptions against all pairs, and how many pairs are compared."""

import random

import pytest
from pyspark.sql import functions as F

from jobsignal.operators import learned, similarity


def frame(spark, texts):
    return spark.createDataFrame([("a", f"{k:04}", t) for k, t in enumerate(texts)], "source string, job_id string, description_clean string")


def variants(count, words=60):
    """A made-up template with one to three words changed in each copy."""
    rng = random.Random(count)
    base = [f"w{k}" for k in range(words)]
    out = []
    for k in range(count):
        own = list(base)
        own[rng.randrange(words)] = f"new{k}"
        out.append(" ".join(own))
    return out


def test_groups_and_counts_match_all_pairs(spark):
    rng = random.Random(1)
    texts = variants(12) + [" ".join(rng.choice("abc") for _ in range(rng.randint(3, 12))) for _ in range(40)]
    # A chain: neighbours are alike, its ends are not.
    words = [f"c{k}" for k in range(60)]
    texts += [" ".join(words[k : k + 40]) for k in range(0, 20, 3)]
    sets = []
    for t in texts:
        own = t.split()
        sets.append({tuple(own[k : k + 5]) for k in range(len(own) - 4)})
    linked = {(a, b) for a in range(len(sets)) for b in range(len(sets)) if a != b and sets[a] and sets[b] and 5 * len(sets[a] & sets[b]) >= 4 * len(sets[a] | sets[b])}
    group = list(range(len(sets)))
    for _ in sets:
        for a, b in linked:
            group[a] = group[b] = min(group[a], group[b])
    expected = {k: (group[k], group.count(group[k])) for k in range(len(sets)) if group.count(group[k]) > 1}
    found = similarity.duplicate_groups(spark, frame(spark, texts)).collect()
    assert {int(r.job_id): (int(r.group_job_id), r.group_size) for r in found} == expected
    counts = similarity.near_duplicate_counts(spark, frame(spark, texts)).collect()
    assert {int(r.job_id): r.near_duplicates for r in counts} == {k: sum(a == k for a, _ in linked) for k, s in enumerate(sets) if s}


def test_pairs_grow_with_the_variants_not_their_square(spark):
    compared = []
    for count in (30, 300):
        _, distinct = similarity.shingled(spark, frame(spark, variants(count, 200)))
        prefix = similarity._prefix_tokens(distinct, 0.8).cache()
        first = similarity.pairs_with_first(prefix, 0.8)
        links = similarity._verified(first, distinct, 0.8)
        rest = similarity.pairs_still_apart(prefix, similarity.connected_components(links, "a", "b"), 0.8)
        compared.append(first.count() + rest.count())
    assert compared[1] <= 20 * compared[0]


def test_only_reviewed_labels_count_as_reviewed(spark):
    rows = [("a", str(k), ("bread oven flour", "code server deploy")[k % 2], ("baker", "developer")[k % 2], 5.0 if k < 8 else 1.0) for k in range(60)]
    df = spark.createDataFrame(rows, "source string, job_id string, text string, label string, weight double")
    got = {r.label: (r.reviewed, r.recall) for r in learned.held_out_accuracy(df, "job", num_features=64, max_iter=5).collect()}
    assert got == {"baker": (4, pytest.approx(1)), "developer": (4, pytest.approx(1))}


def test_shingles_take_eight_bytes_each(spark):
    sets = similarity.shingle_sets(frame(spark, ["one two three four five six", "one two three four five six", "one two three"]))
    assert dict(sets.dtypes)["shingles"] == "array<bigint>"
    assert sorted(len(set(r.shingles)) for r in sets.collect()) == [2, 2]


def test_held_out_accuracy_reads_each_text_once(spark):
    seen = spark.sparkContext.accumulator(0)

    def text(k):
        seen.add(1)
        return ("bread oven flour", "code server deploy")[k % 2]

    rows = spark.range(40).select(
        F.lit("a").alias("source"), F.col("id").cast("string").alias("job_id"), F.udf(text)("id").alias("text"),
        F.when(F.col("id") % 2 == 0, "baker").otherwise("developer").alias("label"), F.lit(5.0).alias("weight"))
    assert learned.held_out_accuracy(rows, "job", num_features=64, max_iter=2).count() == 2
    assert seen.value == 40
