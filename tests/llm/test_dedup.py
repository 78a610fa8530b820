import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from jobsignal.llm import exact_dedup, near_dedup
from jobsignal.llm.shingles import numbered, shingle_counts


def test_exact_duplicates_match_a_dictionary_of_texts(docs, texts):
    groups = defaultdict(list)
    for k, text in enumerate(texts):
        groups[re.sub(r"[\x20\x09-\x0D]+", " ", text or "")].append(k)
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in exact_dedup.exact_duplicates(docs).collect()}
    assert found == {k: (g[0], len(g), k == g[0], hashlib.sha256(t.encode()).hexdigest()) for t, g in groups.items() for k in g}


def test_runs_merge_over_several_levels(spark):
    runs = spark.createDataFrame([(r, f"{(r * 7) % 50:02x}", 1, r, 1) for r in range(300)], "run int, digest string, n_bytes int, keep int, rows long")
    merged = {r.digest: (r.keep, r.rows) for r in exact_dedup.merge_runs(runs, 300).collect()}
    assert merged == {f"{(r * 7) % 50:02x}": (r, 6) for r in range(50)}


@pytest.mark.parametrize("drop", [exact_dedup.drop_exact_duplicates, near_dedup.drop_near_duplicates])
def test_one_whole_row_of_each_group_stays(drop, docs, odd_docs, no_docs):
    kept = drop(odd_docs)
    assert kept.schema == odd_docs.schema
    assert sorted(map(str, kept.collect())) == sorted(map(str, odd_docs.distinct().collect()))
    assert drop(no_docs).count() == 0
    assert drop(docs).subtract(docs).count() == 0


def shingles(text, width=5):
    words = (text or "").encode().split()
    return Counter(tuple(words[k : k + width]) for k in range(max(1, len(words) - width + 1))) if words else Counter()


def test_numbered_shingles_overlap_as_plain_ones(texts):
    plain = [shingles(t) for t in texts]
    hashed = [set(numbered(*s).tolist()) for s in shingle_counts([t or "" for t in texts])]
    assert [len(s) for s in hashed] == [s.total() for s in plain]
    for a in range(0, len(texts), 3):
        assert [len(hashed[a] & h) for h in hashed] == [(plain[a] & p).total() for p in plain]


def test_near_duplicates_match_all_pairs(docs, texts):
    sets, parent = [shingles(t) for t in texts], list(range(len(texts)))

    def root(k):
        return k if parent[k] == k else root(parent[k])

    for a in range(len(texts)):
        for b in range(a):
            if sets[a] == sets[b] or (sets[a] & sets[b]).total() >= 0.8 * (sets[a] | sets[b]).total():
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    rows = near_dedup.near_duplicates(docs).collect()
    assert {r.doc_id: r.group_id for r in rows} == {k: root(k) for k in range(len(texts))}
    assert all(r.kept == (r.doc_id == r.group_id) for r in rows)


def test_links_between_members_that_differ_from_the_first_text(spark):
    # 1 and 2 are alike, 0 resembles both too little; all share many bands.
    words = [f"w{k}" for k in range(200)]
    texts = [words[:150] + words[155:200], words[8:], words[10:]]
    frame = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    groups = {r.doc_id: r.group_id for r in near_dedup.near_duplicates(frame, similarity=0.97, bands=100, rows_per_band=1).collect()}
    assert groups == {0: 0, 1: 1, 2: 1}


def test_repeated_passages_weigh_as_often_as_they_occur(spark):
    verse, chorus = (" ".join(f"{c}{k}" for k in range(40)) for c in "vc")
    songs = [f"{verse} {chorus}", f"{verse} {chorus} {chorus} {chorus} {chorus}", f"{verse} {chorus} {chorus} {chorus} {chorus} {chorus}"]
    groups = near_dedup.near_duplicates(spark.createDataFrame(list(enumerate(songs)), "doc_id long, text string")).collect()
    # All three have nearly the same set of shingles, but only two have them about as often.
    assert {r.doc_id: r.group_id for r in groups} == {0: 0, 1: 1, 2: 1}


def test_signatures_estimate_weighted_similarity():
    rng = np.random.default_rng(0)
    items = rng.integers(0, 2**63, 60).astype(np.uint64)
    a, b = rng.uniform(0.1, 4, 60), rng.uniform(0.1, 4, 60)
    left, right = near_dedup.dart_signatures([items, items], 4000, [a, b])
    assert abs((left == right).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_signatures_of_sizes_from_none_to_many():
    items = np.arange(30_000, dtype=np.uint64)
    sets = [items[:0], items[:1], items[:800], items[:1000], items]
    signatures = near_dedup.dart_signatures(sets, 2000)
    assert (signatures[0] == near_dedup.NONE).all() and (signatures[1:] != near_dedup.NONE).all()
    assert abs((signatures[2] == signatures[3]).mean() - 0.8) < 0.05
    alone = near_dedup.dart_signatures([items[:1000]], 2000)
    assert (alone[0] == signatures[3]).all()


def test_sets_are_alike_from_the_exact_similarity_on(spark):
    pairs = [(list(range(a)), list(range(a - shared, a - shared + b))) for a in range(1, 13) for b in range(1, 13) for shared in range(min(a, b) + 1)]
    frame = spark.createDataFrame(pairs, "x array<long>, y array<long>")
    for similarity in (0.5, 0.8, 0.97, 1.0):
        for r in frame.select("x", "y", near_dedup.alike("x", "y", similarity).alias("near")).collect():
            assert r.near == (len({*r.x} & {*r.y}) / len({*r.x} | {*r.y}) >= similarity)
