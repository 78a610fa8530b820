from collections import Counter, defaultdict
import zlib

import numpy as np
import pandas as pd
import pytest

from jobsignal.llm import mixing, sharding


def test_shards_are_equal_and_have_the_mixture(docs, texts):
    rows = sharding.assign_shards(docs, cell_rows=20).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    slots, mixture = defaultdict(list), defaultdict(Counter)
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))
        slots[r.shard].append(r.slot)
        mixture[r.source_key][r.shard] += 1
    assert set(slots) == set(range(8))
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert all(max(c[k] for k in range(8)) - min(c[k] for k in range(8)) <= 2 for c in mixture.values())
    again = sharding.assign_shards(docs.repartition(3), cell_rows=10_000).collect()
    assert {(r.doc_id, r.shard, r.slot) for r in again} == {(r.doc_id, r.shard, r.slot) for r in rows}


def test_written_shards_hold_all_rows(spark, docs, odd_docs, no_docs, tmp_path):
    for k, frame in enumerate([docs, odd_docs]):
        sharding.write_shards(frame, f"{tmp_path}/{k}", shards=3)
        read = spark.read.parquet(f"{tmp_path}/{k}")
        assert sorted(map(str, read.select("row.*").collect())) == sorted(map(str, frame.collect()))
    assert sharding.assign_shards(no_docs).count() == 0


def test_targets_share_all_words():
    targets = mixing.source_targets({"b": 100, "a": 100, None: 1000, "c": 0}, (1, 2, 3), 3.0)
    assert targets == {"a": pytest.approx(300), "b": pytest.approx(300), "c": 0, None: pytest.approx(600)}
    assert mixing.source_targets({}, (1, 2, 3), 3.0) == {}


@pytest.mark.parametrize("block_rows", [20_000, 12])
def test_mix_meets_its_targets(docs, texts, block_rows):
    rows = mixing.mix_documents(docs, block_rows=block_rows).collect()
    assert {r.doc_id: r.size for r in rows} == {k: len((t or "").encode().split()) for k, t in enumerate(texts)}
    taken, targets = defaultdict(int), {}
    for r in rows:
        assert r.taken == r.copies * r.size and 0 <= r.copies <= 3
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert sum(targets.values()) == pytest.approx(sum(targets))
    assert all(abs(taken[s] - t) <= 0.01 * t + 5 for s, t in targets.items())
    again = mixing.mix_documents(docs.repartition(2), block_rows=block_rows).collect()
    assert {(r.doc_id, r.copies) for r in again} == {(r.doc_id, r.copies) for r in rows}


def test_flight_keeps_sums_and_means():
    rng = np.random.default_rng(0)
    sizes, p = np.sort(rng.integers(1, 900, 40).astype(float))[::-1], np.full(40, 1.3)
    ends = np.array([mixing.fly(p, sizes, 3, rng) for _ in range(3000)])
    assert np.allclose(ends.sum(axis=1), p.sum()) and np.allclose(ends @ sizes, p @ sizes)
    assert (((ends % 1) > 0).sum(axis=1) <= 10).all() and ends.min() >= 0 and ends.max() <= 3
    assert abs(ends.mean(axis=0) - p).max() < 0.05


@pytest.mark.parametrize(("sizes", "target"), [([5000, *range(100, 40, -1)], 4000), ([900, 700, *[10] * 200], 1500), ([300, 200, 100, 7, 5, 3, 1], 616), ([50] * 9 + [0] * 3, 200)])
def test_long_documents_leave_the_words_near_the_target(sizes, target):
    # The nearest that any choice of 0 to 3 copies comes to the target, by trying all sums.
    sums = {0}
    for s in sizes:
        sums = {t + n * s for t in sums for n in range(4)}
    nearest = min(abs(t - target) for t in sums)
    frame = pd.DataFrame({"size": sizes, "shuffled": range(len(sizes)), "doc_id": 0, "row_key": 0, "less_words": 0, "less_rows": 0, "copies": target / sum(sizes)})
    for k in range(30):
        settled = mixing.settle(frame.assign(shuffled=frame["shuffled"] + 1000 * k), 3, True)
        assert abs(settled["copies"] @ settled["size"] - target) <= nearest + max(5, 0.01 * target)


def test_mixed_rows_are_whole(odd_docs, no_docs):
    assert mixing.mixed_documents(no_docs).count() == 0
    copies = sum(r.copies for r in mixing.mix_documents(odd_docs).collect())
    mixed = mixing.mixed_documents(odd_docs)
    assert mixed.count() == copies and mixed.subtract(odd_docs).count() == 0
