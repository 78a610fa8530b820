import hashlib
import random

import pytest

from jobsignal.llm.prefix_trie import numbered_turns, prefix_trie
from jobsignal.llm.spilling_queue import SpillingQueue

TURNS = "conv_id long, turn long, role string, text string"
ORDER = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]


def plain_trie(turns, others=()):
    """The same result from dictionaries."""
    talks = {c: [] for c in others if c is not None}
    for conv_id, turn, role, text in sorted((r for r in turns if r[0] is not None), key=lambda r: (r[0], r[1] is not None, r[1] or 0, r[2] or "", r[3] or "")):
        talks.setdefault(conv_id, []).append((role or "", text or ""))
    members, ends = {}, {}
    for conv_id, said in talks.items():
        for d in range(len(said) + 1):
            members.setdefault(tuple(said[:d]), []).append(conv_id)
        ends.setdefault(tuple(said), []).append(conv_id)
    saved = {n: (len(m) - 1) * len(n[-1][1].encode()) if n else 0 for n, m in members.items()}
    rows = []
    for node, m in members.items():
        below = [n for n in members if n[: len(node)] == node]
        childless = [n for n in below if not any(x[:-1] == n for x in members if x)]
        sha = hashlib.sha256(",".join(map(str, sorted(ends.get(node, [])))).encode()).hexdigest()
        children = sum(len(n) == len(node) + 1 for n in below)
        rows.append((min(m), len(node), min(members[node[:-1]]) if node else None, len(m), children, len(childless), sum(saved[n] for n in below), sha))
    return sorted(rows, key=repr)


def invented_turns(seed, talks=60):
    """Short chats made up for the test; many begin alike, some turns repeat or lack a part."""
    rng = random.Random(seed)
    rows = []
    for c in range(talks):
        for turn in range(rng.choice([1, 2, 3, 5, 9])):
            rows.append((c, turn, rng.choice(["user", "user", None]), rng.choice(["hi", "hi", "ß, 漢", None])))
    rows += [(3, None, "system", "first"), (3, None, "system", "first"), (None, 0, "user", "lost"), (7, 1, "user", "hi"), (7, 1, "user", "hi"), (-4, 0, "user", "hi")]
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize(("seed", "shard_convs", "queue_limit"), [(1, 1000, 10_000), (2, 5, 3), (3, 1, 1)])
def test_trie_equals_plain_one(spark, seed, shard_convs, queue_limit):
    rows = invented_turns(seed)
    others = [500, 501, 2, None]
    turns = spark.createDataFrame(rows, TURNS).repartition(3)
    found = prefix_trie(turns, spark.createDataFrame([(c,) for c in others], "conv_id long"), shard_convs, queue_limit)
    assert sorted((tuple(r) for r in found.select(*ORDER).collect()), key=repr) == plain_trie(rows, others)


def test_no_conversations_give_no_nodes(spark):
    assert prefix_trie(spark.createDataFrame([], TURNS)).count() == 0
    assert prefix_trie(spark.createDataFrame([(None, 1, "user", "x")], TURNS)).count() == 0


def test_clashing_columns_and_very_long_turns(spark):
    rows = [(1, 0, "user", "long " * 300_000, 1, 2, 3), (2, 0, "user", "long " * 300_000, 4, 5, 6), (2, 1, "user", "end", 7, 8, 9)]
    turns = spark.createDataFrame(rows, f"{TURNS}, cell int, k1 int, place int")
    root = prefix_trie(turns).where("depth = 0").first()
    assert (root["n_convs"], root["n_leaves"], root["saved_bytes"]) == (2, 1, 1_500_000)


def test_one_conversation_over_many_tasks_keeps_its_order(spark):
    turns = spark.createDataFrame([(1, k, "user", str(k)) for k in range(3000)], TURNS).repartition(7)
    found = numbered_turns(turns).collect()
    assert sorted((r["position"], r["text"]) for r in found) == sorted((k, str(k)) for k in range(3000))


@pytest.mark.parametrize("limit", [1, 4, 1000])
def test_queue_gives_the_least_entry_first(limit):
    rng, queue, waiting = random.Random(limit), SpillingQueue(2, limit), []
    for _ in range(2000):
        if waiting and rng.random() < 0.45:
            assert queue.least() == min(waiting)
            waiting.remove(least := queue.pop())
            assert not waiting or least <= min(waiting)
        else:
            waiting.append((rng.randrange(50), rng.randrange(-5, 5)))
            queue.push(waiting[-1])
    assert [queue.pop() for _ in waiting] == sorted(waiting)
    assert queue.least() is None
