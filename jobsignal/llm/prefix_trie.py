"""The trie of all conversation prefixes, with totals of each subtree.

Conversations that begin with the same turns share the nodes of these turns, so
the trie tells how much of a corpus a prefix cache would save and where
conversations branch.

Totals flow from the leaves to the root by time-forward processing: nodes are
sorted by falling depth, and each sends its totals to its parent through a
priority queue, from which the parent takes them when its turn comes.  This
happens in many shards at once.  Nodes that many conversations share lie above
the shards; they are few, and get their totals from the shard roots at the end.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.documents import stored
from jobsignal.llm.spilling_queue import SpillingQueue

# Most nodes above the shards.
TOP_NODES = 50_000
ROOT = "k1 = 0 AND k2 = 0"
NODE = "depth long, k1 long, k2 long, p1 long, p2 long, conv_id long, n_convs long, saved long, n_leaves long, n_children long"
DONE = f"{NODE}, parent_conv_id long"
NO_ENDS = hashlib.sha256(b"").hexdigest()


def in_order(turns: DataFrame) -> DataFrame:
    """``turns`` with ``place``, which rises along each conversation, and ``cell``.

    Turns are ordered by ``turn`` (null first), then role and text; null role
    and text become empty; rows without ``conv_id`` belong to no conversation and
    go.  A cell is a stretch of that order that one task can hold, so a very
    long conversation has several.  Other columns are not kept.
    """
    rows = turns.where("conv_id IS NOT NULL").select(
        "conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"), F.monotonically_increasing_id().alias("row")
    )
    order = ["conv_id", F.col("turn").asc_nulls_first(), "role", "text", "row"]
    placed = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    return placed.select("conv_id", "role", "text", F.spark_partition_id().alias("cell"), F.monotonically_increasing_id().alias("place"))


def running(rows: DataFrame, total: Callable[[Column | str], Column], join: Callable[[Column, Column], Column], **columns: Column) -> DataFrame:
    """Adds, for each name, ``total`` of a column from a conversation's begin to the row.

    It is worked out within cells; ``join`` adds the totals of the cells before.
    """
    inside = Window.partitionBy("conv_id", "cell").orderBy("place")
    before = Window.partitionBy("conv_id").orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = rows.groupBy("conv_id", "cell").agg(*[total(c).alias(f"{n}_part") for n, c in columns.items()])
    cells = cells.select("conv_id", "cell", *[F.coalesce(total(f"{n}_part").over(before), F.lit(0)).alias(f"{n}_before") for n in columns])
    joined = rows.withColumns({n: total(c).over(inside) for n, c in columns.items()}).join(cells, ["conv_id", "cell"])
    return joined.withColumns({n: join(F.col(n), F.col(f"{n}_before")) for n in columns}).drop(*[f"{n}_before" for n in columns])


def numbered_turns(turns: DataFrame) -> DataFrame:
    """``conv_id``, ``position`` (from 0), ``role`` and ``text`` of each turn, as :func:`in_order` orders them."""
    placed = stored(in_order(turns), "ordered-turns")
    return running(placed, F.sum, lambda a, b: a + b, position=F.lit(1).cast("long")).select("conv_id", (F.col("position") - 1).alias("position"), "role", "text")


def prefix_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """For each conversation its nodes from the root on: one row per depth.

    ``k1`` and ``k2`` are 128 hash bits that name the node: those of all its
    turns, each hashed with its position, combined by exclusive or.  ``p1`` and
    ``p2`` name the parent, ``n_bytes`` is the length of the last text.
    """
    narrow = stored(
        in_order(turns).select("conv_id", "cell", "place", F.octet_length("text").cast("long").alias("n_bytes"), F.xxhash64("role", "text").alias("h1"), F.xxhash64("text", F.lit(1), "role").alias("h2")),
        "turn-hashes",
    )
    deep = running(narrow, F.sum, lambda a, b: a + b, depth=F.lit(1).cast("long"))
    own = deep.withColumns({"h1": F.xxhash64("depth", "h1", "h2"), "h2": F.xxhash64("h2", "depth", "h1")})
    nodes = running(own, F.bit_xor, lambda a, b: a.bitwiseXOR(b), k1=F.col("h1"), k2=F.col("h2"))
    below = nodes.select("conv_id", "depth", "k1", "k2", F.col("k1").bitwiseXOR(F.col("h1")).alias("p1"), F.col("k2").bitwiseXOR(F.col("h2")).alias("p2"), "n_bytes")
    ids = narrow.select("conv_id") if conversations is None else narrow.select("conv_id").unionByName(conversations.select("conv_id")).where("conv_id IS NOT NULL")
    zero = F.lit(0).cast("long")
    none = F.lit(None).cast("long")
    root = ids.distinct().select("conv_id", zero.alias("depth"), zero.alias("k1"), zero.alias("k2"), none.alias("p1"), none.alias("p2"), zero.alias("n_bytes"))
    return below.unionByName(root)


def pass_upwards(nodes: Iterator[tuple], queue_limit: int) -> Iterator[tuple]:
    """Totals of all subtrees; ``nodes`` come by falling depth, then by key.

    A node leaves when its parent takes its message, with the parent's
    ``conv_id``; one whose parent is not here leaves at the end, without it.
    Messages are the parent's place in the order and the node's row.
    """
    queue = SpillingQueue(11, queue_limit)
    for depth, k1, k2, p1, p2, conv_id, n_convs, saved, n_leaves, n_children in nodes:
        place = (-depth, k1, k2)
        while (message := queue.least()) is not None and message[:3] < place:
            yield (*sender(queue.pop()), None)
        while message is not None and message[:3] == place:
            child = sender(queue.pop())
            yield (*child, conv_id)
            saved, n_leaves, n_children = saved + child[7], n_leaves + child[8], n_children + 1
            message = queue.least()
        node = (conv_id, n_convs, saved, n_leaves or 1, n_children)
        if p1 is None:
            yield (depth, k1, k2, p1, p2, *node, None)
        else:
            queue.push((1 - depth, p1, p2, depth, k1, k2, *node))
    while queue.least() is not None:
        yield (*sender(queue.pop()), None)


def sender(message: tuple[int, ...]) -> tuple[int, ...]:
    """The row of the node that sent a message."""
    _, p1, p2, depth, k1, k2, *node = message
    return (depth, k1, k2, p1, p2, *node)


def subtree_totals(nodes: DataFrame, queue_limit: int) -> DataFrame:
    """``nodes`` (columns of NODE and ``shard``), each shard processed in one go."""
    names = [c.split()[0] for c in NODE.split(", ")]
    schema = pa.schema([(c.split()[0], pa.int64()) for c in DONE.split(", ")])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        for batch in batches:
            yield from zip(*[c.to_pylist() for c in batch.columns], strict=True)

    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        ahead = rows(batches)
        first = next(ahead, None)
        while first is not None:
            now, rest = first[0], None

            def one() -> Iterator[tuple]:
                nonlocal rest
                yield first[1:]
                for row in ahead:
                    if row[0] != now:
                        rest = row
                        return
                    yield row[1:]

            yield from pass_upwards(one(), queue_limit)
            first = rest

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part: list[tuple] = []
        for row in shards(batches):
            part.append(row)
            if len(part) == 10_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], schema=schema)
                part = []
        if part:
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*part, strict=True)], schema=schema)

    ordered = nodes.sortWithinPartitions("shard", F.desc("depth"), "k1", "k2").select("shard", *names)
    return ordered.mapInArrow(run, DONE)


def end_digests(ends: DataFrame) -> DataFrame:
    """For each node (``k1``, ``k2``) the SHA-256 of its sorted ``conv_id``, comma-joined.

    Stretches of identifiers are joined where they lie after a sort over all
    tasks; one task per node then only reads those few long pieces.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found: dict[tuple[int, int], list[int]] = {}
            for k1, k2, conv_id in zip(*[c.to_pylist() for c in batch.columns], strict=True):
                found.setdefault((k1, k2), []).append(conv_id)
            rows = [(*node, ids[0], ",".join(map(str, ids))) for node, ids in found.items()]
            yield pa.RecordBatch.from_pylist([dict(zip(("k1", "k2", "first", "ids"), r, strict=True)) for r in rows], pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("first", pa.int64()), ("ids", pa.string())]))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("k1", pa.int64()), ("k2", pa.int64()), ("ends_sha256", pa.string())])
        node = digest = None
        for batch in batches:
            done = []
            for row in batch.to_pylist():
                if (row["k1"], row["k2"]) != node:
                    if node is not None:
                        done.append({"k1": node[0], "k2": node[1], "ends_sha256": digest.hexdigest()})
                    node, digest = (row["k1"], row["k2"]), hashlib.sha256(row["ids"].encode())
                else:
                    digest.update(b"," + row["ids"].encode())
            yield pa.RecordBatch.from_pylist(done, schema)
        if node is not None:
            yield pa.RecordBatch.from_pylist([{"k1": node[0], "k2": node[1], "ends_sha256": digest.hexdigest()}], schema)

    order = ["k1", "k2", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(pieces, "k1 long, k2 long, first long, ids string")
    return joined.repartition("k1", "k2").sortWithinPartitions("k1", "k2", "first").mapInArrow(digests, "k1 long, k2 long, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, shard_convs: int = 100, queue_limit: int = 200_000) -> DataFrame:
    """One row for each distinct sequence of first turns (role and text).

    ``turns`` has ``conv_id``, ``turn``, ``role`` and ``text``, taken as
    :func:`in_order` says; repeated rows are turns of their own.  ``conversations``
    may name further ``conv_id`` that have no turns.  Without conversations there
    are no nodes.  Gives ``conv_id`` (the smallest that begins so), ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` and ``saved_bytes``
    (text bytes that sharing saves) of the subtree, and ``ends_sha256`` of the
    conversations that end here.

    Nodes of more than ``shard_convs`` conversations lie above the shards; the
    number is raised where they could be more than 50,000.  A queue keeps
    ``queue_limit`` messages in memory.
    """
    paths = stored(prefix_paths(turns, conversations), "prefix-paths")
    # Nodes of more than this many rows are fewer than TOP_NODES.
    most = max(shard_convs, paths.count() // TOP_NODES)
    nodes = stored(
        paths.groupBy("k1", "k2").agg(
            *[F.min(c).alias(c) for c in ("depth", "p1", "p2", "conv_id")],
            F.count("*").alias("n_convs"),
            ((F.count("*") - 1) * F.min("n_bytes")).alias("saved"),
            F.lit(0).cast("long").alias("n_leaves"),
            F.lit(0).cast("long").alias("n_children"),
        ),
        "prefix-nodes",
    )
    top = nodes.where((F.col("n_convs") > most) | F.expr(ROOT))
    keys = F.broadcast(top.select("k1", "k2"))
    light = paths.join(keys, ["k1", "k2"], "left_anti")
    # A conversation's first node below the top is the root of its shard.
    roots = light.groupBy("conv_id").agg(F.min_by(F.xxhash64("k1", "k2"), "depth").alias("shard"))
    sharded = nodes.join(keys, ["k1", "k2"], "left_anti").join(roots, "conv_id").repartition("shard")
    below = stored(subtree_totals(sharded, queue_limit), "subtree-totals")

    sums = below.where("parent_conv_id IS NULL").groupBy(F.col("p1").alias("k1"), F.col("p2").alias("k2"))
    sums = sums.agg(F.sum("saved").alias("more"), F.sum("n_leaves").alias("leaves"), F.count("*").alias("children"))
    fed = top.join(sums, ["k1", "k2"], "left").fillna(0, ["more", "leaves", "children"])
    fed = fed.withColumns({"saved": F.col("saved") + F.col("more"), "n_leaves": F.col("leaves"), "n_children": F.col("children"), "shard": F.lit(0)})
    above = subtree_totals(fed.repartition(1), queue_limit)

    owners = F.broadcast(top.select(F.col("k1").alias("p1"), F.col("k2").alias("p2"), F.col("conv_id").alias("owner")))
    linked = below.join(owners, ["p1", "p2"], "left").withColumn("parent_conv_id", F.coalesce("parent_conv_id", "owner")).drop("owner")
    ends = paths.groupBy("conv_id").agg(F.max_by(F.struct("k1", "k2"), "depth").alias("node")).select("conv_id", "node.*")
    out = linked.unionByName(above).join(end_digests(ends), ["k1", "k2"], "left")
    return out.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", F.col("saved").alias("saved_bytes"), F.coalesce("ends_sha256", F.lit(NO_ENDS)).alias("ends_sha256"))
