"""Packing documents into training sequences of a fixed number of tokens.

Documents longer than a sequence are cut; what is left of them and all shorter
ones are packed by best-fit decreasing.  A lower bound tells each group of
pieces whether its packing can be beaten; groups that may be improved exchange
their loosely filled sequences with each other and pack those again.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.documents import stored
from jobsignal.llm.encoding import IDS, encode, unit_ids

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


def cut_documents(docs: DataFrame, spec: str, end_id: int, capacity: int) -> DataFrame:
    """Pieces of at most ``capacity`` tokens; all but a document's first one are full."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        units, end = unit_ids(spec), np.array([end_id], dtype=IDS).tobytes()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].tolist(), batch["text"], strict=True):
                data = encode(text, units) + end
                total, start = len(data) // IDS.itemsize, 0
                length = total % capacity or capacity
                for piece in range(-(-total // capacity)):
                    crc = zlib.crc32(data[start * IDS.itemsize : (start + length) * IDS.itemsize])
                    rows.append((doc_id, piece, start, length, crc))
                    start, length = start + length, capacity
            out = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield out.astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(cut, PIECES)


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A number of sequences that no packing of ``lengths`` can go below.

    The largest of the sums under dual feasible functions: one counts pieces
    over ``capacity - e`` as full and drops those under ``e``; the other rounds
    pieces down to multiples of a k-th of the capacity.
    """
    sizes = np.arange(capacity + 1)
    counts = np.bincount(lengths, minlength=capacity + 1)
    best = -(-int(counts @ sizes) // capacity)
    for e in range(1, capacity // 2 + 1):
        kept = int(counts[e : capacity - e + 1] @ sizes[e : capacity - e + 1])
        best = max(best, int(counts[capacity - e + 1 :].sum()) + -(-kept // capacity))
    for k in range(1, 21):
        parts = (k + 1) * sizes
        exact = parts % capacity == 0
        # In units of 1 / (k * capacity), so that the sum is exact.
        worth = np.where(exact, sizes * k, parts // capacity * capacity)
        best = max(best, -(-int(counts @ worth) // (k * capacity)))
    return best


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of each piece, and the free places of each sequence."""
    order = np.argsort(-lengths, kind="stable")
    bins, offsets = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    free: list[int] = []
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms = 0  # bit r is set if a sequence has r free places
    for item, length in zip(order.tolist(), lengths[order].tolist(), strict=True):
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            target = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, target = capacity, len(free)
            free.append(capacity)
        bins[item], offsets[item] = target, capacity - room
        free[target] = room - length
        with_room[room - length].append(target)
        rooms |= 1 << (room - length)
    return bins, offsets, np.array(free, np.int64)


def pack_group(frame: pd.DataFrame, capacity: int) -> pd.DataFrame:
    """Pack one group and mark what it should exchange with other groups.

    The emptiest sequences are left ``open``, until their free places would hold
    one sequence more than the packing lies above its lower bound.  What a group
    hands on thus follows its gap, not its size, and so few rounds are needed
    however many groups there are.
    """
    frame = frame.sort_values("uid", ignore_index=True)
    lengths = frame["length"].to_numpy()
    bins, offsets, free = best_fit_decreasing(lengths, capacity)
    emptiest, open_ = np.argsort(-free, kind="stable"), np.zeros(len(free), bool)
    room = capacity * (len(free) - fewest_sequences(lengths, capacity) + 1)
    open_[emptiest[: np.searchsorted(np.cumsum(free[emptiest]), room) + 1]] = True
    open_ &= free > 0
    return frame.assign(sequence=bins, offset=offsets, open=open_[bins])


def pack_pieces(pieces: DataFrame, capacity: int, group_size: int) -> DataFrame:
    """Places for ``pieces`` (``uid``, ``length``): adds ``sequence_id`` and ``offset``.

    Each round deals the pieces of open sequences into new groups, until one
    group holds them all or a round saves no sequence.
    """
    schema = "grp long, uid long, length long, sequence long, offset long, open boolean"
    left, size, sequences, groups, rounds = pieces, pieces.count(), math.inf, math.inf, []
    while size or not rounds:
        count = max(1, -(-size // group_size))
        keyed = left.select(F.pmod(F.xxhash64("uid", F.lit(len(rounds))), F.lit(count)).alias("grp"), "uid", "length")
        packed = keyed.groupBy("grp").applyInPandas(lambda frame: pack_group(frame, capacity), schema)
        number = F.lit(len(rounds)) * F.lit(2**51) + F.col("grp") * F.lit(2**24) + F.col("sequence")
        packed = stored(packed.withColumn("sequence_id", number), "packed-pieces")
        first = F.col("offset") == 0  # one piece of each sequence
        now, size, still_open = packed.agg(F.count_if(first), F.count_if("open"), F.count_if(first & F.col("open"))).first()
        if now > sequences or now == sequences and count >= groups:
            rounds.append(left.select("uid", "sequence_id", "offset"))  # nothing saved: the packing before holds
            break
        rounds.append((packed if count == 1 else packed.where("not open")).select("uid", "sequence_id", "offset"))
        if count == 1:
            break
        left, sequences, groups = packed.where("open"), still_open, count
    out = rounds[0]
    for more in rounds[1:]:
        out = out.unionByName(more)
    return out


def pack_documents(docs: DataFrame, spec: str, end_id: int = 2, capacity: int = 1024, group_size: int = 50_000) -> DataFrame:
    """Pack all ``docs`` into few sequences of at most ``capacity`` tokens.

    Null and empty texts consist of ``end_id`` alone; repeated rows are packed
    each.  Returns one row per piece: ``doc_id``, ``piece``, ``start``,
    ``length``, ``ids_crc32``, ``sequence_id`` and ``offset``.  ``group_size``
    bounds the pieces that one task packs at a time, up to what hashing them
    into groups varies.
    """
    pieces = stored(cut_documents(docs, spec, end_id, capacity).withColumn("uid", F.monotonically_increasing_id()), "pieces")
    full = pieces.where(F.col("length") == capacity).select("*", (-F.col("uid") - 1).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    short = pieces.where(F.col("length") < capacity)
    placed = short.join(pack_pieces(short.select("uid", "length"), capacity, group_size), "uid")
    return full.unionByName(placed).drop("uid")
