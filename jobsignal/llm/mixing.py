"""Mixing sources to target weights by balanced sampling (the cube method).

A document's expected copies are its source's target over its words.  Moved along
directions that keep both the expected words and the expected documents of the
source, they become whole numbers one by one, from the longest document to the
shortest; the few short ones that are left are settled together.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.documents import row_key, stored, take_copies

BLOCKS_PER_MERGE = 1000
ORDER = ["size", "shuffled", "doc_id", "row_key"]
LANDING = 10  # documents that the flight may leave open


def source_targets(sizes: dict[str | None, int], weights: tuple[float, ...], most: int) -> dict[str | None, float]:
    """The words each source shall give; together as many as all sources have.

    Sources take the weights in turn, in order of their names with null last.
    None gives over ``most`` times its words; the others share what is left.
    """
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(names)}
    open_, targets, total = set(names), {}, float(sum(sizes.values()))
    while open_:
        share = (total - sum(targets.values())) / sum(weight[s] for s in names if s in open_)
        full = {s for s in names if s in open_ and share * weight[s] > most * sizes[s]}
        if not full:
            return targets | {s: share * weight[s] for s in names if s in open_}
        targets |= {s: most * float(sizes[s]) for s in names if s in full}
        open_ -= full
    return targets


def direction(size: float, others: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """How the copies of others change when a document of ``size`` words gets one more.

    The changes are the least that keep both sums, of words and of documents;
    where the others cannot tell these apart, only words are kept.
    """
    n, words, squares = (counts**2).sum(), (counts * others).sum(), (others**2).sum()
    spread = n * squares - words**2
    if spread > 1e-9 * n * squares:
        slope = (words - n * size) / spread
        return (-1 - slope * words) / n * counts + slope * others
    return -size * others / squares if squares else -counts / n


def make_up(words: float, copies: np.ndarray, sizes: np.ndarray, most: int) -> np.ndarray:
    """``copies`` that give so many ``words`` more, or fewer, each in proportion to its room."""
    room = most - copies if words > 0 else copies
    total = float(room @ sizes)
    return copies + room * np.sign(words) * min(1.0, abs(words) / total) if total else copies


def fly(copies: np.ndarray, sizes: np.ndarray, most: int, rng: np.random.Generator, smaller: tuple[float, float] = (0, 0)) -> np.ndarray:
    """Make expected copies whole, one document after the other.

    ``sizes`` fall, so that a document is settled while smaller ones are open to
    make up for it; they shift between 0 and ``most`` copies and keep the sums of
    words and of documents.  Whether it goes up or down is drawn so that every
    document keeps its mean.  If the others could make up for only one of both,
    that one is taken.  Others that are too few or too small to keep both sums
    keep the words alone.  A few documents at the end stay fractions.

    ``smaller`` has the words and the number of all documents that come after
    these; they take part as one, whose copies need not become whole.
    """
    n, start = len(copies), float(copies[0])
    x, sizes, counts = np.append(copies, start), np.append(sizes, smaller[0]), np.append(np.ones(n), max(1, smaller[1]))
    if not smaller[1]:
        x, sizes, counts = x[:n], sizes[:n], counts[:n]
    wanted, after = float(x @ sizes), np.append(np.cumsum(sizes[::-1])[::-1][1:], 0.0)
    for i in range(n):
        size, low = sizes[i], np.floor(x[i] + 1e-9)
        # How far each choice leaves the rest from what it can give.
        missed = [max(0.0, k * size - wanted, wanted - k * size - most * after[i]) for k in (low, low + 1)]
        one_way, width = abs(missed[0] - missed[1]) > 1e-6 * (1 + size), 8
        while 1e-9 < x[i] - low < 1 - 1e-9:
            rest = slice(i + 1, i + 1 + width)
            open_ = i + 1 + np.flatnonzero((x[rest] > 0) & (x[rest] < most))
            if i + 1 + width < len(x) and sizes[open_].sum() < 8 * size:
                width *= 2
                continue
            if one_way or len(open_) < 2:
                if i < len(x) - LANDING:
                    goal = low + (missed[1] < missed[0] if one_way else rng.random() < x[i] - low)
                    x[i + 1 :] = make_up((x[i] - goal) * size, x[i + 1 :], sizes[i + 1 :], most)
                    x[i] = goal
                break
            step, free = direction(size, sizes[open_], counts[open_]), x[open_]
            with np.errstate(divide="ignore", invalid="ignore"):
                rise = np.where(step > 0, (most - free) / step, np.where(step < 0, -free / step, np.inf)).min()
                fall = np.where(step > 0, free / step, np.where(step < 0, (free - most) / step, np.inf)).min()
            rise, fall = min(low + 1 - x[i], rise), min(x[i] - low, fall)
            go = rise if rng.random() * (rise + fall) < fall else -fall
            x[i] += go
            x[open_] = moved = free + go * step
            x[open_[moved < 1e-9]] = 0
            x[open_[moved > most - 1e-9]] = most
        if not 1e-9 < x[i] - low < 1 - 1e-9:
            x[i] = round(x[i])
        wanted -= x[i] * size
    return x[:n]


def land(p: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The choice whose words, then documents, come nearest to what is expected."""
    choices = (np.arange(2 ** len(p))[:, None] >> np.arange(len(p))) & 1
    words = abs(choices @ sizes - p @ sizes)
    documents = abs(choices.sum(axis=1) - p.sum())
    return choices[np.lexsort((documents, words))[0]]


def settle(frame: pd.DataFrame, most: int, last: bool) -> pd.DataFrame:
    """Decide the documents of a block but for a few; all of them if it is the ``last``."""
    frame = frame.sort_values(ORDER, ascending=False, ignore_index=True)
    sizes, rng = frame["size"].to_numpy(float), np.random.default_rng(abs(int(frame["shuffled"].iloc[0])))
    copies = fly(frame["copies"].to_numpy(float), sizes, most, rng, tuple(frame[["less_words", "less_rows"]].iloc[0].tolist()))
    open_ = np.flatnonzero(copies != np.floor(copies))
    if last and len(open_):
        whole = np.floor(copies[open_])
        copies[open_] = whole + land(copies[open_] - whole, sizes[open_])
    return frame.assign(copies=copies)


def mix_documents(docs: DataFrame, weights: tuple[float, ...] = (1, 2, 3), most: int = 3, block_rows: int = 20_000, seed: int = 0) -> DataFrame:
    """How often the mix takes each row of ``docs``.

    A document's size is its number of words; null and empty texts have none.
    Null sources form one source.  Returns ``doc_id``, ``row_key``, ``size``,
    ``source_size``, ``target`` (words wanted of its source), ``copies`` (at
    most ``most``) and ``taken`` (words that the copies have).  The
    same rows give the same mix, however they are partitioned.  Memory is
    bounded by ``block_rows``, but for the list of sources.
    """
    rows = stored(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            row_key().alias("row_key"),
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
            F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+")).cast("long").alias("size"),
            F.xxhash64(F.lit(seed), "doc_id", "text").alias("shuffled"),
        ),
        "sized-rows",
    )
    # The longest documents of a source that one task can hold are those of more words than its edge.
    sizes = rows.groupBy("source_key", "size").agg(F.count("*").alias("n"))
    longer = F.sum("n").over(Window.partitionBy("source_key").orderBy(F.desc("size")))
    edge = F.max(F.when(F.col("longer") > block_rows, F.col("size"))).over(Window.partitionBy("source_key"))
    less = F.when(F.col("size") <= F.col("edge"), F.col("n")).otherwise(0)
    totals = sizes.withColumn("longer", longer).withColumn("edge", F.coalesce(edge, F.lit(-1))).groupBy("source_key", "edge").agg(
        F.sum(F.col("size") * F.col("n")).alias("words"), F.sum(less * F.col("size")).alias("less_words"), F.sum(less).alias("less_rows")).collect()  # one row per source
    targets = source_targets({r["source_key"][1:] if r["source_key"] else None: r["words"] for r in totals}, weights, most)
    table = [(*r, float(targets[r["source_key"][1:] if r["source_key"] else None]), max(1, -(-r["less_rows"] // block_rows))) for r in totals]
    # Stored, its size is known, and joins need not deal all rows of a source to one task.
    schema = "source_key string, edge long, source_size long, less_words long, less_rows long, target double, blocks long"
    sources = stored(docs.sparkSession.createDataFrame(table, schema), "sources")

    def open_rows(joined: DataFrame, block: Column, words: Column, wanted: Column, *less: Column) -> DataFrame:
        """Rows for :func:`settle`; all of a source expect the same number of copies."""
        copies = F.when(words > 0, F.greatest(F.lit(0.0), F.least(wanted / words, F.lit(float(most))))).otherwise(0.0)
        return joined.select("source_key", block.cast("long").alias("block"), *ORDER, copies.alias("copies"), less[0].alias("less_words"), less[1].alias("less_rows"))

    # They are settled first, against all others as one.
    joined, none = rows.join(sources, "source_key"), F.lit(0).cast("long")
    first = open_rows(joined.where("size > edge"), none, F.col("source_size"), F.col("target"), F.col("less_words"), F.col("less_rows"))
    flown = stored(first.groupBy("source_key").applyInPandas(lambda frame: settle(frame, most, frame["less_rows"].iloc[0] == 0), first.schema), "mixed-rows")
    done = [flown.where("copies = floor(copies)")]
    if any(r["less_rows"] for r in totals):
        given = flown.groupBy("source_key").agg(F.sum(F.col("copies") * F.col("size")).alias("given"))
        rest = joined.where("size <= edge").join(given, "source_key", "left")
        left = open_rows(rest, F.pmod("shuffled", "blocks"), F.col("less_words"), F.col("target") - F.coalesce("given", F.lit(0.0)), none, none)
        left = left.unionByName(flown.where("copies <> floor(copies)").withColumns({"block": none, "less_words": none, "less_rows": none}))
        most_blocks = max(r[-1] for r in table)
        while True:
            last = most_blocks == 1
            # Else a join above that deals rows by source would leave all blocks of a source in one task.
            dealt = left.repartition("source_key", "block").groupBy("source_key", "block")
            settled = stored(dealt.applyInPandas(lambda frame: settle(frame, most, last), left.schema), "mixed-rows")
            done.append(settled if last else settled.where("copies = floor(copies)"))
            if last:
                break
            most_blocks = -(-most_blocks // BLOCKS_PER_MERGE)
            left = settled.where("copies <> floor(copies)").withColumn("block", F.expr(f"block div {BLOCKS_PER_MERGE}"))
    out = reduce(DataFrame.unionByName, done).withColumn("copies", F.col("copies").cast("long"))
    out = out.join(sources.select("source_key", "source_size", "target"), "source_key")
    return out.select("doc_id", "row_key", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as :func:`mix_documents` takes it."""
    return take_copies(docs, mix_documents(docs).select("doc_id", "row_key", "copies"))
