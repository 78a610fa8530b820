"""Near duplicates by weighted MinHash signatures made of hashed darts.

Every element owns a strip of the plane, as wide as its weight, on which darts
fall at random places that depend on the element alone.  Each dart belongs to
one coordinate of the signature, which keeps its earliest dart.  Two sets agree
in a coordinate with the probability of their weighted Jaccard similarity, and
the darts to throw depend on the signature's length, not on the set's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.documents import row_key, stored, take_copies
from jobsignal.llm.shingles import mix, numbered, shingle_counts
from jobsignal.operators.components import connected_components

# Most darts on a unit square, and the chance of at most so many.
AT_MOST = np.cumsum(np.exp(-1.0) / np.cumprod([1.0, *range(1, 16)]))
NONE = np.uint64(2**64 - 1)
SKETCH_BITS = 4


def uniform(x: np.ndarray) -> np.ndarray:
    return (x >> np.uint64(11)) * 2.0**-53


def throw(strips: np.ndarray, widths: np.ndarray, rows: np.ndarray, first: np.ndarray, last: np.ndarray, size: int, out: np.ndarray) -> None:
    """Throw the darts of the cells ``first`` to ``last`` - 1 of each strip.

    A strip belongs to the signature ``out[row]``; a dart right of its width
    misses.  The value of a dart is its time of arrival, with hashed low bits.
    """
    cells = last - first
    strip = np.repeat(np.arange(len(strips)), cells)
    cell = np.arange(len(strip)) - np.repeat(np.cumsum(cells) - cells, cells) + first[strip]
    seed = mix(strips[strip] + mix(cell.astype(np.uint64)))
    darts = np.searchsorted(AT_MOST, uniform(seed))
    at = np.repeat(np.arange(len(strip)), darts)
    number = np.arange(len(at)) - np.repeat(np.cumsum(darts) - darts, darts)
    dart = mix(seed[at] + number.astype(np.uint64) + np.uint64(1))
    if (widths < 1).any():
        hit = uniform(mix(dart + np.uint64(2))) < widths[strip[at]]
        at, dart = at[hit], dart[hit]
    time = (cell[at] + uniform(dart)).astype(np.float32)
    place = mix(dart + np.uint64(1))
    value = time.view(np.uint32).astype(np.uint64) << np.uint64(32) | place >> np.uint64(32)
    np.minimum.at(out.reshape(-1), rows[strip[at]] * size + (place % np.uint64(size)).astype(np.int64), value)


def dart_signatures(sets: list[np.ndarray], size: int, weights: list[np.ndarray] | None = None) -> np.ndarray:
    """One row of ``size`` values for each set of hashed elements.

    ``weights`` are positive numbers, one for each element; 1 if not given.
    An empty set has no darts, and so the largest value everywhere.
    """
    out = np.full((len(sets), size), NONE)
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    strips = np.concatenate([*sets, np.empty(0, np.uint64)])
    weight = np.ones(len(strips)) if weights is None else np.concatenate([*weights, np.empty(0)])
    total = np.bincount(rows, weight, len(sets))
    # A strip of width 1 for each whole unit of weight, and a narrower last one.
    units = np.ceil(weight).astype(np.int64)
    strip = np.repeat(np.arange(len(strips)), units)
    unit = np.arange(len(strip)) - np.repeat(np.cumsum(units) - units, units)
    strips, widths, rows = mix(strips[strip] + unit.astype(np.uint64)), np.minimum(1.0, weight[strip] - unit), rows[strip]
    # With so many cells about one coordinate in a few signatures stays empty.
    until = np.ceil(size * (np.log(size) + 1) / np.maximum(total, 1e-9)).astype(np.int64)
    done = np.zeros(len(sets), np.int64)
    while len(rows):
        throw(strips, widths, rows, done[rows], until[rows], size, out)
        done, until = until, until * 2
        again = (out == NONE).any(axis=1)[rows]
        strips, widths, rows = strips[again], widths[again], rows[again]
    return out


def band_keys(signatures: np.ndarray, rows_per_band: int) -> np.ndarray:
    """A hash of each band of ``rows_per_band`` values."""
    bands = signatures.reshape(len(signatures), -1, rows_per_band)
    keys = np.broadcast_to(np.arange(bands.shape[1], dtype=np.uint64), bands.shape[:2])
    for j in range(rows_per_band):
        keys = mix(keys + bands[:, :, j])
    return keys.view(np.int64) if keys.flags.c_contiguous else np.ascontiguousarray(keys).view(np.int64)


def sign_documents(docs: DataFrame, width: int, bands: int, rows_per_band: int) -> DataFrame:
    """``doc_id``, ``row_key``, ``shingles`` (a digest of all with their counts), ``n_shingles``, ``bands``
    and ``sketch``: the last four bits of each value of a signature twice as long
    as the bands, first bits first."""
    size = bands * rows_per_band

    def sign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), 128):
                part = batch.iloc[start : start + 128]
                sets, counts = zip(*shingle_counts(part["text"].tolist(), width), strict=True)
                weights = [c.astype(float) for c in counts]
                # The darts of a few texts stay in the processor's cache.
                signatures = np.concatenate([dart_signatures(list(sets[k : k + 16]), 2 * size, weights[k : k + 16]) for k in range(0, len(part), 16)])
                bits = np.zeros((len(part), SKETCH_BITS, -(-2 * size // 64) * 64), bool)
                for k in range(SKETCH_BITS):
                    bits[:, k, : 2 * size] = signatures >> np.uint64(k) & np.uint64(1)
                yield pd.DataFrame({
                    "doc_id": part["doc_id"].astype("Int64").to_numpy(),
                    "row_key": part["row_key"].to_numpy(),
                    "shingles": [hashlib.blake2b(s.tobytes() + c.tobytes(), digest_size=16).digest() for s, c in zip(sets, counts, strict=True)],
                    "n_shingles": [int(c.sum()) for c in counts],
                    "bands": list(band_keys(signatures[:, :size], rows_per_band)),
                    "sketch": list(np.packbits(bits.reshape(len(part), -1), axis=1).view(np.int64)),
                }).astype({"doc_id": "Int64"})

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInPandas(sign, "doc_id long, row_key long, shingles binary, n_shingles long, bands array<long>, sketch array<long>")


def alike(left: str, right: str, similarity: float) -> Column:
    """Whether two sets, arrays of distinct hashes, have at least this Jaccard similarity.

    The common hashes that this takes follow from the sizes, so they are counted only once.
    """
    total = F.size(left) + F.size(right)
    near = F.round(total * similarity / (1 + similarity))
    return F.size(F.array_intersect(left, right)) >= F.when(near / (total - near) >= similarity, near).otherwise(near + 1)


def near_duplicates(docs: DataFrame, similarity: float = 0.8, width: int = 5, bands: int = 36, rows_per_band: int = 7) -> DataFrame:
    """The group of near duplicates of every row of ``docs``.

    Two texts are linked if the weighted Jaccard similarity of their
    ``width``-word shingles is at least ``similarity``; a shingle weighs as much as
    it occurs.  Groups are what links connect.  Texts with fewer words count as one shingle.  Texts without
    words, null ones too, form a group of their own.  Returns ``doc_id``,
    ``row_key``, ``group_id`` (smallest ``doc_id`` of the group), ``copy_id``
    (smallest ``doc_id`` with the same shingles) and ``kept``, true for one row
    of each group.  Rows with a null ``doc_id`` stay only if their group has no
    other.

    Copies are folded before any comparison.  A band with several texts
    compares each with its first one; only texts that this leaves in different
    groups are compared with each other, unless their sketches rule it out.
    With the default bands, a pair at exactly 0.8 is found with probability
    0.9997, and a closer one more surely.
    """
    signed = stored(sign_documents(docs, width, bands, rows_per_band).withColumn("row", F.monotonically_increasing_id()), "signatures")
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    classes = stored(
        signed.groupBy("shingles").agg(F.min(rank).alias("first")).select("shingles", F.col("first.row").alias("row"), F.col("first.doc_id").alias("copy_id")),
        "copies",
    )
    banded = stored(
        signed.join(classes.select("row"), "row").where("n_shingles > 0").select("row", "n_shingles", F.explode("bands").alias("band")),
        "bands",
    )
    heads = banded.groupBy("band").agg(F.min("row").alias("head"), F.count("*").alias("members")).where("members > 1")
    shared = stored(banded.join(heads, "band").select("band", "head", "row", "n_shingles"), "shared-bands")

    def sets(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [numbered(*s).view(np.int64) for s in shingle_counts(batch["text"].tolist(), width)]
            yield pd.DataFrame({"row": batch["row"], "set": found})

    # Only texts that share a band are read again.
    compared = signed.join(shared.select("row").distinct(), "row").select("doc_id", "row_key", "row")
    keyed = docs.select(F.coalesce("doc_id", F.lit(-(2**63))).alias("k1"), row_key().alias("row_key"), F.coalesce("text", F.lit("")).alias("text"))
    texts = keyed.join(compared.withColumn("k1", F.coalesce("doc_id", F.lit(-(2**63)))), ["k1", "row_key"]).select("row", "text")
    elements = stored(texts.mapInPandas(sets, "row long, set array<long>").dropDuplicates(["row"]), "shingle-sets")

    def links(pairs: DataFrame) -> DataFrame:
        left = elements.select(F.col("row").alias("a"), F.col("set").alias("set_a"))
        right = elements.select(F.col("row").alias("b"), F.col("set").alias("set_b"))
        scored = pairs.join(left, "a").join(right, "b")
        return scored.where(alike("set_a", "set_b", similarity)).select(*pairs.columns)

    first = stored(links(shared.where("head != row").select(F.col("head").alias("a"), F.col("row").alias("b")).distinct()), "links")
    groups = connected_components(first, "a", "b")
    placed = shared.join(groups.withColumnRenamed("node", "row"), "row", "left").withColumn("component", F.coalesce("component", "row"))
    apart = placed.groupBy("band").agg(F.min("component").alias("least"), F.max("component").alias("most")).where("least < most")
    open_ = placed.join(apart.select("band"), "band").join(signed.select("row", "bands", "sketch"), "row")
    open_ = stored(open_.select("band", "row", "n_shingles", "component", "head", "bands", "sketch"), "open-bands")
    left, right = open_.alias("l"), open_.alias("r")
    # Most values that differ show in a sketch; four deviations more are let through.
    values, odds = 2 * bands * rows_per_band, (1 - similarity) * (1 - 0.5**SKETCH_BITS)
    most_values = values * odds + 4 * (values * odds * (1 - odds)) ** 0.5
    words = -(-values // 64)
    differ = [" | ".join(f"(l.sketch[{k}] ^ r.sketch[{k}])" for k in range(w, SKETCH_BITS * words, words)) for w in range(words)]
    other_values = " + ".join(f"bit_count({d})" for d in differ)
    rest = left.join(right, F.expr(
        "l.band = r.band AND l.row < r.row AND l.component != r.component AND l.row != l.head"
        f" AND least(l.n_shingles, r.n_shingles) >= {similarity} * greatest(l.n_shingles, r.n_shingles)"
        f" AND {other_values} <= {most_values}"
        " AND filter(l.bands, (x, i) -> x = r.bands[i])[0] = l.band"  # once, in the first band that both share
    )).select(F.col("l.row").alias("a"), F.col("r.row").alias("b"), F.col("l.component").alias("group_a"), F.col("r.component").alias("group_b"))
    # These links join whole groups, so the links within them are not followed again.
    joined = connected_components(links(rest), "group_a", "group_b").select(F.col("node").alias("component"), F.col("component").alias("whole"))

    copies = signed.join(classes.withColumnRenamed("row", "first"), "shingles").select("doc_id", "row_key", "row", "first", "copy_id")
    members = copies.join(groups.select(F.col("node").alias("first"), "component"), "first", "left").withColumn("component", F.coalesce("component", "first"))
    members = members.join(joined, "component", "left").withColumn("component", F.coalesce("whole", "component")).drop("whole")
    members = stored(members, "members")
    kept = members.groupBy("component").agg(F.min(rank).alias("best"))
    return members.join(kept, "component").select("doc_id", "row_key", F.col("best.doc_id").alias("group_id"), "copy_id", (F.col("row") == F.col("best.row")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One whole row of ``docs`` for each group of near duplicates."""
    kept = near_duplicates(docs).where("kept")
    return take_copies(docs, kept.select("doc_id", "row_key", F.lit(1).alias("copies")))
