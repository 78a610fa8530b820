"""Shards that all have the mixture of the whole corpus.

The rows of each source are shuffled and spread evenly over the interval from
0 to 1; read in that order, every stretch of the corpus has the same mixture.
Equal stretches are the shards.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from jobsignal.llm.documents import row_key, stored


def ranked(rows: DataFrame, group: list[str], cell: str, order: list[str | Column], rank: str) -> DataFrame:
    """Adds the rank from 0 of each row of a group, without one task per group.

    ``cell`` cuts a group into ranges of the order.  Rows are numbered inside
    their cell, and short rows with the counts of the cells before it do the rest.
    """
    key = [*group, cell]
    before = Window.partitionBy(*group).orderBy(cell).rowsBetween(Window.unboundedPreceding, -1)
    starts = rows.groupBy(*key).count().withColumn("before", F.coalesce(F.sum("count").over(before), F.lit(0))).drop("count")
    inside = F.row_number().over(Window.partitionBy(*key).orderBy(*order)) - 1
    return rows.withColumn("inside", inside).join(starts, key).withColumn(rank, F.col("inside") + F.col("before")).drop("inside", "before", cell)


def assign_shards(docs: DataFrame, shards: int = 8, seed: int = 0, cell_rows: int = 10_000) -> DataFrame:
    """The shard and the place in it of every row of ``docs``.

    Row counts of shards differ by one at most, and so, nearly, do those of
    each source.  Null sources form one source; null texts are empty; repeated
    rows are placed each.  Returns ``doc_id``, ``row_key``, ``source_key``,
    ``size`` (UTF-8 bytes and 1), ``text_crc32``, ``shard`` and ``slot``.
    ``cell_rows`` is about how many short rows one window sorts.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(
        docs.select(
            "doc_id",
            row_key().alias("row_key"),
            F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("source_key"),
            (F.octet_length(text) + 1).cast("long").alias("size"),
            F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 1).alias("shuffled"),
        ),
        "shuffled-rows",
    )
    total = rows.count()
    bits = max(0, (total // cell_rows).bit_length())
    order = ["shuffled", F.col("doc_id").asc_nulls_last(), "row_key"]
    counts = rows.groupBy("source_key").agg(F.count("*").alias("source_rows"))
    each = ranked(rows.withColumn("cell", F.shiftright("shuffled", 63 - bits)), ["source_key"], "cell", order, "rank")
    # Sources start at different fractions, so that small ones do not all meet in the middle.
    start = F.pmod(F.xxhash64("source_key", F.lit(seed)), F.lit(2**20)) / F.lit(2.0**20)
    spread = each.join(counts, "source_key").withColumn("fraction", (F.col("rank") + start) / F.col("source_rows"))
    spread = spread.withColumn("cell", F.floor(F.col("fraction") * 2**bits)).withColumn("all", F.lit(0))
    placed = ranked(spread, ["all"], "cell", ["fraction", "source_key", *order], "position")
    shard = F.expr(f"({shards} * (position + 1) - 1) div {max(1, total)}")
    placed = placed.withColumn("shard", shard.cast("int"))
    slot = F.col("position") - F.expr(f"shard * {total}L div {shards}")
    return placed.withColumn("slot", slot).select("doc_id", "row_key", "source_key", "size", "text_crc32", "shard", "slot")


def write_shards(docs: DataFrame, path: str, shards: int = 8, seed: int = 0) -> None:
    """Write ``docs`` as one folder for each shard, its rows sorted by their place."""
    id_key = F.coalesce("doc_id", F.lit(-(2**63)))
    placed = assign_shards(docs, shards, seed).select(id_key.alias("k1"), F.col("row_key").alias("k2"), "shard", "slot")
    # Repeated rows share a key; each gets one of its places.
    number = F.row_number().over(Window.partitionBy("k1", "k2").orderBy("shard", "slot"))
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), id_key.alias("k1"), row_key().alias("k2"))
    packed = packed.withColumn("n", F.row_number().over(Window.partitionBy("k1", "k2").orderBy("k1")))
    rows = packed.join(placed.withColumn("n", number), ["k1", "k2", "n"])
    rows.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot").select("row", "shard", "slot").write.partitionBy("shard").parquet(path)
