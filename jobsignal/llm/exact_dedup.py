"""Exact duplicates by a tree merge of sorted digest runs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.documents import row_key, stored, take_copies

# Runs that one merge takes.
FAN_IN = 16


def merge_runs(runs: DataFrame, count: int) -> DataFrame:
    """Merge ``count`` runs into one row per text.

    ``runs`` has ``run`` (from 0), ``digest``, ``n_bytes``, ``keep`` and
    ``rows``.  In each round, every 16 runs become one: each is sorted and
    folded where it lies, then the runs exchange their entries by digest, so
    that many tasks merge a part of all 16.  Entries meet only if digest and
    length agree, and the least identifier stays at every level.
    """
    merged = False
    while not merged or count > 1:
        merged = True
        count = -(-count // FAN_IN)
        node = runs.withColumn("run", F.expr(f"run div {FAN_IN}")).groupBy("run", "digest", "n_bytes")
        runs = node.agg(F.min("keep").alias("keep"), F.sum("rows").alias("rows"))
    return runs.select("digest", "n_bytes", "keep", "rows")


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """One row for each row of ``docs``, with the row that stays for its text.

    Texts are equal if they are identical once each run of white space is one
    space; null counts as empty.  Of equal texts the row with the smallest
    ``doc_id`` stays, one with a null ``doc_id`` only if there is no other; of
    rows that repeat an identifier too, exactly one stays.  Other columns are
    not read.  Gives ``doc_id``, ``keep_id``, ``group_size``, ``kept``,
    ``text_sha256`` and ``row_key``.
    """
    text = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " ")
    rows = stored(
        docs.select("doc_id", "text", text.alias("t")).select(
            "doc_id",
            row_key().alias("row_key"),
            F.sha2("t", 256).alias("digest"),
            F.octet_length("t").alias("n_bytes"),
            F.spark_partition_id().alias("run"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "text-digests",
    )
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row")
    last_run = rows.agg(F.max("run")).first()[0] or 0
    merged = merge_runs(rows.select("run", "digest", "n_bytes", rank.alias("keep"), F.lit(1).cast("long").alias("rows")), last_run + 1)
    return rows.join(merged, ["digest", "n_bytes"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("rows").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.col("digest").alias("text_sha256"),
        "row_key",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`exact_duplicates` keeps, whole."""
    kept = exact_duplicates(docs).where("kept")
    return take_copies(docs, kept.select("doc_id", "row_key", F.lit(1).alias("copies")))
