"""The document table and the way row decisions are applied to it.

Documents have an integer ``doc_id``, a ``text`` and any further columns.
Operators decide on narrow rows, which carry ``row_key`` beside ``doc_id``;
:func:`take_copies` then applies the decisions to the full rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.sources.tables import snapshot


def read_documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written to the cluster's shared scratch folder and read from there.

    Later steps then neither repeat its work nor depend on the executors that
    did it.
    """
    spark = df.sparkSession
    return spark.read.schema(df.schema).parquet(snapshot(df, spark, purpose))


def row_key() -> Column:
    """Tells rows with the same ``doc_id`` apart by their text."""
    return F.xxhash64("text", "doc_id")


def take_copies(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """The rows of ``docs``, each as often as ``decisions`` says.

    ``decisions`` has ``doc_id``, ``row_key`` and ``copies``; rows without a
    positive sum of copies go.  Rows that agree in both keys count as one row
    whose copies add up, and one of them is repeated.
    """
    id_key = F.coalesce("doc_id", F.lit(-(2**63)))
    wanted = (
        decisions.groupBy(id_key.alias("k1"), F.col("row_key").alias("k2"))
        .agg(F.sum("copies").cast("int").alias("copies"))
        .where("copies > 0")
    )
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), id_key.alias("k1"), row_key().alias("k2"))
    once = packed.join(wanted, ["k1", "k2"]).dropDuplicates(["k1", "k2"])
    return once.select("row", F.explode(F.expr("array_repeat(0, copies)"))).select("row.*")
