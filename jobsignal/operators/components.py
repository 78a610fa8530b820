"""Connected components of a graph given by its edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.sources.tables import snapshot


def _stored(edges: DataFrame) -> DataFrame:
    spark = edges.sparkSession
    return spark.read.schema(edges.schema).parquet(snapshot(edges, spark, "edges"))


def _state(edges: DataFrame) -> tuple:
    # Equal for equal sets of edges.
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its least node) of all nodes with an edge.

    Every round hangs the neighbours of each node on the least of them, first
    the larger ones, then the smaller ones, until only stars are left.  That
    takes few rounds for long chains too; each round is written to shared
    scratch storage.  Self-links and repeated edges are allowed; edges with a
    null end count as none.
    """
    edges = edges.where(F.col(a).isNotNull() & F.col(b).isNotNull())
    edges = _stored(edges.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    loops, edges = edges.where("u = v").select("u"), edges.where("u > v")
    state = None
    while state != (state := _state(edges)) and state[0]:
        both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.least("u", F.min("v")).alias("m"))
        large = both.where("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        # A node itself moves with its least neighbour, the other neighbours move alone.
        small = large.join(lowest, "u").select(F.when(F.col("v") > F.col("m"), F.col("v")).otherwise(F.col("u")).alias("u"), F.col("m").alias("v"))
        edges = _stored(small.distinct())
    leaves = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
    roots = edges.select("v").unionByName(loops.join(edges, "u", "left_anti").select(F.col("u").alias("v"))).distinct()
    return leaves.unionByName(roots.select(F.col("v").alias("node"), F.col("v").alias("component")))
