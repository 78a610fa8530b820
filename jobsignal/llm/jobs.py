"""Corpus jobs: each takes the session and the folder of the tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobsignal.llm import compression_quality, exact_dedup, lattice_scoring, mixing, near_dedup, packing, quality_rules, secrets, sharding, token_files
from jobsignal.llm.documents import read_documents
from jobsignal.llm.encoding import tokenizer_spec
from jobsignal.llm.word_lattice import vocabulary_file


def read_labels(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/labels.parquet")


def fold(folds: int) -> Column:
    """A fixed fold of each document; null identifiers hash as empty text."""
    return F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit(""))) % folds


def exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The row that stays for each document's text."""
    return exact_dedup.exact_duplicates(read_documents(spark, root)).drop("row_key")


def token_round_trip(spark: SparkSession, root: str) -> DataFrame:
    """Token ids of all documents, written to seekable files and read back."""
    return token_files.token_file_round_trip(read_documents(spark, root), tokenizer_spec())


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores; a fifth of the documents is held out from learning."""
    docs, held_out = read_documents(spark, root).select("doc_id", "text"), fold(5) == 0
    model = compression_quality.fit_quality(docs, read_labels(spark, root).where(~held_out))
    scored = compression_quality.score_quality(docs, model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """Places of all documents in training sequences of 1024 tokens."""
    return packing.pack_documents(read_documents(spark, root), tokenizer_spec())


def shards(spark: SparkSession, root: str) -> DataFrame:
    """Eight shards with the corpus' mixture and equal numbers of rows."""
    placed = sharding.assign_shards(read_documents(spark, root))
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def secret_spans(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in all documents."""
    return secrets.scan_secrets(read_documents(spark, root))


def rule_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Rule statistics of all documents and whether they stay."""
    docs = read_documents(spark, root).select("doc_id", "text")
    return quality_rules.apply_rules(docs, read_labels(spark, root)).select("doc_id", "verdict.*")


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of each document."""
    return mixing.mix_documents(read_documents(spark, root)).drop("row_key", "copies")


def text_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores; a seventh of the documents is held out from learning."""
    docs = read_documents(spark, root).select("doc_id", "text", (fold(7) != 2).alias("trains"))
    return lattice_scoring.score_texts(docs, vocabulary_file()).withColumn("held_out", ~F.col("trains")).drop("trains")


def near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """The group of near duplicates of each document."""
    return near_dedup.near_duplicates(read_documents(spark, root)).drop("row_key")
