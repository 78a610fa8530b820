"""From raw documents to packed training sequences.

Each stage gets what the one before it kept, writes its result and hands it on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from jobsignal.llm import exact_dedup, jobs, mixing, near_dedup, packing, quality_rules
from jobsignal.llm.documents import read_documents, stored
from jobsignal.llm.encoding import tokenizer_spec
from jobsignal.sources.tables import remove_scratch, scratch_count


def reject_poor_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, learnt from the table ``labels``."""
    return quality_rules.keep_good_documents(docs, jobs.read_labels(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return near_dedup.drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or drop documents until the sources have their target weights."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Places of the documents in training sequences."""
    return packing.pack_documents(docs, tokenizer_spec())


STAGES = [
    ("quality rules", reject_poor_documents),
    ("exact duplicates", drop_copies),
    ("near duplicates", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``.

    An empty table, or one whose documents are all rejected, gives no sequences.
    Only the latest stage's result is kept in scratch storage.
    """
    docs, before = read_documents(spark, sf_dir), scratch_count()
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
        remove_scratch(before, -1)
    return docs
