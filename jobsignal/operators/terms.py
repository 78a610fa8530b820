"""Dictionary growth: frequent tool-like words the dictionary does not cover.

A word looks like a tool name when it mixes case inside the word (GitHub,
NodeJS), mixes letters and digits (k8s, S3), is a short all-capital acronym
(ERP, CRM), carries a technology suffix (ASP.NET, Next.js) or ends in ``#``
or ``+``.  Words that the dictionary's own rules already recognise are
dropped; the rest are counted by the postings that mention them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.functions import rules
from jobsignal.functions.text import matching_text
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Vocabulary

WORD = r"[A-Za-z][A-Za-z0-9]*(?:[.][A-Za-z0-9]+)*[#+]{0,2}"
TOOL_LIKE = (
    r"^(?:[A-Za-z]*[a-z][A-Z][A-Za-z0-9]*"  # inner capital: GitHub, NodeJS
    r"|[A-Za-z]+[0-9][A-Za-z0-9]*"  # letters then digits: k8s, S3, Vue3
    r"|[A-Z]{2,%d}"  # acronym: ERP, CRM
    r"|[A-Za-z0-9]+(?:\.[A-Za-z0-9]+)+"  # dotted: ASP.NET, Next.js
    r"|[A-Za-z]+[#+]{1,2})$"  # F#, C++
)


def unknown_term_candidates(labelled: DataFrame, min_postings: int = 2, longest_acronym: int = 6,
                            vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """(term, posting_count, sources, domains) for tool-like words not
    covered by the dictionary, mentioned by at least ``min_postings``.
    Words all in capitals count up to ``longest_acronym`` letters."""
    text = matching_text(F.col("title"), F.col("description_clean"), F.col("tags"), vocab.invisible_chars)
    words = labelled.select(
        "source", "job_id", "domain",
        F.array_distinct(F.regexp_extract_all(text, F.lit(WORD), 0)).alias("w"),
    )
    # explode_outer with a null filter: a plain explode would make Catalyst
    # add an inferred filter that extracts the words a second time.
    mentions = words.select("source", "job_id", "domain", F.explode_outer("w").alias("term")).where(
        F.col("term").isNotNull() & F.col("term").rlike(TOOL_LIKE % longest_acronym))
    counts = mentions.groupBy("term").agg(
        F.count("*").alias("posting_count"),
        # Few feeds and domains exist, so sets are small; distinct counts would copy every mention.
        F.size(F.collect_set("source")).alias("sources"),
        F.size(F.collect_set("domain")).alias("domains"),
    ).where(F.col("posting_count") >= min_postings)
    # The dictionary check runs once per distinct term, not per mention.
    covered = F.size(rules.skill_array(F.col("term"), vocab)) > 0
    return counts.where(~covered)
