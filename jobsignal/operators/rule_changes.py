"""What a proposed rule change would do to the labels, before it goes live."""

from __future__ import annotations

import re
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.operators.feeds import KEY_COLUMNS
from jobsignal.operators.labels import with_labels
from jobsignal.vocabulary import DEFAULT_VOCABULARY, Cascade, Vocabulary

# Terms under discussion, by label.
PROPOSED_TERMS = {
    "full-stack": ("software engineer", "programmierer"),
    "IT Support & Infrastructure": ("solutions engineer", "technical specialist"),
}


def _whole_words(term: str) -> str:
    return r"\b" + re.sub(r"([^\w\s])", r"\\\1", term) + r"\b"


def with_terms(vocab: Vocabulary, terms: dict[str, tuple[str, ...]]) -> Vocabulary:
    """The rules with more title and tag terms for some labels; an unknown label is an error."""
    unknown = set(terms) - set(vocab.domain.labels) - set(vocab.broad_field.labels)
    if unknown:
        raise ValueError(f"no such labels: {sorted(unknown)}")

    def extended(cascade: Cascade) -> Cascade:
        return replace(cascade, rules=tuple(
            replace(r, patterns=(*r.patterns, *map(_whole_words, terms.get(r.label, ())))) for r in cascade.rules))

    return replace(vocab, domain=extended(vocab.domain), broad_field=extended(vocab.broad_field))


def relabelled(labelled: DataFrame, terms: dict[str, tuple[str, ...]] = PROPOSED_TERMS,
               vocab: Vocabulary = DEFAULT_VOCABULARY) -> DataFrame:
    """Old and new label of each posting, one row per label kind."""
    old = labelled.select(*KEY_COLUMNS, "title", "tags", "skills", F.col("domain").alias("old_domain"),
                          F.col("broad_field").alias("old_field"))
    new = with_labels(old, with_terms(vocab, terms))
    kinds = F.array(*[
        F.struct(F.lit(kind).alias("label_kind"), F.col(before).alias("old_label"), F.col(kind).alias("new_label"))
        for kind, before in (("domain", "old_domain"), ("broad_field", "old_field"))])
    return new.select(*KEY_COLUMNS, "title", F.inline(kinds))


def rule_change_impact(relabelled_postings: DataFrame) -> DataFrame:
    """Postings per old and new label; those that keep theirs count too."""
    return relabelled_postings.groupBy("label_kind", "old_label", "new_label").agg(F.count("*").alias("postings"))
