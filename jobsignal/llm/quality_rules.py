"""Quality rules: fixed limits, and an isolation forest on the rules' statistics."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from jobsignal.llm.isolation_forest import IsolationForest
from jobsignal.llm.rule_statistics import rule_statistics

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
COUNT_NAMES = [c.split()[0] for c in COUNTS.split(", ")]


def base_failed(counts: np.ndarray) -> np.ndarray:
    """Fewer than ten words, or over a fifth of them in repeated windows."""
    return (counts[:, 0] < 10) | (100 * counts[:, 4] > 20 * counts[:, 0])


def measure(texts: pd.Series) -> tuple[np.ndarray, np.ndarray]:
    rows = [rule_statistics(t or "") for t in texts]
    return np.array([r[0] for r in rows], np.int64).reshape(-1, 5), np.array([r[1] for r in rows], float).reshape(-1, 6)


def labelled_sample(docs: DataFrame, labels: DataFrame, limit: int) -> DataFrame:
    """``text`` and ``quality`` of up to ``limit`` labelled documents, the same ones in every run."""
    known = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")  # at most ``limit`` short rows


def fit_rules(docs: DataFrame, labels: DataFrame, limit: int = 20_000) -> tuple[IsolationForest, float] | None:
    """A forest grown on good documents, and the score from which a document goes.

    Learns from at most ``limit`` labelled documents that pass the fixed
    limits.  The threshold is the one with the fewest wrong verdicts on them.
    None if no good document is labelled.
    """

    def shares(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts, values = measure(batch["text"])
            passed = ~base_failed(counts)
            rows = batch.loc[passed, ["doc_id", "quality"]]
            yield rows.assign(shares=pd.Series(list(values[passed]), index=rows.index, dtype=object))

    rows = labelled_sample(docs, labels, limit).mapInPandas(shares, "doc_id long, quality long, shares array<double>").toPandas()
    rows = rows.sort_values("doc_id")
    good = rows["quality"].to_numpy() > 0
    if not good.any():
        return None
    values = np.array(rows["shares"].tolist())
    forest = IsolationForest.fit(values[good], rows=2048)
    scores = forest.score(values)
    order = np.argsort(-scores, kind="stable")
    gained = np.append(0, np.cumsum(np.where(good[order], -1, 1)))  # right rejections less wrong ones
    cut = int(gained.argmax())
    if cut == 0:
        return forest, float("inf")
    below = scores[order[cut]] if cut < len(order) else 0.0
    return forest, float(scores[order[cut - 1]] + below) / 2


def apply_rules(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``docs`` with one more column ``verdict``: the five counts, ``base_failed`` and ``kept``.

    A document goes if it fails the fixed limits or the forest finds its
    statistics too odd.  Null and empty texts have no words and go.  Without
    labelled good documents only the fixed limits decide.
    """
    model = fit_rules(docs, labels)

    @F.pandas_udf(f"{COUNTS}, base_failed boolean, kept boolean")
    def verdict(texts: pd.Series) -> pd.DataFrame:
        counts, shares = measure(texts)
        failed = base_failed(counts)
        odd = np.zeros(len(texts), bool) if model is None else model[0].score(shares) >= model[1]
        return pd.DataFrame(counts, columns=COUNT_NAMES).assign(base_failed=failed, kept=~failed & ~odd)

    return docs.withColumn("verdict", verdict("text"))


def keep_good_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs`` that :func:`apply_rules` keeps."""
    packed = docs.select(F.struct(*[docs[f"`{c}`"] for c in docs.columns]).alias("row"), "doc_id", "text")
    return apply_rules(packed, labels).where("verdict.kept").select("row.*")
