"""Text quality from how well dictionaries of good and of bad text compress it."""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from jobsignal.llm.quality_rules import labelled_sample

# Texts are compressed in pieces this short, so that the dictionary and not the
# text itself explains them.
PIECE = 256


def pieces(text: str, size: int = PIECE) -> list[bytes]:
    data = text.encode()
    return [data[k : k + size] for k in range(0, len(data), size)]


@lru_cache(maxsize=2)
def compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    return zstandard.ZstdCompressor(level=3, dict_data=zstandard.ZstdCompressionDict(dictionary), write_content_size=False, write_dict_id=False)


def size_difference(text: str, good: bytes, bad: bytes) -> float:
    """How much larger a text gets with the bad dictionary, relative to the smaller size."""
    parts = pieces(text)
    if not parts:
        return 0.0
    sizes = [sum(len(c.compress(p)) for p in parts) for c in (compressor(good), compressor(bad))]
    return (sizes[1] - sizes[0]) / min(sizes)


def build_dictionary(texts: list[str], size: int = 112_640) -> bytes:
    """A zstandard dictionary; from too few texts, their raw content serves."""
    samples = [p for t in texts for p in pieces(t, 2048) if len(p) >= 8]
    try:
        return zstandard.train_dictionary(size, samples).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(samples)[-size:] or b"\n" * 8


def fit_logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept by Newton's method, with a weak pull to zero."""
    rows, w = np.column_stack([x, np.ones(len(x))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(rows @ w, -30, 30)))
        slope = rows.T @ (y - p) - 1e-3 * w
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + 1e-3 * np.eye(2), slope)
        w += step
        if abs(step).max() < 1e-9:
            break
    return float(w[0]), float(w[1])


def fit_quality(docs: DataFrame, labels: DataFrame, limit: int = 8_000) -> tuple[bytes, bytes, float, float]:
    """Both dictionaries and the calibration, from up to ``limit`` labelled documents.

    Half of them build the dictionaries, the score is calibrated on the other
    half; both use whole texts.  Without labels every text gets 0.5.
    """
    chosen = labelled_sample(docs, labels, limit).withColumn("half", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)))
    built = chosen.where("half = 0").select("doc_id", "quality", F.coalesce("text", F.lit("")).alias("text")).toPandas().sort_values("doc_id")
    good, bad = (build_dictionary(built["text"][(built["quality"] > 0) == kind].tolist()) for kind in (True, False))
    rows = chosen.where("half = 1").select("doc_id", "quality", difference(good, bad)("text").alias("x")).toPandas().sort_values("doc_id")
    if rows.empty:
        return good, bad, 0.0, 0.0
    return good, bad, *fit_logistic(rows["x"].to_numpy(float), (rows["quality"] > 0).to_numpy(float))


def difference(good: bytes, bad: bytes):
    @F.pandas_udf(DoubleType())
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series([size_difference(t or "", good, bad) for t in texts], dtype="float64")

    return score


def score_quality(docs: DataFrame, model: tuple[bytes, bytes, float, float]) -> DataFrame:
    """``docs`` with ``score``: the probability that a reader marks the text as good.

    Null and empty texts get the score of a text that both dictionaries
    compress alike.  Only the text is used; a column ``score`` is replaced.
    """
    good, bad, slope, intercept = model
    odds = difference(good, bad)("text") * slope + intercept
    return docs.withColumn("score", 1 / (1 + F.exp(-odds)))
