"""Language-model scores of texts: subword pieces weigh all segmentations.

Pieces never cross words, so a text's probability is the product of its words'.
Each distinct word of the corpus is scored once.  Texts are read in chunks that
keep their words in a dictionary of their own; only the dictionaries meet the
word table, and the values come back to the chunk's documents.
"""

from __future__ import annotations

import math
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from jobsignal.llm.documents import stored
from jobsignal.llm.word_lattice import WordLattice, vocabulary

CHUNKS = "chunk string, doc_id long, trains boolean, n_words long, slots binary, counts binary, slot int, word binary, n_train long"
NAMES = [c.split()[0] for c in CHUNKS.split(", ")]
SCORES = "doc_id long, trains boolean, n_tokens long, n_known long, base_score double, score double"


def chunk_words(docs: DataFrame, chunk_bytes: int) -> DataFrame:
    """Two kinds of rows: for each document the slots of its words and how often
    each occurs, and for each slot of a chunk its word and uses in training."""

    def flush(rows: list, slots: dict[bytes, int], uses: Counter) -> Iterator[pd.DataFrame]:
        name = uuid.uuid4().hex
        yield pd.DataFrame(rows, columns=NAMES[1:6]).assign(chunk=name, slot=None, word=None, n_train=None)[NAMES].astype({"doc_id": "Int64", "slot": "Int32", "n_train": "Int64"})
        words = pd.DataFrame({"slot": range(len(slots)), "word": list(slots), "n_train": [uses[k] for k in range(len(slots))]})
        for k in range(0, len(words), 50_000):
            part = words.iloc[k : k + 50_000]
            empty = {"doc_id": pd.array([None] * len(part), "Int64"), "trains": None, "n_words": pd.array([None] * len(part), "Int64"), "slots": None, "counts": None}
            yield part.assign(chunk=name, **empty)[NAMES]

    def chunks(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows, slots, uses, size = [], {}, Counter(), 0
        for batch in batches:
            for doc_id, trains, text in zip(batch["doc_id"].tolist(), batch["trains"], batch["text"], strict=True):
                data = text.encode().lower()  # of bytes, only A to Z
                words = Counter(data.split())
                own = np.array([slots.setdefault(w, len(slots)) for w in words], np.uint32)
                counts = np.array(list(words.values()), np.uint32)
                if trains:
                    uses.update(dict(zip(own.tolist(), words.values())))
                order = np.argsort(own)
                gaps = np.diff(own[order], prepend=np.uint32(0))
                rows.append((doc_id, trains, words.total(), zlib.compress(gaps.tobytes(), 1), zlib.compress(counts[order].tobytes(), 1)))
                size += len(data)
                if size >= chunk_bytes:
                    yield from flush(rows, slots, uses)
                    rows, slots, uses, size = [], {}, Counter(), 0
        if rows:
            yield from flush(rows, slots, uses)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "trains", F.coalesce("text", F.lit("")).alias("text")).mapInPandas(chunks, CHUNKS)


def piece_scores(words: DataFrame, model: bytes, documents: int) -> tuple[dict[str, float], float]:
    """Log probabilities of all pieces and of a text's end.

    The pieces come from the existing vocabulary; how probable they are is
    counted over the training words, each as the vocabulary's own segmentation
    writes it, with one more use for each piece.
    """

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pieces = sentencepiece.SentencePieceProcessor(model_proto=model)
        totals = np.zeros(pieces.get_piece_size())
        for batch in batches:
            ids = pieces.encode([w.decode() for w in batch["word"]], num_threads=1)
            uses = np.repeat(batch["n_train"].to_numpy(float), [len(i) for i in ids])
            totals += np.bincount(np.concatenate([np.array(i, int) for i in ids]), uses, len(totals))
        yield pd.DataFrame({"piece": np.arange(len(totals)), "uses": totals})

    names = vocabulary(model)
    uses = np.ones(len(names))
    for piece, n in words.where("n_train > 0").mapInPandas(count, "piece int, uses double").groupBy("piece").agg(F.sum("uses")).collect():  # one row per piece
        uses[piece] += n
    total = math.log(uses.sum() + documents + 1)
    return {p: math.log(n) - total for p, n in zip(names, uses.tolist(), strict=True) if p is not None}, (math.log(documents + 1) - total) / math.log(10)


@lru_cache(maxsize=1)
def lattice(scores: tuple[tuple[str, float], ...]) -> WordLattice:
    return WordLattice(dict(scores))


def score_texts(docs: DataFrame, model: bytes, chunk_bytes: int = 32 << 20) -> DataFrame:
    """Scores of every row of ``docs``, learnt from those whose ``trains`` is true.

    A to Z are lower-cased.  A text is its words and one end; null counts as
    empty, so only the end is left.  Returns ``doc_id``, ``trains``,
    ``n_tokens``, ``n_known`` (tokens that training has), ``base_score`` (sum
    of log10 of the tokens' add-one shares), ``score`` (log10 of the text's
    probability over all segmentations into pieces) and ``train_tokens``.
    ``chunk_bytes`` bounds the text whose words one task holds.
    """
    chunks = stored(chunk_words(docs, chunk_bytes), "word-chunks")
    texts, slots = chunks.where("slot IS NULL"), chunks.where("slot IS NOT NULL").select("chunk", "slot", "word", "n_train")
    words = stored(slots.groupBy("word").agg(F.sum("n_train").alias("n_train")), "words")
    trained, tokens, distinct = texts.where("trains").count(), *words.agg(F.coalesce(F.sum("n_train"), F.lit(0)), F.count_if(F.col("n_train") > 0)).first()
    total, room = tokens + trained, tokens + trained + distinct + (trained > 0) + 1
    pieces, end = piece_scores(words, model, trained)
    known = tuple(pieces.items())

    @F.pandas_udf(DoubleType())
    def probability(column: pd.Series) -> pd.Series:
        score = lattice(known).log10_probability
        return pd.Series([score(w.decode()) for w in column], dtype="float64")

    scored = stored(words.withColumn("score", probability("word")), "scored-words")
    values = slots.select("chunk", "slot", "word").join(scored, "word").select(F.col("chunk").alias("of_chunk"), "slot", "n_train", "score")

    def gather(texts: pd.DataFrame, values: pd.DataFrame) -> pd.DataFrame:
        values = values.sort_values("slot")
        uses, scores = values["n_train"].to_numpy(), values["score"].to_numpy()
        shares, rows = np.log10((uses + 1) / room), []
        for row in texts.itertuples():
            own = np.cumsum(np.frombuffer(zlib.decompress(row.slots), np.uint32))
            counts = np.frombuffer(zlib.decompress(row.counts), np.uint32).astype(np.int64)
            base = float(counts @ shares[own]) + math.log10((trained + 1) / room)
            rows.append((row.doc_id, row.trains, row.n_words + 1, int(counts[uses[own] > 0].sum()) + (trained > 0), base, float(counts @ scores[own]) + end))
        return pd.DataFrame(rows, columns=[c.split()[0] for c in SCORES.split(", ")]).astype({"doc_id": "Int64"})

    # As many tasks as chunks, so that a task holds about one however many there are.
    tasks = max(1, chunks.select("chunk").distinct().count())
    short = texts.select("chunk", "doc_id", "trains", "n_words", "slots", "counts").repartition(tasks, "chunk")
    values = values.repartition(tasks, "of_chunk")
    out = short.groupBy("chunk").cogroup(values.groupBy("of_chunk")).applyInPandas(gather, SCORES)
    return out.withColumn("train_tokens", F.lit(total).cast("long"))
