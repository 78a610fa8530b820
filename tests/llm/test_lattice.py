import math
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from jobsignal.llm import lattice_scoring
from jobsignal.llm.word_lattice import BEGIN, WordLattice, vocabulary_file


@pytest.fixture(scope="module")
def model():
    return vocabulary_file()


def test_a_word_sums_over_all_segmentations():
    weights = {BEGIN: 2, "a": 3, "b": 1, "ab": 4, BEGIN + "a": 5, BEGIN + "aba": 1} | {f"<0x{b:02X}>": 0.01 for b in range(256)}
    total = sum(weights.values())
    scores = {p: math.log(w / total) for p, w in weights.items()}

    def ways(text):
        if not text:
            return 1.0
        one = math.prod(weights[f"<0x{b:02X}>"] / total for b in text[0].encode()) * ways(text[1:])
        return one + sum(w / total * ways(text[len(p) :]) for p, w in weights.items() if p[0] != "<" and text.startswith(p))

    for word in ["a", "ab", "abab", "aba", "é", "xaby", "<0x41>", "<0x61>b"]:
        assert WordLattice(scores).log10_probability(word) == pytest.approx(math.log10(ways(BEGIN + word)))
    assert -math.inf < WordLattice(scores).log10_probability("ab" * 3000) < -1000


@pytest.mark.parametrize("chunk_bytes", [32 << 20, 20_000])
def test_base_scores_match_plain_counts(docs, texts, model, chunk_bytes):
    tokens = [[re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x20\x09-\x0D]+", t or "")] + [None] for t in texts]
    uses = Counter(t for k, own in enumerate(tokens) if k % 3 for t in own)
    n, v = uses.total(), len(uses)
    rows = lattice_scoring.score_texts(docs.withColumn("trains", F.col("doc_id") % 3 != 0), model, chunk_bytes).collect()
    assert len(rows) == len(texts)
    for r in rows:
        own = tokens[r.doc_id]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(uses[t] > 0 for t in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((uses[t] + 1) / (n + v + 1)) for t in own))
        assert r.score < 0


def test_text_scores_sum_over_all_segmentations(spark, model):
    texts = ["the cat <s> and", "<0x41> ab </s>", "Cat", "", "the the é"]
    docs = spark.createDataFrame([(k, t, k < 3) for k, t in enumerate(texts)], "doc_id long, text string, trains boolean")
    used = Counter(w.lower().encode() for t in texts[:3] for w in t.split())
    words = spark.createDataFrame([(bytearray(w), n) for w, n in used.items()], "word binary, n_train long")
    pieces, end = lattice_scoring.piece_scores(words, model, 3)
    assert not {"<s>", "</s>", "<unk>"} & set(pieces)

    def ways(text):
        if not text:
            return 1.0
        total = math.exp(sum(pieces[f"<0x{b:02X}>"] for b in text[0].encode())) * ways(text[1:])
        whole = [text[:k] for k in range(1, len(text) + 1) if text[:k] in pieces and not re.fullmatch("<0x..>", text[:k])]
        return total + sum(math.exp(pieces[p]) * ways(text[len(p) :]) for p in whole)

    for r in lattice_scoring.score_texts(docs, model).collect():
        assert r.score == pytest.approx(end + sum(math.log10(ways(BEGIN + w.lower())) for w in texts[r.doc_id].split()))


def test_odd_tables(odd_docs, no_docs, model):
    assert lattice_scoring.score_texts(no_docs.withColumn("trains", F.lit(True)), model).count() == 0
    rows = lattice_scoring.score_texts(odd_docs.withColumn("trains", F.lit(False)), model).collect()
    assert sorted((str(r.doc_id), r.n_tokens, r.n_known, r.train_tokens) for r in rows) == [("7", 4, 0, 0), ("7", 4, 0, 0), ("8", 1, 0, 0), ("None", 6, 0, 0), ("None", 6, 0, 0)]
