import base64
import json
import random
import re
import textwrap
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from jobsignal.llm import compression_quality, jobs, quality_rules, secrets
from jobsignal.llm.isolation_forest import IsolationForest

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    words = WORD.findall(text or "")
    windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
    twice = {w for w, n in Counter(windows).items() if n > 1}
    inside = {k + j for k, w in enumerate(windows) if w in twice for j in range(5)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(inside))


def test_rule_counts_match_plain_ones(docs, texts, few_labels):
    rows = quality_rules.apply_rules(docs.select("doc_id", "text"), few_labels).select("doc_id", "verdict.*").collect()
    assert {r.doc_id: tuple(r)[1:6] for r in rows} == {k: plain_counts(t) for k, t in enumerate(texts)}
    for r in rows:
        assert r.base_failed == (r.n_words < 10 or 100 * r.n_repeat_words > 20 * r.n_words)
        assert not (r.base_failed and r.kept)


def test_kept_rows_are_whole(odd_docs, no_docs, few_labels, spark):
    good = odd_docs.withColumn("text", F.lit("a text of ten words or more that nothing is wrong with"))
    none = few_labels.where("false")
    assert quality_rules.keep_good_documents(good, none).collect() == good.collect()
    assert quality_rules.keep_good_documents(odd_docs, few_labels).count() == 0
    assert quality_rules.keep_good_documents(no_docs, few_labels).count() == 0


def test_forest_isolates_outliers():
    rng = np.random.default_rng(0)
    forest = IsolationForest.fit(rng.normal(size=(2000, 3)))
    scores = forest.score(np.array([[0, 0, 0], [6, 0, 0], [6, 6, -6]]))
    assert scores[0] < 0.5 < scores[1] < scores[2]
    assert IsolationForest.fit(np.zeros((3, 2))).score(np.ones((2, 2))).shape == (2,)


def test_held_out_documents_are_judged_well(spark, sf001):
    labels = jobs.read_labels(spark, sf001)
    scored = jobs.quality_scores(spark, sf001).where("held_out").join(labels, "doc_id").toPandas()
    good = scored["quality"] == 1
    ranks = scored["score"].rank()
    area = (ranks[good].sum() - good.sum() * (good.sum() + 1) / 2) / (good.sum() * (~good).sum())
    assert area > 0.9 and scored["score"].between(0, 1).all()
    verdicts = jobs.rule_verdicts(spark, sf001).join(labels, "doc_id").toPandas()
    assert verdicts["kept"][verdicts["quality"] == 1].mean() > 0.95
    assert verdicts["kept"][verdicts["quality"] == 0].mean() < 0.2


def test_scores_without_labels_or_texts(odd_docs, no_docs, few_labels):
    model = compression_quality.fit_quality(odd_docs, few_labels.where("false"))
    assert [r.score for r in compression_quality.score_quality(odd_docs, model).collect()] == [0.5] * 5
    assert compression_quality.score_quality(no_docs, model).count() == 0


# Keys, tokens and passwords here are made up for the test and open nothing.
def der(tag, data):
    size = len(data)
    return bytes([tag, size] if size < 128 else [tag, 0x82, size >> 8, size & 255]) + data


KEY = der(0x30, der(2, b"\0") + der(2, bytes(range(1, 129))) + der(2, b"\1\0\1") + der(4, bytes(90)))


def encoded(data):
    return base64.urlsafe_b64encode(data).decode().rstrip("=")


def test_structure_decides():
    body = base64.b64encode(KEY).decode()
    pem = f"-----BEGIN RSA PRIVATE KEY-----\n{body}\n-----END RSA PRIVATE KEY-----"
    token = ".".join(map(encoded, (json.dumps({"alg": "HS256"}).encode(), b'{"sub": 1}', bytes(32))))
    fake = ".".join(map(encoded, (b'{"none": "HS256"}', b'{"sub": 1}', bytes(32))))

    def kinds(text):
        return [s for _, _, s in secrets.find_secrets(text)]

    assert f"pem:3:{3 + len(pem)}" in kinds("é: " + pem)
    assert kinds(f"é {token}") == [f"signed:2:{2 + len(token)}"]
    assert kinds(fake) == []
    assert kinds(encoded(KEY)) == [f"key:0:{len(encoded(KEY))}"]
    assert f"key:0:{2 * len(KEY)}" in kinds(KEY.hex().upper())
    assert kinds(encoded(KEY[:-1])) == kinds(encoded(bytes(range(200)))) == []


@pytest.mark.parametrize("line_break", ["\n", "\r\n"])
def test_keys_with_escaped_line_breaks(line_break):
    lines = textwrap.wrap(base64.b64encode(KEY).decode(), 64)
    pem = line_break.join(["-----BEGIN PRIVATE KEY-----", *lines, "-----END PRIVATE KEY-----", ""])
    account = json.dumps({"type": "service_account", "private_key": pem})
    for text in [account, json.dumps(account), account.replace("/", "\\/"), f"KEY={pem!r}"]:
        start, end = text.index("-----BEGIN"), text.rindex("-----") + 5
        assert f"pem:{start}:{end}" in [s for _, _, s in secrets.find_secrets(text)]
    broken = account.replace(lines[1], lines[1][:-4])
    assert not any(s.startswith("pem") for _, _, s in secrets.find_secrets(broken))


def test_base_patterns_match_plain_search(spark):
    rng = random.Random(3)
    parts = ["password", "PassWD", "ſecret", "token", "api_key", "apikey", '"', "'", " ", ":", "=", "AKIA", "ABCDEF123456", "0123456789abcdef", "a.b-c/+", "é", "\n"]
    texts = [None, "", *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(2000))]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assign = r"""([Pp][Aa][Ss][Ss][Ww][Oo][Rr][Dd]|[Pp][Aa][Ss][Ss][Ww][Dd]|[Ss][Ee][Cc][Rr][Ee][Tt]|[Tt][Oo][Kk][Ee][Nn]|[Aa][Pp][Ii]_?[Kk][Ee][Yy])["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    for r in secrets.scan_secrets(frame).collect():
        text = texts[r.doc_id] or ""
        spans = [(m.start(), 0, f"assign:{m.start()}:{m.end()}") for m in re.finditer(assign, text) if len(m[2]) >= 8]
        spans += [(m.start(), 1, f"access:{m.start()}:{m.end()}") for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
        spans += [(m.start(), 2, f"hex:{m.start()}:{m.end()}") for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
        assert r.spans == ",".join(s for _, _, s in sorted(spans))
        assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(k == kind for _, k, _ in spans) for kind in range(3))
