import re

from pyspark.sql import functions as F

from jobsignal.llm.threshold_sketch import containment, fingerprint, fingerprint_documents, likeness, merged


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()


def test_all_hashes_kept_give_exact_likeness(spark, texts):
    pairs = [(a, b) for a, b in zip(texts, texts[1:] + texts[:1], strict=True)] + [(t, t) for t in texts]
    df = spark.createDataFrame(pairs, "a string, b string").withColumns({"x": fingerprint("a", fraction=1), "y": fingerprint("b", fraction=1)})
    for row in df.select("a", "b", likeness("x", "y").alias("near"), containment("x", "y").alias("part")).collect():
        a, b = shingles(row["a"]), shingles(row["b"])
        assert row["near"] == (len(a & b) / len(a | b) if a | b else 1.0)
        assert row["part"] == (len(a & b) / len(a) if a else None)


def test_threshold_keeps_about_its_share_and_never_nothing(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = df.select("text", fingerprint("text").alias("kept"), fingerprint("text", fraction=1).alias("all")).collect()
    for row in rows:
        below = [h for h in row["all"] if h < 2**60]
        assert row["kept"] == (below or row["all"][:1])
    kept, total = (sum(len(r[c]) for r in rows) for c in ("kept", "all"))
    assert 0.1 < kept / total < 0.15


def test_parts_merge_into_the_whole(spark, texts):
    words = [t for t in texts if t and len(t.split()) > 5]
    df = spark.createDataFrame([(a, b) for a, b in zip(words, words[1:], strict=False)], "a string, b string")
    whole = F.array_sort(F.array_distinct(F.concat(fingerprint("a", fraction=1), fingerprint("b", fraction=1))))
    row = df.select(merged(fingerprint("a"), fingerprint("b")).alias("m"), whole.alias("w")).collect()
    assert all(r["m"] == ([h for h in r["w"] if h < 2**60] or r["w"][:1]) for r in row)


def test_a_passage_is_found_in_a_long_document(spark):
    rows = [("p", " ".join(f"w{k}" for k in range(500, 900))), ("d", " ".join(f"w{k}" for k in range(60_000)))]
    small, large = (r["fingerprint"] for r in fingerprint_documents(spark.createDataFrame(rows, "id string, text string")).orderBy(F.desc("id")).collect())
    assert set(small) <= set(large) and len(small) < len(large) / 50


def test_odd_rows_stay(spark, odd_docs, no_docs):
    found = fingerprint_documents(odd_docs)
    assert found.count() == 5 and found.where("size(fingerprint) = 0 AND n_chars = 0").count() == 1
    assert fingerprint_documents(no_docs).count() == 0


def test_no_python_in_the_plan(docs):
    plan = fingerprint_documents(docs)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
