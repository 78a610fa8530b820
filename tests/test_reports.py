"""Invariants of the count tables and reports, and brute-force checks of the
near-duplicate, quality and review jobs."""

from __future__ import annotations

import itertools
import json
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from jobsignal.plans import jobs


def test_overview_orders(spark, sf001):
    d = jobs.domain_overview_order(spark, sf001).orderBy("position").collect()
    listed = [x for x in ("data engineer", "data analyst", "frontend", "backend", "full-stack", "mobile")]
    assert [r.domain for r in d] == [x for x in listed if x in {r.domain for r in d}]
    assert [r.position for r in d] == list(range(1, len(d) + 1))
    f = jobs.field_overview_order(spark, sf001).orderBy("position").collect()
    assert [(-r.posting_count, r.broad_field) for r in f] == sorted((-r.posting_count, r.broad_field) for r in f)
    h = jobs.headline_metrics(spark, sf001).first()
    assert (h.skill_count, h.domain_count, h.field_count) == (65, 6, len(f))
    assert h.field_total_postings == sum(r.posting_count for r in f)


def test_near_duplicates_match_all_pairs(spark, sf001):
    posts = jobs.cleaned_postings(spark, sf001).select("source", "job_id", "description_clean").collect()
    sets = {}
    for p in posts:
        w = re.findall(r"[^\W_]+", (p.description_clean or "").lower())
        if len(w) >= 5:
            sets[(p.source, p.job_id)] = {" ".join(w[i:i + 5]) for i in range(len(w) - 4)}
    keys = sorted(sets)
    count = dict.fromkeys(keys, 0)
    parent = {k: k for k in keys}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in itertools.combinations(keys, 2):
        i = len(sets[a] & sets[b])
        if i * 5 >= 4 * (len(sets[a]) + len(sets[b]) - i):
            count[a] += 1
            count[b] += 1
            ra, rb = find(a), find(b)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    got = {(r.source, r.job_id): r.near_duplicates for r in jobs.near_duplicate_postings(spark, sf001).collect()}
    assert got == count
    groups = defaultdict(list)
    for k in keys:
        groups[find(k)].append(k)
    expected = {m: (*min(ms), len(ms)) for ms in groups.values() if len(ms) > 1 for m in ms}
    got_groups = {(r.source, r.job_id): (r.group_source, r.group_job_id, r.group_size)
                  for r in jobs.duplicate_posting_groups(spark, sf001).collect()}
    assert got_groups == expected


def test_validate_bronze_matches_python(spark, sf001):
    got = {(r.source, r.check_name): r.row_count for r in jobs.validate_bronze(spark, sf001).collect()}
    assert len(got) == 18
    rows = spark.read.parquet(f"{sf001}/paged_sightings.parquet").collect()
    expected = Counter()
    for r in rows:
        i = r.slug
        if i is None:
            expected["null_id"] += 1
        elif i.strip() == "":
            expected["blank_id"] += 1
        elif i.strip() != i:
            expected["padded_id"] += 1
        if r.title is None:
            expected["null_title"] += 1
        if not r.description:
            expected["null_description"] += 1
        if r.tags is not None:
            try:
                ok = isinstance(json.loads(r.tags), list)
            except ValueError:
                ok = False
            expected["bad_tags"] += not ok
        if r.created_at is not None and not re.fullmatch(r" *-?[0-9]+ *", r.created_at):
            expected["bad_epoch"] += 1
        if (r._bronze_ingested_at.date() - r.ingestion_date).days > 1:
            expected["late_load"] += 1
    copies = Counter(tuple(r) for r in rows)
    expected["repeated_row"] = sum(c - 1 for c in copies.values())
    for check in ("null_id", "blank_id", "padded_id", "null_title", "null_description", "bad_tags",
                  "bad_epoch", "late_load", "repeated_row"):
        assert got[("arbeitnow", check)] == expected[check], check


def test_review_consensus_and_accuracy(spark, sf001):
    reviews = spark.read.parquet(f"{sf001}/reviewed_labels.parquet").collect()
    by_key = defaultdict(list)
    for r in reviews:
        by_key[(r.source, r.job_id)].append(r)

    def norm(x):
        return x.strip().lower() if x is not None else None

    def majority(vals):
        c = Counter(v for v in vals if v is not None)
        if not c:
            return None
        top = c.most_common()
        return top[0][0] if len(top) == 1 or top[0][1] > top[1][1] else None

    got = {(r.source, r.job_id): r for r in jobs.review_consensus(spark, sf001).collect()}
    assert set(got) == set(by_key)
    for k, rs in by_key.items():
        d = [norm(r.domain) for r in rs]
        b = [norm(r.broad_field) for r in rs]
        assert got[k].reviews == len(rs)
        assert got[k].domain == majority(d)
        assert got[k].broad_field == majority(b)
        assert got[k].agreed == (len({x for x in d if x}) <= 1 and len({x for x in b if x}) <= 1)
    acc = jobs.rule_accuracy(spark, sf001).collect()
    for r in acc:
        assert r.agreed <= min(r.reviewed, r.predicted)
        if r.predicted:
            assert abs(r.precision - r.agreed / r.predicted) < 1e-12


def test_added_feed_and_weekly_views(spark, sf001):
    by_feed = jobs.skill_demand_by_feed(spark, sf001)
    by_domain = {(r.domain, r.skill): r.mention_count for r in jobs.skill_demand_by_domain(spark, sf001).collect()}
    summed = by_feed.groupBy("domain", "skill").agg(F.sum("mention_count").alias("n")).collect()
    assert {(r.domain, r.skill): r.n for r in summed} == by_domain
    assert by_feed.where((F.col("share") <= 0) | (F.col("share") > 1)).count() == 0
    weekly = jobs.weekly_label_share(spark, sf001)
    sums = weekly.groupBy("week_start", "label_kind").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r.s - 1.0) < 1e-9 for r in sums)
    total = weekly.where(F.col("label_kind") == "domain").agg(F.sum("postings")).first()[0]
    assert total == jobs.cleaned_postings(spark, sf001).count()


def test_sql_views_answer_the_headline_question(spark, sf001):
    from jobsignal.plans.views import register_views

    names = register_views(spark, sf001)
    assert {"cleaned_postings", "skill_demand_by_domain", "array_sightings"} <= set(names)
    sql = """
        SELECT domain, skill, mention_count, rank FROM (
            SELECT domain, skill, mention_count,
                   row_number() OVER (PARTITION BY domain ORDER BY mention_count DESC, skill) AS rank
            FROM skill_demand_by_domain WHERE domain <> 'other/uncategorized')
        WHERE rank <= 5
    """
    got = sorted(tuple(r) for r in spark.sql(sql).collect())
    expected = sorted(tuple(r) for r in jobs.top_five_skills_per_domain(spark, sf001).collect())
    assert got == expected
    n = spark.sql("SELECT count(*) FROM cleaned_postings").first()[0]
    assert n == jobs.cleaned_postings(spark, sf001).count()
