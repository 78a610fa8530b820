"""Earlier states of postings and Gold, and learning paths, on made-up rows."""

import datetime as dt
import random

from jobsignal.operators.feeds import SIGHTING_COLUMNS
from jobsignal.operators.learning_path import skill_learning_path
from jobsignal.plans import history
from jobsignal.sources.tables import append_table

BRONZE = "id string, position string, description string, ingestion_date date, _bronze_ingested_at timestamp, _source_file string"


def seen(job_id, title, day, load, text="SQL"):
    return (job_id, title, text, dt.date(2026, 3, day), dt.datetime(2026, 3, load, 4), f"f{day}-{load}")


def test_versions_follow_content_and_late_files_correct_them(spark, tmp_path):
    root = str(tmp_path)

    def versions(*rows):
        append_table(spark.createDataFrame(rows, BRONZE), root, "array_sightings")
        history.merge_history(spark, root)
        history.merge_history(spark, root)
        found = history.posting_history(spark, root).orderBy("job_id", "version").collect()
        return [(r.job_id, r.version, r.valid_from.day, r.valid_to and r.valid_to.day, r.title, r.domain) for r in found]

    first = versions(seen("1", "Data Engineer", 2, 2), seen("1", "Data Engineer", 2, 2), seen("1", "Data Engineer", 4, 4), seen("1", "Cook", 6, 6),
                     seen("1", "Data Engineer", 8, 8), seen("2", "Cook", 2, 2), seen(None, "Cook", 2, 2))
    engineer, none = ("Data Engineer", "data engineer"), ("Cook", "other/uncategorized")
    assert first == [("1", 1, 2, 6, *engineer), ("1", 2, 6, 8, *none), ("1", 3, 8, None, *engineer), ("2", 1, 2, None, *none)]
    # A late file shows other content on the 3rd; a second sighting of the 6th changes nothing.
    later = versions(seen("1", "Cook", 3, 9), seen("1", "Data Engineer", 6, 9))
    assert later == [("1", 1, 2, 3, *engineer), ("1", 2, 3, 4, *none), ("1", 3, 4, 6, *engineer), ("1", 4, 6, 8, *none), ("1", 5, 8, None, *engineer), ("2", 1, 2, None, *none)]


def sightings(spark, rows):
    columns = {"source": "'a'", "job_id": "id", "title": "position", "tags": "array('x')", "remote": "true", "posted_at": "_bronze_ingested_at"}
    frame = spark.createDataFrame(rows, BRONZE)
    return frame.selectExpr(*[f"{columns.get(c, c if c in frame.columns else 'CAST(NULL AS string)')} AS {c}" for c in SIGHTING_COLUMNS])


def test_gold_is_kept_as_it_stood(spark, tmp_path):
    rows = [seen("1", "Data Engineer", 2, 2), seen("1", "Cook", 4, 4), seen("2", "Data Engineer", 4, 4, "Kafka"), seen(None, "Cook", 4, 5)]

    def kept(extra):
        table = history.keep_gold_history(spark, sightings(spark, rows + extra), str(tmp_path))
        return sorted((r.load_date.day, r.label, r.skill or "", r["count"]) for r in table.collect() if "domain" in r.table_name)

    one = [(2, "data engineer", "", 1), (2, "data engineer", "SQL", 1)]
    two = [(day, "data engineer", s, n) for day in (4, 5) for s, n in (("", 2), ("Kafka", 1), ("SQL", 1))]
    assert kept([]) == sorted(one + two)
    # A late file shows that posting 1 began as another job: only the new load date tells.
    late = [seen("1", "Cook", 1, 6, "Excel")]
    three = [(6, "data engineer", "", 1), (6, "data engineer", "Kafka", 1), (6, "other/uncategorized", "", 1), (6, "other/uncategorized", "Excel", 1)]
    assert kept(late) == kept(late) == sorted(one + two + three)


def test_learning_path_equals_plain_elimination(spark):
    rng = random.Random(3)
    postings = [(d, rng.sample(["SQL", "Spark", "Kafka", "Excel", "Go", "R", "dbt"], rng.randint(0, 4))) for d in ("x", "y", "z", "other/uncategorized") for _ in range(rng.randint(8, 40))]
    expected = []
    for domain in ("x", "y", "z"):
        own = [set(s) for d, s in postings if d == domain and s]
        left = set().union(*own)
        while left:
            covered = [s for s in own if s <= left]
            fewest = min((sum(k in s for s in covered), sum(k in s for s in own)) for k in left)
            gone = max(k for k in left if (sum(k in s for s in covered), sum(k in s for s in own)) == fewest)
            expected.append((domain, len(left), gone, len(covered)))
            left.remove(gone)
    found = skill_learning_path(spark.createDataFrame(postings, "domain string, skills array<string>"))
    assert sorted(map(tuple, found.collect())) == sorted(expected)
