"""Stored tables, incremental Silver and daily runs on small hand-built inputs."""

import datetime as dt
import json

import pytest
from jobsignal.plans.warehouse import  build_gold, build_silver, gold_long_form
from jobsignal.sources.tables import append_table, complete_writes, few_rows, overwrite_table, read_table


def land(root, source, day, name, records):
    folder = root / f"source={source}" / f"ingestion_date={day}"
    folder.mkdir(parents=True, exist_ok=True)
    (folder / name).write_text("".join(json.dumps(r) + "\n" for r in records))


def rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


def test_tables_grow_by_loads_and_are_replaced_whole(spark, tmp_path):
    root = str(tmp_path)
    spark.range(2).write.parquet(f"{root}/t.parquet")
    assert append_table(spark.range(5, 8).selectExpr("id", "'x' AS new"), root, "t") == 3
    assert rows(read_table(spark, root, "t")) == ["(0, None)", "(1, None)", "(5, 'x')", "(6, 'x')", "(7, 'x')"]
    assert read_table(spark, root, "t", complete_writes(spark, root, "t")).count() == 3
    # A write that never finished has no _SUCCESS file.
    (tmp_path / "t" / "00000009-load-broken").mkdir()
    assert read_table(spark, root, "t").count() == 5
    assert overwrite_table(read_table(spark, root, "t").where("id > 5").select("id"), root, "t") == 2
    assert read_table(spark, root, "t").columns == ["id"] and read_table(spark, root, "t").count() == 2
    assert overwrite_table(spark.createDataFrame([], "a int"), root, "t") == 0
    assert read_table(spark, root, "t").columns == ["a"]


# Made-up postings of both boards.
FIRST_DAY = {"remoteok": [{"id": 1, "position": "Data Engineer", "description": "Spark, SQL"}, {"id": None, "position": "No id"}],
             "arbeitnow": [{"slug": "k", "title": "Koch"}, {"slug": "f", "title": "Frontend Developer", "description": "React"}]}
LATER = {"remoteok": [{"id": "1", "position": "Cook"}, {"id": 2, "position": "Data Analyst", "description": "SQL"}]}


def test_few_rows_need_no_python_process(spark):
    rows = [(dt.date(2026, 1, 2), "a", 1, None), (dt.date(2026, 1, 3), "b", 2, None)]
    df = few_rows(spark, rows, "day date, source string, n long, load string")
    assert [tuple(r) for r in df.collect()] == rows
    assert "LocalTableScan" in df._jdf.queryExecution().executedPlan().toString()
