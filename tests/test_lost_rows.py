"""Inputs that must not cost any rows: odd JSON, and feeds that load out of order."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from jobsignal.functions.parsing import epoch_to_timestamp, parse_tags


@pytest.mark.parametrize(("text", "tags"), [
    ('["a", 1, null]', ["a", "1", None]), ("[]", []), (' ["a"] ', ["a"]),
    ("['a']", None), ('["a"] x', None), ('["a"]["b"]', None), ('["a"],["b"]', None), ('["a"', None), ('{"a": 1}', None), ("", None), (None, None),
])
def test_tags_are_exactly_one_array(spark, text, tags):
    assert spark.createDataFrame([(text,)], "t string").select(parse_tags(F.col("t"))).first()[0] == tags


def test_epochs_are_digits_only(spark):
    frame = spark.createDataFrame([("123\n",), ("\t123",), (" 123 ",)], "t string")
    assert [r[0] is None for r in frame.select(epoch_to_timestamp(F.col("t"))).collect()] == [True, True, False]
