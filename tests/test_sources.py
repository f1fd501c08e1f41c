"""Text readers and writers: round trips, irregular lines and error modes."""

from __future__ import annotations

import os

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import types as T

from kithweave.operators import graph
from kithweave.sources import text


def write_lines(folder: str, name: str, lines: list[str]) -> str:
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    return path


def test_adjacency_lines(spark, scratch):
    # Irregular adjacency lines made up for the test.
    path = write_lines(scratch, "adj.txt", ["1\t2,3", "8", "5\t6,6,,5", "5\t7", "", "9\t"])
    adj = text.read_adjacency_lines(spark, path)
    sets = {r.user_id: list(r.friends) for r in graph.friend_sets(adj).collect()}
    assert sets == {"1": ["2", "3"], "8": [], "5": ["6", "7"], "9": []}


def test_review_lines_modes(spark, scratch):
    # Review lines made up for the test, some deliberately malformed.
    path = write_lines(scratch, "rev.txt", [
        "r1::u1::b1::5.0", "r8::u1::b1", "r8::u1::b1::five", "r9::u1::b1::4.0::extra", " 4 "])
    dropped = text.read_review_lines(spark, path, on_error="drop").collect()
    assert [tuple(r) for r in dropped] == [("r1", "u1", "b1", 5.0), ("r9", "u1", "b1", 4.0)]
    with pytest.raises(PySparkException):
        text.read_review_lines(spark, path).collect()


def test_business_lines_keep_quotes(spark, scratch):
    path = write_lines(scratch, "biz.txt", ['b6::"The Loft, 6 Ash St::List()', "b7::x"])
    rows = text.read_business_lines(spark, path, on_error="drop").collect()
    assert [tuple(r) for r in rows] == [("b6", '"The Loft, 6 Ash St', "List()")]


def test_keyed_round_trip(spark, scratch):
    df = spark.createDataFrame([("1", "2", "3,4", 2.5), ("10", "9", None, None)],
                               "user_a string, user_b string, lst string, v double")
    out = os.path.join(scratch, "keyed")
    text.write_keyed(df, out, ["user_a", "user_b"], ["lst", "v"])
    lines = sorted(r.value for r in spark.read.text(out).collect())
    assert lines == ["1,2\t3,4\t2.5", "10,9\t\t"]
    back = text.read_keyed(spark, out, T.StructType([
        T.StructField("key", T.StringType()), T.StructField("lst", T.StringType()),
        T.StructField("v", T.DoubleType())]))
    assert sorted(tuple(r) for r in back.collect()) == [("1,2", "3,4", 2.5), ("10,9", "", None)]
