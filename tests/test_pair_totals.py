"""Pairs are counted where their first item lies, without a shuffled row per pair."""

from __future__ import annotations

import math
import re

import pytest

from kithweave.operators import graph, reviews

GROUPS = {"g1": "abcdefghij", "g2": "abc", "g3": "bcx", "g4": "a", "g5": "jihgfedc"}


def _shuffled_by(df, first: str, second: str) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.search(rf"hashpartitioning\({first}#\d+, {second}#", plan) is not None


def test_mutual_friend_counts_shuffle_no_pairs(spark):
    adj = spark.createDataFrame([("1", "2,3,4"), ("2", "3,4")], "user_id string, friends string")
    assert not _shuffled_by(graph.mutual_friend_counts(adj), "user_a", "user_b")


def test_friend_recommendations_shuffle_no_pairs(spark):
    adj = spark.createDataFrame([("1", "2,3,4"), ("2", "3,4")], "user_id string, friends string")
    assert not _shuffled_by(graph.friend_recommendations(adj), "user_a", "user_b")


def test_also_reviewed_shuffles_no_pairs(spark):
    rows = spark.createDataFrame([("u", "b1"), ("u", "b2")], "user_id string, business_id string")
    assert not _shuffled_by(reviews.also_reviewed(rows), "first_id", "second_id")
