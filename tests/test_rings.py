"""Reviewer rings against a comparison of all pairs, for several limits."""

from __future__ import annotations

import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from kithweave.operators.rings import less_busy_first, reviewer_rings

SCHEMA = "user_id string, business_id string, reviewed_at timestamp, at string"


def plain(rows, days, least):
    """Ring members by comparing every two users."""
    visits = defaultdict(lambda: defaultdict(list))
    for user, business, at, _ in rows:
        if user is not None and business is not None and at is not None:
            visits[user][business].append(at)
    linked = defaultdict(set)
    for a, b in combinations(visits, 2):
        met = [x for x in visits[a].keys() & visits[b].keys()
               if any(abs(s - t) <= timedelta(days=days) for s in visits[a][x] for t in visits[b][x])]
        if len(met) >= least:
            linked[a].add(b)
            linked[b].add(a)
    out = set()
    for user in linked:
        ring, new = {user}, [user]
        while new:
            new = list(linked[new.pop()] - ring) + new
            ring.update(new)
        out.add((user, min(ring), len(ring), len(linked[user])))
    return out


@pytest.mark.parametrize("days, least", [(7, 2), (0, 1), (2, 1), (30, 3)])
def test_rings(spark, days, least):
    draw = random.Random(5)
    start = datetime(2020, 1, 1)
    # Nearly everybody reviews the business "all"; some rows lack a key or are repeated.
    rows = [(f"u{draw.randrange(60)}", draw.choice(["all", "all", *(f"b{i}" for i in range(25))]),
             start + timedelta(days=draw.randrange(90)), "x") for _ in range(400)]
    rows += rows[:20] + [(None, "all", start, "x"), ("u1", None, start, "x"), ("u1", "all", None, "x")]
    got = reviewer_rings(spark.createDataFrame(rows, SCHEMA), days, least).collect()
    expected = plain(rows, days, least)
    assert len(got) == len(expected) > 0 and set(map(tuple, got)) == expected


def test_no_reviews(spark):
    assert reviewer_rings(spark.createDataFrame([], SCHEMA)).count() == 0


def test_visits_of_the_less_busy_are_compared(spark):
    visits = spark.createDataFrame([("a", i) for i in range(9)] + [("b", 0), ("c", 0), ("c", 1)], "user_id string, at int")
    pairs = spark.createDataFrame([("a", "b"), ("a", "c"), ("b", "c")], "user_a string, user_b string")
    assert set(map(tuple, less_busy_first(pairs, visits).collect())) == {("b", "a"), ("c", "a"), ("b", "c")}
