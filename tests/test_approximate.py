"""Approximate queries hold their stated error bounds against exact DuckDB answers."""

from __future__ import annotations

import math
import os

import pytest

from kithweave.plans import graph_queries as gq
from kithweave.plans import review_queries as rq
from tests.compare import duckdb_rows
from tests.conftest import data_root

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_distinct_reviewers_estimate(spark, scale):
    base = os.path.join(data_root(), scale)
    exact = duckdb_rows(base, """SELECT business_id, count(DISTINCT user_id) AS n FROM reviews
                                 WHERE business_id IS NOT NULL GROUP BY 1""")
    got = {r.business_id: r.reviewers_estimate
           for r in rq.approx_distinct_reviewers_per_business(spark, base).collect()}
    assert set(got) == set(exact.business_id)
    for b, n in zip(exact.business_id, exact.n):
        bound = 0.05 * n if n >= 100 else 5
        assert abs(got[b] - n) <= bound, (b, got[b], n)


@pytest.mark.parametrize("scale", SCALES)
def test_median_rank_bound(spark, scale):
    base = os.path.join(data_root(), scale)
    stars = duckdb_rows(base, """SELECT business_id, list(stars ORDER BY stars) AS s FROM reviews
                                 WHERE business_id IS NOT NULL AND stars IS NOT NULL GROUP BY 1""")
    got = {r.business_id: r.median_stars
           for r in rq.approx_median_stars_per_business(spark, base).collect()}
    assert set(got) == set(stars.business_id)
    for b, s in zip(stars.business_id, stars.s):
        s = list(s)
        n, target = len(s), math.ceil(len(s) / 2)
        if n < 100:
            assert got[b] == s[target - 1]
        else:
            slack = max(1, int(0.01 * n))
            window = s[max(0, target - 1 - slack): target + slack]
            assert got[b] in window


@pytest.mark.parametrize("scale", SCALES)
def test_heavy_hitters(spark, scale):
    base = os.path.join(data_root(), scale)
    counts = duckdb_rows(base, """SELECT business_id, count(*) AS c FROM reviews
                                  WHERE business_id IS NOT NULL GROUP BY 1""")
    n = counts.c.sum()
    got = {r.business_id: r.review_rows_estimate
           for r in rq.approx_heavy_hitter_businesses(spark, base).collect()}
    exact = dict(zip(counts.business_id, counts.c))
    for b, c in exact.items():
        if c >= 0.01 * n:
            assert b in got
        if c < 0.009 * n:
            assert b not in got
    for b, est in got.items():
        assert abs(est - exact[b]) <= 0.001 * n
    assert max(exact, key=exact.get) in got


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_friends_of_friends_estimate(spark, scale):
    base = os.path.join(data_root(), scale)
    exact = duckdb_rows(base, """
        WITH tok AS (SELECT user_id, unnest(string_split(friends, ',')) AS f FROM friend_lists
                     WHERE friends IS NOT NULL),
             arcs AS (SELECT DISTINCT user_id, f FROM tok WHERE f <> '' AND f <> user_id),
             fof AS (SELECT DISTINCT a.user_id, b.f AS g FROM arcs a JOIN arcs b ON b.user_id = a.f
                     WHERE b.f <> a.user_id
                       AND NOT EXISTS (SELECT 1 FROM arcs c WHERE c.user_id = a.user_id AND c.f = b.f))
        SELECT m.user_id, count(fof.g) AS n
        FROM (SELECT DISTINCT user_id FROM friend_lists) m LEFT JOIN fof USING (user_id)
        GROUP BY 1""")
    got = {r.user_id: r.fof_estimate for r in gq.approx_friends_of_friends_counts(spark, base).collect()}
    assert set(got) == set(exact.user_id)
    within5 = 0
    for u, n in zip(exact.user_id, exact.n):
        if n == 0:
            assert got[u] == 0
        assert abs(got[u] - n) <= 0.10 * n
        within5 += abs(got[u] - n) <= 0.05 * n
    assert within5 >= 0.99 * len(exact)


def test_sample_size_determinism_and_spread(spark):
    base = os.path.join(data_root(), "sf0.001")
    n = duckdb_rows(base, "SELECT count(*) AS n FROM reviews").n[0]
    a = rq.sample_reviews(spark, base, k=100, seed=3).collect()
    b = rq.sample_reviews(spark, base, k=100, seed=3).collect()
    assert len(a) == 100 and sorted(map(tuple, a)) == sorted(map(tuple, b))
    assert rq.sample_reviews(spark, base, k=n + 50, seed=1).count() == n
    # Inclusion rate over many seeds: every row is drawn with probability k/n.
    hits = {}
    seeds = 40
    for s in range(seeds):
        for r in rq.sample_reviews(spark, base, k=200, seed=s).select("review_id", "ingested_at").collect():
            hits[tuple(r)] = hits.get(tuple(r), 0) + 1
    rate = sum(hits.values()) / (seeds * n)
    assert abs(rate - 200 / n) < 1e-9
    assert len(hits) > 0.8 * n
