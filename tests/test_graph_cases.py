"""Hand-computed graph cases, the split (hot-group) pair path, and pruned top-k ranking."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from kithweave.operators import graph
from kithweave.sources.tables import friend_lists
from tests.conftest import data_root

# A small adjacency file made up for the test; "7" lists nobody, "9" and "10" sort as text.
LINES = [("1", "2,3,4,10"), ("2", "1,3,4,10"), ("3", "1,2,9"), ("4", "1,2"), ("7", ""),
         ("9", "3,10"), ("10", "1,2,9")]


def small(spark, rows=LINES):
    return spark.createDataFrame(rows, "user_id string, friends string")


def test_mutual_friends_of_pair_cases(spark):
    adj = small(spark)
    assert [tuple(r) for r in graph.mutual_friends_of_pair(adj, "1", "2").collect()] == \
        [("1", "2", "3,4,10")]
    assert [tuple(r) for r in graph.mutual_friends_of_pair(adj, "2", "1").collect()] == \
        [("1", "2", "3,4,10")]
    assert [tuple(r) for r in graph.mutual_friends_of_pair(adj, "9", "10").collect()] == \
        [("10", "9", "")]
    assert graph.mutual_friends_of_pair(adj, "3", "10").count() == 0
    assert graph.mutual_friends_of_pair(adj, "7", "1").count() == 0
    assert graph.mutual_friends_of_pair(adj, "1", "1").count() == 0


def test_counts_and_top_pairs_cases(spark):
    adj = small(spark)
    counts = {(r.user_a, r.user_b): r.mutual_count
              for r in graph.mutual_friend_counts(adj).collect()}
    assert counts[("1", "2")] == 3 and counts[("10", "3")] == 3
    assert counts[("10", "9")] == 0 and counts[("3", "9")] == 0
    assert len(counts) == 14
    top = [(r.user_a, r.user_b, r.mutual_count)
           for r in graph.top_mutual_friend_pairs(adj, 10).collect()]
    assert top[:2] == [("1", "2", 3), ("10", "3", 3)]
    assert top[-1] == ("10", "2", 1) and len(top) == 10
    doubled = graph.top_mutual_friend_pairs(adj, 10, double_count=True).collect()
    assert [r.score for r in doubled] == [2 * t[2] for t in top]


def test_irregular_lines_merge(spark):
    # Repeated, split and messy lines of one member; "8" has no list at all.
    rows = [("5", "6,6,,5"), ("5", "7"), ("5", "6,6,,5"), ("8", None), ("12", "3,")]
    sets = {r.user_id: (list(r.friends), r.friend_count)
            for r in graph.friend_sets(small(spark, rows)).collect()}
    assert sets == {"5": (["6", "7"], 2), "8": ([], 0), "12": (["3"], 1)}


def test_pruned_ranking_equals_full_ranking(spark):
    base = os.path.join(data_root(), "sf0.01")
    adj = friend_lists(spark, base)
    arcs = graph.friend_arcs(adj)
    for seeds in (4, 16, 64):
        pruned = graph.top_pairs_by_common_groups(arcs, "user_id", "friend_id", 10,
                                                  seed_items=seeds)
        full = (graph.mutual_friend_counts(adj)
                .orderBy(F.desc("mutual_count"), "user_a", "user_b").limit(10))
        if pruned is not None:
            assert [tuple(r) for r in pruned.collect()] == [tuple(r) for r in full.collect()]


def test_common_friends_match_single_pair_job(spark):
    base = os.path.join(data_root(), "sf0.001")
    adj = friend_lists(spark, base)
    rows = graph.common_friends(adj).orderBy("user_a", "user_b").limit(5).collect()
    for r in rows:
        one = graph.mutual_friends_of_pair(adj, r.user_b, r.user_a).collect()
        assert [tuple(x) for x in one] == [(r.user_a, r.user_b, r.mutual_friends)]


def test_the_longer_list_of_a_pair_stays(spark):
    rows = [("0", "1,2,3,4"), ("1", "0"), ("2", "0,1"), ("3", "0,4"), ("4", "3,0")]
    sets = graph.friend_sets(spark.createDataFrame(rows, "user_id string, friends string"))
    assert {tuple(r) for r in graph.reciprocal_ends(sets).collect()} == {("1", "0"), ("2", "0"), ("3", "0"), ("4", "0"), ("3", "4")}
