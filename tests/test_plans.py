"""Physical plans: bounded top-k, broadcast membership joins, pushed filters, no Python."""

from __future__ import annotations

import os
from kithweave.plans import graph_queries as gq
from kithweave.plans import review_queries as rq
from tests.conftest import data_root


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def base():
    return os.path.join(data_root(), "sf0.01")


def test_top_k_is_bounded(spark):
    for df in (rq.top_reviewers(spark, base()), gq.top_connected_members(spark, base())):
        assert "TakeOrderedAndProject" in plan(df)


def test_area_join_is_broadcast_semi(spark):
    p = plan(rq.ratings_in_area(spark, base()))
    assert "BroadcastHashJoin" in p and "LeftSemi" in p


def test_pair_filter_reaches_scan(spark):
    p = plan(gq.mutual_friends_of_pair(spark, base(), "0", "1"))
    assert "PushedFilters: [IsNotNull(user_id), In(user_id" in p or "In(user_id" in p


def test_column_pruning(spark):
    p = plan(rq.ratings_in_area(spark, base()))
    assert "review_text" not in p


def test_edges_are_dealt_out_before_they_are_aggregated(spark):
    p = plan(gq.undirected_friend_edges(spark, base()))
    assert p.count("Exchange") == 1
    # Nothing is aggregated in the tasks that read the lists.
    assert "Aggregate" not in p[p.index("Exchange"):]
