"""Properties on seeded random symmetric graphs, and the small relational operators."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from kithweave.operators import graph
from kithweave.operators.relational import staged_pipeline, tagged_union


def random_symmetric(seed: int, n: int = 30, p: float = 0.15) -> list[tuple[str, str]]:
    rng = random.Random(seed)
    ids = [str(i) for i in range(n)]
    nb = {i: set() for i in ids}
    for a in ids:
        for b in ids:
            if a < b and rng.random() < p:
                nb[a].add(b)
                nb[b].add(a)
    rows = []
    for m, fs in nb.items():
        fs = sorted(fs)
        cut = rng.randint(0, len(fs))
        rows.append((m, ",".join(fs[:cut])))
        if cut < len(fs) or rng.random() < 0.3:
            rows.append((m, ",".join(fs[cut:]) + ("," if rng.random() < 0.5 else "")))
    return rows


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_pair_job_properties(spark, seed):
    adj = spark.createDataFrame(random_symmetric(seed), "user_id string, friends string")
    counts = {(r.user_a, r.user_b): r.mutual_count for r in graph.mutual_friend_counts(adj).collect()}
    common = graph.common_friends(adj).collect()
    assert common
    for r in common[:12]:
        one = graph.mutual_friends_of_pair(adj, r.user_a, r.user_b).collect()
        swapped = graph.mutual_friends_of_pair(adj, r.user_b, r.user_a).collect()
        assert [tuple(x) for x in one] == [tuple(x) for x in swapped]
        listed = [x for x in one[0].mutual_friends.split(",") if x]
        # On a symmetric graph the intersection size is the common-lister count.
        assert len(listed) == counts[(r.user_a, r.user_b)] == r.mutual_count


@pytest.mark.parametrize("seed", [4, 5])
def test_results_do_not_depend_on_partitioning(spark, seed):
    rows = random_symmetric(seed)
    one = spark.createDataFrame(rows, "user_id string, friends string").repartition(1)
    many = spark.createDataFrame(rows, "user_id string, friends string").repartition(7)
    for op in (graph.mutual_friend_counts, graph.common_friends, graph.triangle_counts,
               graph.friend_sets, graph.top_mutual_friend_pairs):
        a = sorted(tuple(map(str, r)) for r in op(one).collect())
        b = sorted(tuple(map(str, r)) for r in op(many).collect())
        assert a == b, op.__name__


def test_tagged_union_marks_origin(spark):
    ratings = spark.createDataFrame([("b1", 4.5)], "business_id string, avg_stars double")
    details = spark.createDataFrame([("b1", "1 Pine St", "List()")],
                                    "business_id string, full_address string, categories string")
    u = tagged_union({"rating": ratings, "details": details})
    rows = {r.source: r for r in u.collect()}
    assert rows["rating"].avg_stars == 4.5 and rows["rating"].full_address is None
    assert rows["details"].full_address == "1 Pine St" and rows["details"].avg_stars is None


def test_staged_pipeline(spark, scratch):
    first = lambda: spark.range(10).withColumn("sq", F.col("id") * F.col("id"))
    second = lambda df: df.where("id > 6")
    stage = scratch + "/stage"
    assert sorted(r.sq for r in staged_pipeline(first, second, stage).collect()) == [49, 64, 81]
    assert spark.read.parquet(stage).count() == 10
    assert sorted(r.sq for r in staged_pipeline(first, second).collect()) == [49, 64, 81]
