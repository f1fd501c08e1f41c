"""Area search through the index of pieces, and updated pair counts, against plain versions."""

from __future__ import annotations

import random

from kithweave.operators import areas, graph
from kithweave.plans import review_queries as rq
from kithweave.sources.tables import BUSINESSES, FRIEND_LISTS
from tests.test_plans import plan


def test_containing(spark):
    draw = random.Random(8)
    texts = ["".join(draw.choices("abé %_", k=draw.randint(0, 14))) for _ in range(150)]
    wanted = ["", "a", "é", "ab", "%", "_", "zz", "aaaaaaaaaaaaaaa", None] + [
        "".join(draw.choices("abé %_", k=draw.randint(1, 6))) for _ in range(120)]
    found = areas.containing(spark.createDataFrame([("b", t, None) for t in [*texts, None]], BUSINESSES),
                             spark.createDataFrame([(a,) for a in wanted], "area string")).collect()
    assert sorted(map(tuple, found)) == sorted({(t, a) for t in texts for a in wanted if a is not None and a in t})
    empty = areas.containing(spark.createDataFrame([], BUSINESSES), spark.createDataFrame([], "area string"))
    assert empty.count() == 0


def test_one_area_agrees(spark, sf01):
    [row] = rq.ratings_for_listed_areas(spark, sf01, ["Palo Alto", "Palo Alto"]).collect()
    assert row.businesses == rq.businesses_in_area(spark, sf01).count()
    assert row.review_rows == rq.reviews_in_area(spark, sf01).count()
    p = plan(rq.ratings_for_listed_areas(spark, sf01))
    assert "CartesianProduct" not in p and "NestedLoop" not in p and "review_text" not in p


def test_sampled_top_pairs(spark):
    """With hubs that hundreds list together, a sample of members finds the same pairs."""
    draw = random.Random(3)
    lists = [(f"m{m}", ",".join([f"h{h:02}" for h in range(30) if draw.random() < 0.97 - h / 40] + [f"x{draw.randint(0, 400)}"]))
             for m in range(1500)]
    adj = spark.createDataFrame(lists, FRIEND_LISTS)
    counts = {(r.user_a, r.user_b): r.mutual_count for r in graph.mutual_friend_counts(adj).collect()}
    tenth = sorted(counts.values())[-10]
    got = {(r.user_a, r.user_b): r.mutual_count for r in graph.sampled_top_pairs(adj, 10, evidence=150).collect()}
    assert len(got) == 10 and all(counts[pair] == n >= 0.95 * tenth for pair, n in got.items())
    assert {pair for pair, n in counts.items() if n > 1.05 * tenth} <= got.keys()
