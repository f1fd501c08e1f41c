"""Review jobs: hand-computed cases, staging, parsing of places and categories, learning."""

from __future__ import annotations

import os

from pyspark.sql import functions as F
from kithweave.operators import reviews as rv
from kithweave.plans import review_queries as rq
from kithweave.sources.tables import reviews
from tests.conftest import data_root

# Reviews and businesses made up for the test.
REVIEWS = [("r1", "u1", "b1", 5.0), ("r2", "u2", "b1", 4.0), ("r3", "u1", "b2", 5.0),
           ("r4", "u3", "b3", 2.0), ("r5", "u1", "b1", 5.0), ("r6", "u2", "b9", 5.0),
           ("r7", "u3", "b4", 3.0)]
BUSINESSES = [("b1", "1 Pine StPalo Alto, CA 94301", "List(Bakeries, Food)"),
              ("b1", "1 Pine StPalo Alto, CA 94301", "List(Bakeries, Food)"),
              ("b2", "2 Elm StAustin, TX 78701", "List()"),
              ("b3", "3 Bay RdEast Palo Alto, CA 94303", "List(Books)"),
              ("b4", "4 Oak Stpalo alto, CA 94301", "List(Florists)"),
              ("b5", "5 Plaza: Suite 2Troy, NY 12180", "List(Gyms)")]


def frames(spark):
    r = spark.createDataFrame(REVIEWS, "review_id string, user_id string, business_id string, stars double")
    b = spark.createDataFrame(BUSINESSES, "business_id string, full_address string, categories string")
    return r, b


def test_top_rated_case(spark):
    r, b = frames(spark)
    rows = [tuple(x) for x in rv.top_rated(r, b).collect()]
    assert [x[0] for x in rows] == ["b1", "b2", "b3", "b4", "b9"]
    assert rows[-1] == ("b9", None, None, 5.0)
    assert abs(rows[0][3] - 14.0 / 3) < 1e-12


def test_ratings_in_area_case(spark):
    r, b = frames(spark)
    rows = sorted(tuple(x) for x in rv.ratings_in_area(r, b, "Palo Alto").collect())
    assert rows == [("u1", 5.0), ("u1", 5.0), ("u2", 4.0), ("u3", 2.0)]


def test_staged_equals_unstaged(spark, scratch):
    base = os.path.join(data_root(), "sf0.01")
    stage = os.path.join(scratch, "stage")
    plain = [tuple(x) for x in rq.top_rated_businesses(spark, base).collect()]
    assert [tuple(x) for x in rq.top_rated_businesses(spark, base, stage_dir=stage).collect()] == plain
    # A rerun replaces the staged ranking instead of reading a stale one.
    best3 = sorted(sorted(plain, key=lambda x: (-x[3], x[0]))[:3], key=lambda x: x[0])
    assert [tuple(x) for x in rq.top_rated_businesses(spark, base, k=3, stage_dir=stage).collect()] == best3
    assert spark.read.parquet(stage).count() == 3


def test_category_and_city_parsing(spark):
    df = spark.createDataFrame([
        ("List(Repairs, Parts & Service, Italian)", "7310 Lantern LnThe StripPhoenix, AZ 85088"),
        ("List()", "4 Oak Stpalo alto, CA 94301"),
        ("List(Thrift, Resale & Swap)", "3915 Maple DrLas Vegas, NV 89173"),
        ("List()", "12 Elm AvePalo\u00a0Alto, CA 94301")], "c string, a string")
    rows = df.select(rv.category_names(F.col("c")).alias("n"), rv.city_state(F.col("a")).alias("p")).collect()
    assert list(rows[0].n) == ["Repairs, Parts & Service", "Italian"]
    assert list(rows[1].n) == [] and list(rows[2].n) == ["Thrift, Resale & Swap"]
    assert (rows[0].p.city, rows[0].p.state) == ("phoenix", "AZ")
    assert [r.p.city for r in rows[1:]] == ["palo alto", "las vegas", "palo alto"]


def _pandas_tables(spark, base):
    from kithweave.sources.tables import businesses

    r = reviews(spark, base).select("business_id", "stars").toPandas()
    b = businesses(spark, base).toPandas()
    return r, b


def _greatest_details(b):
    best = {}
    for bid, addr, cats in zip(b.business_id, b.full_address, b.categories):
        key = (addr is not None, addr or "", cats is not None, cats or "")
        if bid not in best or key > best[bid][0]:
            best[bid] = (key, addr, cats)
    return {bid: (v[1], v[2]) for bid, v in best.items()}


def test_rating_by_category_brute_force(spark):
    import re

    base = os.path.join(data_root(), "sf0.01")
    r, b = _pandas_tables(spark, base)
    details = _greatest_details(b)
    totals = {}
    for bid, stars in zip(r.business_id, r.stars):
        if bid is None:
            continue
        t = totals.setdefault(bid, [0, 0, 0.0])
        t[0] += 1
        if stars == stars and stars is not None:
            t[1] += 1
            t[2] += stars
    expected = {}
    for bid, (rows, rated, ssum) in totals.items():
        if bid not in details or details[bid][1] is None:
            continue
        m = re.fullmatch(r"List\((.*)\)", details[bid][1])
        inner = m.group(1) if m else ""
        for name in rv.COMMA_CATEGORIES:
            inner = inner.replace(name, name.replace(", ", "\x01 "))
        for cat in [c.replace("\x01", ",") for c in inner.split(", ") if c]:
            e = expected.setdefault(cat, [0, 0, 0, 0.0])
            e[0] += 1
            e[1] += rows
            e[2] += rated
            e[3] += ssum
    got = {row.category: row for row in rq.rating_by_category(spark, base).collect()}
    assert set(got) == set(expected)
    for cat, (nb, rows, rated, ssum) in expected.items():
        g = got[cat]
        assert (g.businesses, g.review_rows) == (nb, rows)
        assert abs(g.avg_stars - ssum / rated) < 1e-9


def test_rating_by_city_totals(spark):
    base = os.path.join(data_root(), "sf0.01")
    r, b = _pandas_tables(spark, base)
    details = _greatest_details(b)
    reviewed_known = r[r.business_id.isin(list(details))]
    got = rq.rating_by_city(spark, base).collect()
    assert sum(g.review_rows for g in got) == len(reviewed_known)
    assert sum(g.businesses for g in got) == reviewed_known.business_id.nunique()


def test_details_follow_arrival(spark):
    """The last line no later than a rating counts, else the first one after it."""
    from datetime import datetime

    from kithweave.streaming.details import with_details

    at = [datetime(2020, 12, day) for day in range(1, 7)]
    ratings = spark.createDataFrame([("f", n, "r", "u", b, 4.0, t) for n, (b, t) in enumerate(
        [("b1", at[0]), ("b1", at[1]), ("b1", at[3]), ("b1", at[5]), ("b2", at[0])])],
        "file_name string, line_no long, review_id string, user_id string, business_id string, stars double, arrived_at timestamp")
    lines = spark.createDataFrame([(at[1], "g", 2, "b1", "second", None), (at[1], "g", 1, "b1", "first", None),
                                   (at[4], "a", 9, "b1", "third", "x")],
                                  "arrived_at timestamp, file_name string, line_no long, business_id string, full_address string, categories string")
    got = {r.line_no: (r.full_address, r.details_arrived_at) for r in with_details(ratings, lines).collect()}
    assert got == {0: ("first", at[1]), 1: ("second", at[1]), 2: ("second", at[1]), 3: ("third", at[4]), 4: (None, None)}
