"""Landed business lines, saved ratings and merges: one made-up row per rule, and repeated merges."""

from __future__ import annotations

import os
from datetime import datetime

from kithweave.operators import merging
from kithweave.sources import business_feed as bf
from kithweave.sources.tables import BUSINESSES, REVIEW_FEED, REVIEWS, SAVED_RATINGS
from kithweave.sources.text import read_adjacency_lines, read_business_lines

MORNING, NOON = datetime(2020, 12, 1, 8), datetime(2020, 12, 1, 12)


def landed(spark, *lines):
    return spark.createDataFrame([(text, name, n, at) for text, name, n, at in lines], REVIEW_FEED)


def test_business_lines(spark):
    texts = ["b1::1 Ash St::List(A, B)", "b2::2 Elm St::", "b3::::List()\r\r", "b4::x::y::more", "b5::x", " \t\r", "",
             "::::c", "b6::a::::z", "b7::a:::b", "\x0b", " b8 :: a ::c", "::::::"]
    lines = landed(spark, *((text, "f", n, MORNING) for n, text in enumerate(texts)))
    assert {tuple(r)[1:] for r in bf.valid_business_rows(lines).collect()} == {
        (0, "b1", "1 Ash St", "List(A, B)"), (2, "b3", "", "List()"), (3, "b4", "x", "y"), (7, "", "", "c"),
        (8, "b6", "a", ""), (9, "b7", "a", ":b"), (11, " b8 ", " a ", "c")}
    assert {r.line_no for r in bf.rejected_business_rows(lines).collect()} == {1, 4, 10, 12}


def test_last_line_wins(spark):
    lines = landed(spark, ("b1::old::x", "z", 9, MORNING), ("b1::new::", "b", 1, NOON), ("b1::new::y", "a", 2, NOON),
                  ("b1::newer::", "b", 2, NOON), ("b1::newest::::t", "b", 3, NOON), ("b2::two::w", "a", 10, NOON),
                  ("b2::three::w", "a", 9, NOON))
    stored = spark.createDataFrame([("b1", "zzz", "zzz"), ("b3", None, "q"), ("b3", "", None), ("b3", "", "")], BUSINESSES)
    updated = merging.update_businesses(stored, lines)
    want = {("b1", "newest", ""), ("b2", "two", "w"), ("b3", "", "")}
    assert {tuple(r) for r in updated.collect()} == want
    assert {tuple(r) for r in merging.update_businesses(updated, lines).collect()} == want
    versions = merging.business_history(stored, lines).where("business_id = 'b1'").orderBy("version").collect()
    assert [(r.version, r.full_address, r.valid_from, r.valid_to) for r in versions] == [
        (1, "zzz", None, MORNING), (2, "old", MORNING, NOON), (3, "newest", NOON, None)]


def test_merge_reviews_twice(spark):
    stored = spark.createDataFrame([("r1", "u", "b", 1.0, "t", NOON, NOON)] * 2, REVIEWS)
    lines = landed(spark, ("r1::u::b::5", "f", 1, NOON), ("r2::late::b::5", "a", 1, NOON), ("r2::u::b::4", "f", 3, MORNING),
                  ("r2::u::b::3", "f", 2, MORNING), ("r3::u::b::NaN", "f", 4, NOON))
    once = merging.merge_reviews(stored, lines)
    rows = sorted((r.review_id, r.stars, r.source) for r in once.collect())
    assert rows == [("r1", 1.0, "reviews"), ("r1", 1.0, "reviews"), ("r2", 3.0, "feed")]
    assert sorted((r.review_id, r.stars, r.source) for r in merging.merge_reviews(once, lines).collect()) == rows


def test_saved_ratings(spark):
    lines = ["b1\t4.5", " b2 \t 3 \r\tmore", "b3\tNaN", "b4", "", "b5\t", "b6\t1", "b6\t2", "\t5", "b7\tfour"]
    saved = spark.createDataFrame([(text, "f", n) for n, text in enumerate(lines)] + [("b6\t9", "e", 99)], SAVED_RATINGS)
    assert {tuple(r) for r in bf.latest_saved_ratings(saved).collect()} == {("b1", 4.5), ("b2", 3.0), ("b6", 2.0), ("", 5.0)}


def test_text_readers(spark, scratch):
    path = os.path.join(scratch, "lines.txt")
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write("b1::a::c\r\nb2::a::\n\n")
    assert [tuple(r) for r in read_business_lines(spark, path, on_error="drop").collect()] == [("b1", "a", "c")]
    with open(path, "w", encoding="utf-8") as file:
        file.write("1\t2,3\tnote\n")
    assert [tuple(r) for r in read_adjacency_lines(spark, path).collect()] == [("1", "2,3")]
