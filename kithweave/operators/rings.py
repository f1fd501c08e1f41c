"""Groups of accounts that keep reviewing the same businesses at about the same time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kithweave.functions.columns import pair_high, pair_low
from kithweave.operators.components import component_labels
from kithweave.session import StateTables

DAY = 86_400_000_000  # microseconds


def _together(within: int) -> Column:
    return F.abs(F.col("at_a") - F.col("at_b")) <= within


def _side(visits: DataFrame, side: str, *also: str) -> DataFrame:
    return visits.select("business_id", *also, F.col("user_id").alias(f"user_{side}"), F.col("at").alias(f"at_{side}"))


def _less_visited(visits: DataFrame, least: int) -> DataFrame:
    """The visits of each user without those to their ``least - 1`` most visited businesses.

    Two users who meet at ``least`` businesses still meet at the least visited of these,
    so the busiest businesses, where nearly everybody meets, need not be paired.
    """
    sizes = visits.groupBy("business_id").agg(F.count(F.lit(1)).alias("n"))
    left = visits.join(sizes, "business_id").withColumn("place", F.struct("n", "business_id"))
    for _ in range(least - 1):
        top = left.groupBy("user_id").agg(F.max("place").alias("top"))
        left = left.join(top, "user_id").where("place < top").drop("top")
    return left.select("user_id", "business_id", "at")


def less_busy_first(pairs: DataFrame, visits: DataFrame) -> DataFrame:
    """The pairs ``(user_a, user_b)``, turned so that ``user_a`` is the one with fewer visits."""
    busy = visits.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    ends = [F.struct(F.col(f"n_{side}").alias("n"), F.col(f"user_{side}").alias("user_id")) for side in "ab"]
    return (pairs.join(busy.toDF("user_a", "n_a"), "user_a").join(busy.toDF("user_b", "n_b"), "user_b")
            .select(F.least(*ends)["user_id"].alias("user_a"), F.greatest(*ends)["user_id"].alias("user_b")))


def reviewer_links(reviews: DataFrame, days: int, least: int) -> DataFrame:
    """Pairs ``(user_a < user_b)`` who reviewed ``least`` businesses or more within ``days`` of each other.

    Candidates come from a join on the business and a slot of time, and are then checked
    over all visits of the one who has fewer, so that a very busy reviewer's visits are not
    repeated for everybody they met. Meanwhile short numbers stand for the ids. Rows without
    user, business or time do not count.
    """
    state = StateTables(reviews.sparkSession, "reviewer-links")
    within = days * DAY
    visits = state.put(reviews.where("user_id is not null and business_id is not null and reviewed_at is not null")
                       .select("user_id", "business_id", F.unix_micros("reviewed_at").alias("at")).distinct(), keep=None)
    users = None
    for key in ("business_id", "user_id"):
        users = state.put(visits.select(key).distinct().withColumn("number", F.monotonically_increasing_id()), keep=None)
        visits = visits.join(users, key).drop(key).withColumnRenamed("number", key)
    visits = state.put(visits, keep=None)
    slot = F.floor(F.col("at") / F.lit(max(within, 1)))
    fewer = state.put(_less_visited(visits, least).withColumn("slot", slot), keep=None)
    near = fewer.withColumn("slot", F.explode(F.array(F.col("slot") - 1, F.col("slot"), F.col("slot") + 1)))
    pairs = (_side(fewer, "a", "slot").join(_side(near, "b", "slot"), ["business_id", "slot"])
             .where((F.col("user_a") < F.col("user_b")) & _together(within)).select("user_a", "user_b").distinct())
    if least > 1:
        pairs = (less_busy_first(pairs, visits).join(_side(visits, "a"), "user_a").join(_side(visits, "b"), ["user_b", "business_id"])
                 .where(_together(within)).groupBy("user_a", "user_b").agg(F.count_distinct("business_id").alias("n"))
                 .where(F.col("n") >= least))
    for side in ("user_a", "user_b"):
        pairs = pairs.join(users.toDF("id", side), side).drop(side).withColumnRenamed("id", side)
    return state.result(pairs.select(pair_low("user_a", "user_b").alias("user_a"), pair_high("user_a", "user_b").alias("user_b")))


def reviewer_rings(reviews: DataFrame, days: int = 7, least: int = 2) -> DataFrame:
    """The ring of every user who is linked with another, see :func:`reviewer_links`.

    A ring holds all users joined by links, directly or through others. Returns
    ``(user_id, ring_id, ring_size, linked_users)``; ``ring_id`` is the ring's least user_id.
    """
    if days < 0 or least < 1:
        raise ValueError("days must be 0 or more, least 1 or more")
    links = reviewer_links(reviews, days, least)
    rings = component_labels(links.toDF("a", "b"), "reviewer-rings").toDF("user_id", "ring_id")
    sizes = rings.groupBy("ring_id").agg(F.count(F.lit(1)).alias("ring_size"))
    linked = (links.select(F.explode(F.array("user_a", "user_b")).alias("user_id"))
              .groupBy("user_id").agg(F.count(F.lit(1)).alias("linked_users")))
    return rings.join(sizes, "ring_id").join(linked, "user_id").select("user_id", "ring_id", "ring_size", "linked_users")
