"""Bring stored tables up to date with newly landed lines.

All merges can be repeated: applying the same landed lines to the result again changes
nothing, so a job that failed after writing can simply run again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kithweave.operators.relational import greatest_per_key, semi_join_small, tagged_union
from kithweave.operators.reviews import REVIEW_COLUMNS, average_rating
from kithweave.sources.business_feed import ARRIVAL, DETAILS, classify_business_feed, latest_details
from kithweave.sources.feed import classify_feed


def new_reviews(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """The first valid landed line of every review id that ``reviews`` lacks, as a review row."""
    first = F.min(F.struct(*ARRIVAL, "user_id", "business_id", "stars")).alias("_first")
    landed = classify_feed(feed).where("status = 'valid'").groupBy("review_id").agg(first)
    # Only the landed ids are looked up, so the review table is not shuffled while they are few.
    known = semi_join_small(reviews.select("review_id"), landed, "review_id")
    return landed.join(known, "review_id", "left_anti").select(
        "review_id", "_first.user_id", "_first.business_id", "_first.stars",
        F.lit(None).cast("string").alias("review_text"), F.lit(None).cast("timestamp").alias("reviewed_at"),
        F.col("_first.arrived_at").alias("ingested_at"))


def merge_reviews(reviews: DataFrame, feed: DataFrame) -> DataFrame:
    """All reviews as they are, and the landed ones that are new; ``source`` tells them apart.

    The result can be merged again: rows keep the source that they have.
    """
    merged = tagged_union({"reviews": reviews.select(*REVIEW_COLUMNS), "feed": new_reviews(reviews, feed)})
    if "source" not in reviews.columns:
        return merged
    return reviews.select(*REVIEW_COLUMNS, "source").unionByName(merged.where("source = 'feed'"))


def update_businesses(businesses: DataFrame, feed: DataFrame) -> DataFrame:
    """One row per business, stored or landed: its last valid landed line, else its stored details.

    Of several stored rows the greatest (full_address, categories) pair counts.
    """
    both = tagged_union({"": greatest_per_key(businesses, "business_id", DETAILS), "landed": latest_details(feed)})
    return greatest_per_key(both, "business_id", ["source", *DETAILS]).select("business_id", *DETAILS)


def business_history(businesses: DataFrame, feed: DataFrame) -> DataFrame:
    """Every version of each business's details, with the time from and to which it was valid.

    The stored details come first, without a start. Lines that arrive together count as one
    change, by the last of them, and a change to the same details is none.
    """
    landed = (classify_business_feed(feed).where("status = 'valid'").groupBy("business_id", "arrived_at")
              .agg(F.max(F.struct("file_name", "line_no", *DETAILS)).alias("_last"))
              .select("business_id", *(F.col(f"_last.{c}").alias(c) for c in DETAILS), F.col("arrived_at").alias("valid_from")))
    stored = greatest_per_key(businesses, "business_id", DETAILS)
    in_order = Window.partitionBy("business_id").orderBy(F.asc_nulls_first("valid_from"))
    # A struct tells "no version before" from "a version whose details are null".
    steps = stored.unionByName(landed, allowMissingColumns=True).withColumn("_before", F.lag(F.struct(*DETAILS)).over(in_order))
    changed = steps.where(F.col("_before").isNull() | ~F.struct(*DETAILS).eqNullSafe(F.col("_before")))
    return changed.select("business_id", F.row_number().over(in_order).alias("version"), *DETAILS, "valid_from",
                          F.lead("valid_from").over(in_order).alias("valid_to"))


def refreshed_ratings(reviews: DataFrame, merged: DataFrame, businesses: DataFrame) -> DataFrame:
    """Current details of every rated business, and its mean stars before and after a merge."""
    before = average_rating(reviews).select("business_id", F.col("avg_stars").alias("previous_avg_stars"))
    return (average_rating(merged).join(before, "business_id", "left").join(businesses, "business_id", "left")
            .select("business_id", *DETAILS, F.col("review_count").alias("rated_rows"), "avg_stars", "previous_avg_stars"))
