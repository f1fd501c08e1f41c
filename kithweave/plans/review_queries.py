"""Named review and business queries over the ``reviews`` and ``businesses`` tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithweave.operators import reviews as rv
from kithweave.operators import rings, sketches
from kithweave.operators.relational import staged
from kithweave.sources.tables import businesses, reviews

# The area the location queries use unless told otherwise.
DEFAULT_AREA = "Palo Alto"


def top_rated_businesses(spark: SparkSession, base: str, k: int = 10,
                         stage_dir: str | None = None) -> DataFrame:
    """Ten best-rated businesses with details, in id order.

    With ``stage_dir`` the ranking is stored there (replacing a stale one) and read
    back before details are attached, as a two-step chained job.
    """
    avg = rv.average_rating(reviews(spark, base)).select("business_id", "avg_stars")
    ranked = avg.orderBy(F.desc("avg_stars"), F.col("business_id")).limit(k)
    return rv.rank_then_attach(staged(ranked, stage_dir), businesses(spark, base), k)


def ratings_in_area(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Reviewer and stars of every review of a business in ``area`` (duplicates kept)."""
    return rv.ratings_in_area(reviews(spark, base), businesses(spark, base), area)


def reviews_in_area(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Full review rows of businesses in ``area``, each as often as stored."""
    return rv.reviews_in_area(reviews(spark, base), businesses(spark, base), area)


def ratings_for_listed_areas(spark: SparkSession, base: str, areas: list[str] | None = None) -> DataFrame:
    """Businesses, review rows and mean stars of every area in a list.

    Without a list, the areas are the last five characters of all addresses."""
    from kithweave.operators.areas import address_endings, ratings_by_area

    places = businesses(spark, base)
    listed = address_endings(places) if areas is None else spark.createDataFrame([(a,) for a in areas], "area string")
    return ratings_by_area(reviews(spark, base), places, listed)


def businesses_in_area(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Ids with an address containing ``area``, with the matching row count."""
    return rv.businesses_in_area(businesses(spark, base), area)


def business_average_rating(spark: SparkSession, base: str) -> DataFrame:
    """Mean and count of non-null stars per business."""
    return rv.average_rating(reviews(spark, base))


def dedupe_businesses(spark: SparkSession, base: str) -> DataFrame:
    """One deterministic details row per business id."""
    return rv.dedupe_businesses(businesses(spark, base))


def business_rating_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per business: rows, rated rows, mean/min/max stars, distinct reviewers."""
    return rv.business_rating_summary(reviews(spark, base))


def reviewer_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per reviewer: rows, mean stars, businesses, first and last review time."""
    return rv.reviewer_summary(reviews(spark, base))


def top_reviewers(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k reviewers with the most review rows, ties by id."""
    return rv.top_reviewers(reviews(spark, base), k)


def star_distribution(spark: SparkSession, base: str) -> DataFrame:
    """Review rows per stars value, null included."""
    return rv.star_distribution(reviews(spark, base))


def monthly_review_trend(spark: SparkSession, base: str) -> DataFrame:
    """Review rows and mean stars per UTC calendar month of writing."""
    return rv.rating_trend(reviews(spark, base), "month")


def area_top_rated_businesses(spark: SparkSession, base: str, area: str = DEFAULT_AREA,
                              k: int = 10) -> DataFrame:
    """The k best-rated businesses of ``area`` with their details."""
    return rv.area_top_rated(reviews(spark, base), businesses(spark, base), area, k)


def area_rating_summary(spark: SparkSession, base: str, area: str = DEFAULT_AREA) -> DataFrame:
    """Review rows and mean stars of every business in ``area``."""
    return rv.area_rating_summary(reviews(spark, base), businesses(spark, base), area)


def orphan_review_businesses(spark: SparkSession, base: str) -> DataFrame:
    """Business ids that reviews use but the business file lacks."""
    return rv.orphan_review_businesses(reviews(spark, base), businesses(spark, base))


def businesses_without_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Business ids that no review refers to."""
    return rv.businesses_without_reviews(reviews(spark, base), businesses(spark, base))


def business_detail_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Business ids whose rows disagree on address or categories."""
    return rv.business_detail_conflicts(businesses(spark, base))


def duplicate_reviews(spark: SparkSession, base: str) -> DataFrame:
    """Review rows delivered more than once, with the number of copies."""
    return rv.duplicate_reviews(reviews(spark, base))


def review_id_conflicts(spark: SparkSession, base: str) -> DataFrame:
    """Review ids used for rows that differ."""
    return rv.review_id_conflicts(reviews(spark, base))


def approx_distinct_reviewers_per_business(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct reviewers per business (HyperLogLog)."""
    est = sketches.approx_distinct(reviews(spark, base), "business_id", "user_id")
    return est.select("business_id", F.col("estimate").alias("reviewers_estimate"))


def approx_median_stars_per_business(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median stars per business (bounded rank error)."""
    med = sketches.approx_median(reviews(spark, base), "business_id", "stars")
    return med.select("business_id", F.col("median").alias("median_stars"))


def approx_heavy_hitter_businesses(spark: SparkSession, base: str, share: float = 0.01) -> DataFrame:
    """Businesses holding at least ``share`` of all reviews, in one bounded pass."""
    hh = sketches.heavy_hitters(reviews(spark, base), "business_id", share=share)
    return hh.select("business_id", F.col("estimate").alias("review_rows_estimate"))


def sample_reviews(spark: SparkSession, base: str, k: int = 1000, seed: int = 7) -> DataFrame:
    """A uniform sample of exactly min(k, n) review rows, fixed by ``seed``."""
    return sketches.uniform_sample(reviews(spark, base), k, seed)


def top_co_reviewed_business_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k business pairs sharing the most distinct reviewers."""
    return rv.co_reviewed_pairs(reviews(spark, base), k)


def rating_by_category(spark: SparkSession, base: str) -> DataFrame:
    """Businesses, review rows and mean stars per business category."""
    return rv.rating_by_category(reviews(spark, base), businesses(spark, base))


def rating_by_city(spark: SparkSession, base: str) -> DataFrame:
    """Businesses, review rows and mean stars per city and state of the address."""
    return rv.rating_by_city(reviews(spark, base), businesses(spark, base))


# Reviews written before this instant train the rating model; later ones are predicted.
PREDICTION_CUTOFF = "2020-07-01T00:00:00Z"


def predict_review_stars(spark: SparkSession, base: str, cutoff: str = PREDICTION_CUTOFF) -> DataFrame:
    """Predicted stars for each (user, business) pair reviewed after ``cutoff`` by a
    known user for a known business, from a model fitted on earlier reviews."""
    from kithweave.operators.learn import fit_rating_offsets, predict_ratings, split_by_time

    train, test = split_by_time(reviews(spark, base), cutoff)
    mu, bu, bi = fit_rating_offsets(train)
    pairs = test.select("user_id", "business_id").distinct()
    return predict_ratings(pairs, mu, bu, bi)


def recommend_businesses(spark: SparkSession, base: str, cutoff: str = PREDICTION_CUTOFF,
                         k: int = 10) -> DataFrame:
    """For each reviewer, the k businesses it would probably rate highest among those it has
    not reviewed, learned from the reviews before ``cutoff``."""
    from kithweave.operators.learn import split_by_time
    from kithweave.operators.recommend import recommend

    return recommend(split_by_time(reviews(spark, base), cutoff)[0], k)


def reviewer_similarity_pairs(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """The k reviewer pairs with the most businesses in common, to spot rings of accounts."""
    return rv.similar_reviewers(reviews(spark, base), k)


def also_reviewed_businesses(spark: SparkSession, base: str, k: int = 10) -> DataFrame:
    """For each business, the k others that most of its reviewers also reviewed."""
    return rv.also_reviewed(reviews(spark, base), k)


def business_rating_drift(spark: SparkSession, base: str, as_of: str | None = None) -> DataFrame:
    """Mean stars of the last 90 days against the earlier mean, for rating-change alerts."""
    return rv.rating_drift(reviews(spark, base), as_of)


def reviewer_rings(spark: SparkSession, base: str, days: int = 7, least: int = 2) -> DataFrame:
    """Groups of accounts that keep reviewing the same businesses within days, for fake-review checks."""
    return rings.reviewer_rings(reviews(spark, base), days, least)
