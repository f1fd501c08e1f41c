"""Review and business operators: ratings, area filters, details, data-quality checks.

Aggregations over reviews are partially aggregated inside each task before the
shuffle, so a business holding a tenth of all rows costs one partial row per task.
Joins with business details happen after aggregation, on one row per business.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kithweave.functions.columns import utc_date
from kithweave.operators.relational import greatest_per_key, semi_join_small, top_k

REVIEW_COLUMNS = ["review_id", "user_id", "business_id", "stars", "review_text",
                  "reviewed_at", "ingested_at"]


def project_ratings(reviews: DataFrame, key: str) -> DataFrame:
    """(key, stars) pairs: reviews re-keyed by business or by user."""
    return reviews.select(key, "stars")


def average_rating(ratings: DataFrame, key: str = "business_id") -> DataFrame:
    """Unrounded mean and count of non-null stars per non-null key; repeats all count."""
    return (ratings.where(F.col(key).isNotNull() & F.col("stars").isNotNull())
            .groupBy(key).agg(F.avg("stars").alias("avg_stars"),
                              F.count(F.lit(1)).alias("review_count")))


def dedupe_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business id: its greatest (full_address, categories) pair."""
    return greatest_per_key(businesses, "business_id", ["full_address", "categories"])


def address_matches(area: str) -> Column:
    """Literal, case-sensitive substring test on the address (nulls never match)."""
    return F.col("full_address").contains(F.lit(area))


def businesses_in_area(businesses: DataFrame, area: str) -> DataFrame:
    """Ids with at least one address containing ``area``, with the matching row count."""
    return (businesses.where(address_matches(area)).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("matching_rows")))


def area_business_ids(businesses: DataFrame, area: str) -> DataFrame:
    """Distinct ids of businesses located in ``area``."""
    return businesses.where(address_matches(area)).select("business_id").distinct()


def reviews_in_area(reviews: DataFrame, businesses: DataFrame, area: str) -> DataFrame:
    """Every review row of a business in ``area``, unchanged and with its multiplicity.

    A membership (semi) join: repeated business rows never duplicate reviews, and the
    small id set is broadcast when its counted size allows, so the reviews are never
    shuffled.
    """
    return semi_join_small(reviews, area_business_ids(businesses, area), "business_id")


def ratings_in_area(reviews: DataFrame, businesses: DataFrame, area: str) -> DataFrame:
    """Reviewer and stars of every review of a business in ``area`` (duplicates kept)."""
    return reviews_in_area(reviews.select("user_id", "business_id", "stars"), businesses,
                           area).select("user_id", "stars")


def attach_details(ranked: DataFrame, businesses: DataFrame, k: int | None = None) -> DataFrame:
    """Left join of ranked ids with one deduplicated detail row each.

    The businesses are first cut to the ranked ids (a broadcast of the ranked set; with
    a top-k its size is bounded by ``k`` and needs no count), deduplicated, and the
    at most k remaining rows are broadcast into the left join; a ranked id without a
    business row keeps null details.
    """
    wanted = semi_join_small(businesses, ranked.select("business_id"), "business_id",
                             known_rows=k)
    details = dedupe_businesses(wanted)
    if k is not None:
        details = F.broadcast(details)
    return ranked.join(details, "business_id", "left")


def top_rated(ratings: DataFrame, businesses: DataFrame, k: int = 10) -> DataFrame:
    """The k ids with the highest mean stars (ties by id), with details, in id order."""
    avg = average_rating(ratings).select("business_id", "avg_stars")
    best = top_k(avg, k, [F.desc("avg_stars"), F.col("business_id")])
    return (attach_details(best, businesses, k)
            .select("business_id", "full_address", "categories", "avg_stars")
            .orderBy("business_id"))


def rank_then_attach(ranked: DataFrame, businesses: DataFrame, k: int | None = None) -> DataFrame:
    """Details for an already ranked (business_id, avg_stars) set of at most k rows, in id order."""
    return (attach_details(ranked, businesses, k)
            .select("business_id", "full_address", "categories", "avg_stars")
            .orderBy("business_id"))


def business_rating_summary(reviews: DataFrame) -> DataFrame:
    """Per business: rows, rated rows, mean/min/max stars and distinct reviewers."""
    return reviews.where(F.col("business_id").isNotNull()).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.count("stars").alias("rated_rows"),
        F.avg("stars").alias("avg_stars"),
        F.min("stars").alias("min_stars"),
        F.max("stars").alias("max_stars"),
        F.count_distinct("user_id").alias("distinct_reviewers"),
    )


def reviewer_summary(reviews: DataFrame) -> DataFrame:
    """Per reviewer: rows, mean stars, distinct businesses, first and last review time."""
    return reviews.where(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.count(F.lit(1)).alias("review_rows"),
        F.avg("stars").alias("avg_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("reviewed_at").alias("first_reviewed_at"),
        F.max("reviewed_at").alias("last_reviewed_at"),
    )


def top_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k reviewers with the most rows, ties by id."""
    counts = (reviews.where(F.col("user_id").isNotNull()).groupBy("user_id")
              .agg(F.count(F.lit(1)).alias("review_rows")))
    return top_k(counts, k, [F.desc("review_rows"), F.col("user_id")])


def star_distribution(reviews: DataFrame) -> DataFrame:
    """Rows per stars value, with one row for null stars."""
    return reviews.groupBy("stars").agg(F.count(F.lit(1)).alias("review_rows"))


def rating_trend(reviews: DataFrame, unit: str = "month") -> DataFrame:
    """Rows and mean stars per calendar ``unit`` ('month' or 'day') of reviewed_at (UTC)."""
    day = utc_date(F.col("reviewed_at"))
    bucket = F.trunc(day, unit) if unit == "month" else day
    name = "month" if unit == "month" else "day"
    return (reviews.where(F.col("reviewed_at").isNotNull())
            .groupBy(bucket.alias(name))
            .agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars")))


def area_rating_summary(reviews: DataFrame, businesses: DataFrame, area: str) -> DataFrame:
    """Review rows and mean stars of every business in ``area`` (0 / null without reviews).

    Reviews of the area are aggregated first (one partial row per task and business)
    and only then joined to the area's id list.
    """
    ids = area_business_ids(businesses, area)
    agg = (reviews_in_area(reviews.select("business_id", "stars"), businesses, area)
           .groupBy("business_id")
           .agg(F.count(F.lit(1)).alias("review_rows"), F.avg("stars").alias("avg_stars")))
    return ids.join(agg, "business_id", "left").select(
        "business_id", F.coalesce("review_rows", F.lit(0)).cast("long").alias("review_rows"),
        "avg_stars")


def orphan_review_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids referenced by reviews but absent from the business file."""
    counts = (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
              .agg(F.count(F.lit(1)).alias("review_rows")))
    return counts.join(businesses.select("business_id").distinct(), "business_id", "left_anti")


def businesses_without_reviews(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Business ids that no review refers to."""
    reviewed = reviews.where(F.col("business_id").isNotNull()).select("business_id").distinct()
    return businesses.select("business_id").distinct().join(reviewed, "business_id", "left_anti")


def business_detail_conflicts(businesses: DataFrame) -> DataFrame:
    """Ids whose rows disagree on (full_address, categories); nulls compare equal."""
    pair = F.struct("full_address", "categories")
    return (businesses.groupBy("business_id")
            .agg(F.count_distinct(pair).alias("versions"), F.count(F.lit(1)).alias("rows"))
            .where(F.col("versions") > 1))


def duplicate_reviews(reviews: DataFrame) -> DataFrame:
    """Groups of review rows equal in all columns (nulls equal), with their size."""
    return (reviews.groupBy(*REVIEW_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") > 1))


def review_id_conflicts(reviews: DataFrame) -> DataFrame:
    """Review ids used for rows that differ, with row and distinct-row counts."""
    row = F.struct(*REVIEW_COLUMNS)
    return (reviews.groupBy("review_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct(row).alias("versions"))
            .where(F.col("versions") > 1))


def area_top_rated(reviews: DataFrame, businesses: DataFrame, area: str, k: int = 10) -> DataFrame:
    """The k best-rated businesses of ``area`` with their details, ties by id."""
    rated = reviews_in_area(reviews.select("business_id", "stars"), businesses, area)
    avg = average_rating(rated).select("business_id", "avg_stars")
    best = top_k(avg, k, [F.desc("avg_stars"), F.col("business_id")])
    return (attach_details(best, businesses, k)
            .select("business_id", "full_address", "categories", "avg_stars"))


def rank_within(df: DataFrame, part: str, order: list[Column], k: int) -> DataFrame:
    """Top ``k`` rows per ``part`` with a gapless rank column."""
    w = Window.partitionBy(part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


# Category names that themselves contain ", " (so a plain split would cut them in two).
COMMA_CATEGORIES = (
    "Repairs, Parts & Service",
    "Thrift, Resale & Swap",
    "Used, Vintage & Consignment",
    "Beer, Wine & Spirits",
)

# Street-type words that end the street part when an address runs into the city.
STREET_TYPES = ("St", "Ave", "Rd", "Dr", "Ln", "Pl", "Ter", "Blvd", "Way", "Ct", "Pkwy", "Hwy")


def category_names(categories: Column) -> Column:
    """Split a "List(A, B, ...)" value into its category names (empty list for "List()")."""
    inner = F.regexp_extract(categories, r"\AList\((.*)\)\z", 1)
    for name in COMMA_CATEGORIES:
        inner = F.replace(inner, F.lit(name), F.lit(name.replace(", ", "\u0001 ")))
    parts = F.split(inner, ", ", -1)
    return F.filter(F.transform(parts, lambda p: F.replace(p, F.lit("\u0001"), F.lit(","))),
                    lambda p: p != "")


def city_state(address: Column) -> Column:
    """(city, state) parsed from an address ending in "City, ST zip".

    The street, an optional neighbourhood and the city run together without a
    separator; the city is the last run of capitalised words before ", ST", or, for an
    all-lowercase address, the words after a street-type suffix. City names are
    compared case- and space-insensitively, so the city is returned in lower case with
    single spaces. No-break and other wide spaces count as spaces.
    """
    address = F.regexp_replace(address, r"\h+", " ")
    head = F.regexp_extract(address, r"\A(.*), ([A-Z]{2}) [0-9]{5}(-[0-9]{4})?\s*\z", 1)
    state = F.regexp_extract(address, r"\A(.*), ([A-Z]{2}) [0-9]{5}(-[0-9]{4})?\s*\z", 2)
    capital = F.regexp_extract(head, r"([A-Z][a-zà-ÿ'.-]*(?:\s+[A-Z][a-zà-ÿ'.-]*)*)\s*\z", 1)
    suffix = "|".join(STREET_TYPES)
    lower = F.regexp_extract(head, rf"(?:{suffix})([a-zà-ÿ][a-zà-ÿ\s'.-]*)\z", 1)
    city = F.when(capital != "", capital).otherwise(lower)
    norm = F.lower(F.trim(F.regexp_replace(city, r"\s+", " ")))
    return F.struct(F.nullif(norm, F.lit("")).alias("city"), F.nullif(state, F.lit("")).alias("state"))


def _business_totals(reviews: DataFrame) -> DataFrame:
    """Per business: review rows, rated rows and star sum (partial aggregation first)."""
    return (reviews.where(F.col("business_id").isNotNull()).groupBy("business_id")
            .agg(F.count(F.lit(1)).alias("rows"), F.count("stars").alias("rated"),
                 F.sum("stars").alias("star_sum")))


def rating_by_category(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows, businesses and mean stars per category.

    Reviews are reduced to one row per business before the join, so the hot business
    costs one row; each business counts under every category of its deduplicated
    details row.
    """
    cats = (dedupe_businesses(businesses)
            .select("business_id", F.explode(category_names(F.col("categories"))).alias("category")))
    joined = _business_totals(reviews).join(cats, "business_id")
    return joined.groupBy("category").agg(
        F.count(F.lit(1)).alias("businesses"),
        F.sum("rows").cast("long").alias("review_rows"),
        (F.sum("star_sum") / F.sum("rated")).alias("avg_stars"))


def rating_by_city(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Review rows, businesses and mean stars per (city, state) of the business address."""
    places = dedupe_businesses(businesses).select(
        "business_id", city_state(F.col("full_address")).alias("p"))
    joined = _business_totals(reviews).join(places, "business_id")
    return (joined.groupBy(F.col("p.city").alias("city"), F.col("p.state").alias("state"))
            .agg(F.count(F.lit(1)).alias("businesses"),
                 F.sum("rows").cast("long").alias("review_rows"),
                 (F.sum("star_sum") / F.sum("rated")).alias("avg_stars")))


def _top_shared_pairs(reviews: DataFrame, group: str, item: str, k: int, left: str,
                      right: str, count: str) -> DataFrame:
    """The k pairs of ``item`` that meet in the most distinct ``group`` values.

    Reviews have the shape of the friendship graph, so the pruned exact pair ranking
    applies: only items in at least tau groups are paired, tau a proven lower bound of
    the k-th best count. A large group is split into hash blocks.
    """
    from kithweave.operators.graph import top_pairs_by_common_groups
    from kithweave.operators.pairs import pairs_within_groups

    inc = _incidence(reviews)
    ranked = top_pairs_by_common_groups(inc, group, item, k, left, right, count)
    if ranked is None:
        ranked = (pairs_within_groups(inc.select(group, item), group, item, left, right)
                  .groupBy(left, right).agg(F.count(F.lit(1)).alias(count))
                  .orderBy(F.desc(count), left, right).limit(k))
    return ranked


def _incidence(reviews: DataFrame) -> DataFrame:
    """Distinct (user_id, business_id) of all reviews that name both."""
    return (reviews.where(F.col("user_id").isNotNull() & F.col("business_id").isNotNull())
            .select("user_id", "business_id").distinct())


def co_reviewed_pairs(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k business pairs with the most distinct shared reviewers."""
    return _top_shared_pairs(reviews, "user_id", "business_id", k,
                             "business_a", "business_b", "shared_reviewers")


def similar_reviewers(reviews: DataFrame, k: int = 10) -> DataFrame:
    """The k reviewer pairs with the most businesses in common."""
    return _top_shared_pairs(reviews, "business_id", "user_id", k,
                             "user_a", "user_b", "shared_businesses")


def also_reviewed(reviews: DataFrame, k: int = 10) -> DataFrame:
    """For each business, the k others with the most shared reviewers, ranked from 1."""
    from kithweave.operators.graph import both_ways
    from kithweave.operators.pairs import pair_totals

    counts = pair_totals(_incidence(reviews), "user_id", "business_id", left="first_id", right="second_id",
                         count="shared_reviewers")
    best = Window.partitionBy("business_id").orderBy(F.desc("shared_reviewers"), "other_id")
    return (both_ways(counts, "first_id", "second_id", "business_id", "other_id", ["shared_reviewers"])
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k))


DRIFT_MICROS = 90 * 24 * 3600 * 1_000_000


def rating_drift(reviews: DataFrame, as_of: str | None = None) -> DataFrame:
    """Mean stars of each business in the 90 days before ``as_of`` against its earlier mean.

    ``as_of`` defaults to the latest review time; later reviews do not count.
    """
    end = F.lit(as_of).cast("timestamp") if as_of else reviews.agg(F.max("reviewed_at")).scalar()
    rated = (reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
             .select("business_id", "stars", (F.unix_micros(end) - F.unix_micros("reviewed_at")).alias("age"))
             .where("age >= 0"))
    recent = F.when(F.col("age") < DRIFT_MICROS, F.col("stars"))
    earlier = F.when(F.col("age") >= DRIFT_MICROS, F.col("stars"))
    return (rated.groupBy("business_id")
            .agg(F.avg(recent).alias("recent_avg"), F.avg(earlier).alias("earlier_avg"),
                 F.count(recent).alias("recent_rows"), F.count(earlier).alias("earlier_rows"))
            .select("business_id", "recent_avg", "earlier_avg",
                    (F.col("recent_avg") - F.col("earlier_avg")).alias("drift"), "recent_rows", "earlier_rows"))
