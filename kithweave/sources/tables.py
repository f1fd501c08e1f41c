"""Typed Parquet tables the jobs read.

Each table is read with an explicit schema, so a scan never infers types and only the
selected columns are read (column pruning reaches the Parquet reader).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from kithweave.session import table_path

FRIEND_LISTS = T.StructType([
    T.StructField("user_id", T.StringType(), False),
    T.StructField("friends", T.StringType(), True),
])

REVIEWS = T.StructType([
    T.StructField("review_id", T.StringType(), False),
    T.StructField("user_id", T.StringType(), True),
    T.StructField("business_id", T.StringType(), True),
    T.StructField("stars", T.DoubleType(), True),
    T.StructField("review_text", T.StringType(), True),
    T.StructField("reviewed_at", T.TimestampType(), True),
    T.StructField("ingested_at", T.TimestampType(), False),
])

BUSINESSES = T.StructType([
    T.StructField("business_id", T.StringType(), False),
    T.StructField("full_address", T.StringType(), True),
    T.StructField("categories", T.StringType(), True),
])

REVIEW_FEED = T.StructType([
    T.StructField("line", T.StringType(), False),
    T.StructField("file_name", T.StringType(), False),
    T.StructField("line_no", T.LongType(), False),
    T.StructField("arrived_at", T.TimestampType(), False),
])

# Landed business lines have the shape of landed review lines.
BUSINESS_FEED = REVIEW_FEED

SAVED_RATINGS = T.StructType(REVIEW_FEED.fields[:3])

SCHEMAS = {
    "friend_lists": FRIEND_LISTS,
    "friend_lists_later": FRIEND_LISTS,
    "reviews": REVIEWS,
    "businesses": BUSINESSES,
    "review_feed": REVIEW_FEED,
    "business_feed": BUSINESS_FEED,
    "saved_ratings": SAVED_RATINGS,
}


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read table ``name`` from ``<base>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def friend_lists(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "friend_lists")


def reviews(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "reviews")


def businesses(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "businesses")


def review_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "review_feed")


def friend_lists_later(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "friend_lists_later")


def business_feed(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "business_feed")


def saved_ratings(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "saved_ratings")
