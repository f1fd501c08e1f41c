"""Landed business lines (``business_id::full_address::categories``) and saved ratings.

A business line is

- blank: empty, or only spaces, tabs and line ends; skipped everywhere,
- valid: with at least three fields. Empty fields at the end do not count, so
  ``id::address::`` has two; fields after the third are ignored,
- too_few_fields: everything else.

Carriage returns at a line's end are dropped; all else is kept as it is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kithweave.functions.columns import decimal_stars, split_tokens

DETAILS = ["full_address", "categories"]
#: Orders landed lines by arrival.
ARRIVAL = ["arrived_at", "file_name", "line_no"]


def classify_business_feed(feed: DataFrame) -> DataFrame:
    """Add ``status`` ('blank', 'too_few_fields', 'valid') and the parsed fields."""
    parts = split_tokens(F.regexp_replace("line", r"\r+\z", ""), "::")
    status = (F.when(F.col("line").rlike(r"\A[ \t\r\n]*\z"), "blank")
              .when(F.array_join(F.slice(parts, 3, F.greatest(F.size(parts), F.lit(1))), "") == "", "too_few_fields")
              .otherwise("valid"))
    return feed.select("*", status.alias("status"), F.get(parts, 0).alias("business_id"),
                       F.get(parts, 1).alias("full_address"), F.get(parts, 2).alias("categories"))


def valid_business_rows(feed: DataFrame) -> DataFrame:
    """Typed rows of the valid lines, each as often as it landed."""
    return (classify_business_feed(feed).where("status = 'valid'")
            .select("file_name", "line_no", "business_id", *DETAILS))


def rejected_business_rows(feed: DataFrame) -> DataFrame:
    """Non-blank invalid lines, unchanged, with the reason."""
    return (classify_business_feed(feed).where("status = 'too_few_fields'")
            .select("file_name", "line_no", "line", F.col("status").alias("reason")))


def latest_details(feed: DataFrame) -> DataFrame:
    """Each business with the details of its last valid line: both values from one line."""
    last = F.max(F.struct(*ARRIVAL, *DETAILS)).alias("_last")
    return (classify_business_feed(feed).where("status = 'valid'").groupBy("business_id").agg(last)
            .select("business_id", *(F.col(f"_last.{c}").alias(c) for c in DETAILS)))


def latest_saved_ratings(lines: DataFrame) -> DataFrame:
    """The rating of each business in the ``business_id<TAB>mean`` lines of an earlier job.

    White space around fields is dropped and fields after the second are ignored. A line
    whose second field is missing or no plain decimal number is dropped; of several lines of
    a business the last one by file and line number counts.
    """
    parts = F.split("line", "\t", -1)
    fields = lines.select("file_name", "line_no", F.btrim(F.get(parts, 0), F.lit(" \r\n")).alias("business_id"),
                          decimal_stars(F.get(parts, 1)).alias("avg_stars")).where("avg_stars IS NOT NULL")
    return fields.groupBy("business_id").agg(
        F.max_by("avg_stars", F.struct("file_name", "line_no")).alias("avg_stars"))
