"""Structured Streaming jobs over landed review lines and review rows.

Every job takes a streaming DataFrame (normally :func:`sinks.file_stream` over a landing
folder), output folders and a checkpoint folder, and returns the started query. With
the default trigger a run processes everything that has landed and stops; pass
``trigger={"processingTime": "1 minute"}`` to keep it running and picking up new files.
Readers of each output are next to the job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithweave.functions.columns import utc_date
from kithweave.operators import reviews as rv
from kithweave.operators.relational import broadcast_if_small
from kithweave.sources import feed
from kithweave.streaming.sinks import (
    BATCH_COL, changelog_writer, latest_per_key, merge_version, read_changelog, start,
    write_batch,
)


# ---------------------------------------------------------------- landed lines -> tables

def ingest_review_feed(lines: DataFrame, sink: str, quarantine: str, checkpoint: str,
                       trigger: dict | None = None) -> StreamingQuery:
    """Append valid landed lines to a review table and rejected ones to a quarantine table.

    Each micro-batch is classified once (kept in memory for the two writes) and written
    to both tables under its batch id; a restart re-runs an unfinished batch over the
    same files and replaces its partial output, so no line is lost or repeated. Lines
    of a re-delivered file are distinct rows (their file name differs) and are kept.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        classified = feed.classify_feed(batch).persist()
        try:
            write_batch(classified.where(F.col("status") == "valid")
                        .select(*feed.PARSED_COLUMNS), sink, batch_id)
            write_batch(classified.where(F.col("status").isin("too_few_fields", "bad_stars"))
                        .select("file_name", "line_no", "line",
                                F.col("status").alias("reason")), quarantine, batch_id)
        finally:
            classified.unpersist()

    return start(lines.writeStream.foreachBatch(write), checkpoint, trigger, "ingest_review_feed")


def read_ingested(spark: SparkSession, sink: str) -> DataFrame:
    """The review table written by :func:`ingest_review_feed`."""
    return read_changelog(spark, sink).select(*feed.PARSED_COLUMNS)


def dedup_feed_by_review_id(lines: DataFrame, out: str, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep, for each review id, its first valid landed row by (arrived_at, file, line).

    The state holds one row per review id (in the RocksDB state store) and survives
    restarts through the checkpoint, so a redelivery days later is still recognised.
    Taking the least (arrived_at, file_name, line_no) rather than the first processed
    makes the result independent of how files were grouped into micro-batches.
    """
    valid = feed.classify_feed(lines).where(F.col("status") == "valid")
    first = F.min(F.struct("arrived_at", "file_name", "line_no", "user_id", "business_id",
                           "stars")).alias("first")
    agg = valid.groupBy("review_id").agg(first).select(
        "review_id", *[F.col("first")[c].alias(c) for c in
                       ["user_id", "business_id", "stars", "file_name", "line_no"]])
    return start(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
                 checkpoint, trigger, "dedup_feed_by_review_id")


def read_deduplicated(spark: SparkSession, out: str) -> DataFrame:
    return latest_per_key(read_changelog(spark, out), ["review_id"]).select(
        "review_id", "user_id", "business_id", "stars", "file_name", "line_no")


def feed_business_averages(lines: DataFrame, out: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    """Running review count and star sum per business over the valid landed lines."""
    valid = feed.classify_feed(lines).where(F.col("status") == "valid")
    agg = valid.groupBy("business_id").agg(F.count(F.lit(1)).alias("review_rows"),
                                           F.sum("stars").alias("star_sum"))
    return start(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
                 checkpoint, trigger, "feed_business_averages")


def read_business_averages(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(read_changelog(spark, out), ["business_id"])
    return latest.select("business_id", F.col("review_rows").cast("long"),
                         (F.col("star_sum") / F.col("review_rows")).alias("avg_stars"))


# ---------------------------------------------------------------- review rows as a stream

def top_rated_businesses_stream(reviews: DataFrame, businesses: DataFrame, state_out: str,
                                top_out: str, checkpoint: str, k: int = 10,
                                trigger: dict | None = None) -> StreamingQuery:
    """Maintain per-business rating totals and refresh the top-k table after every batch.

    The running totals are the stream's state (update mode). After each batch the
    changed totals are merged into a versioned table of current totals (one pass over
    the state, never over the history of batches), the totals are ranked, and the small
    top-k table, with business details, is replaced, so readers always see a complete
    ranking.
    """
    rated = reviews.where(F.col("business_id").isNotNull() & F.col("stars").isNotNull())
    agg = rated.groupBy("business_id").agg(F.count(F.lit(1)).alias("rated"),
                                           F.sum("stars").alias("star_sum"))

    def write(batch: DataFrame, batch_id: int) -> None:
        changed = batch.persist()
        try:
            totals = merge_version(changed, state_out, batch_id, ["business_id"])
        finally:
            changed.unpersist()
        avg = totals.select("business_id", (F.col("star_sum") / F.col("rated")).alias("avg_stars"))
        best = avg.orderBy(F.desc("avg_stars"), F.col("business_id")).limit(k)
        rv.rank_then_attach(best, businesses, k).write.mode("overwrite").parquet(top_out)

    return start(agg.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger,
                 "top_rated_businesses_stream")


def area_ratings_stream(reviews: DataFrame, businesses: DataFrame, area: str, sink: str,
                        checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Append reviewer and stars of each arriving review of a business in ``area``.

    A stream-static semi join against the area's business ids (broadcast when small);
    the file sink commits each batch atomically in its log, so readers never see a
    partial or repeated batch.
    """
    ids = broadcast_if_small(rv.area_business_ids(businesses, area))
    matched = reviews.join(ids, "business_id", "left_semi").select("user_id", "stars")
    return start(matched.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger, "area_ratings_stream")


def daily_review_counts_stream(reviews: DataFrame, out: str, checkpoint: str,
                               trigger: dict | None = None) -> StreamingQuery:
    """Reviews per UTC day of writing; a late row updates its own (earlier) day.

    No watermark: every day stays open, and the state is one small row per day.
    """
    dated = reviews.where(F.col("reviewed_at").isNotNull())
    agg = dated.groupBy(utc_date(F.col("reviewed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("review_rows"), F.count("stars").alias("rated"),
        F.sum("stars").alias("star_sum"))
    return start(agg.writeStream.outputMode("update").foreachBatch(changelog_writer(out)),
                 checkpoint, trigger, "daily_review_counts_stream")


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    latest = latest_per_key(read_changelog(spark, out), ["day"])
    return latest.select("day", F.col("review_rows").cast("long"),
                         (F.col("star_sum") / F.col("rated")).alias("avg_stars"))


def hourly_counts_with_watermark(reviews: DataFrame, sink: str, checkpoint: str,
                                 lateness: str = "6 hours",
                                 trigger: dict | None = None) -> StreamingQuery:
    """Reviews per hour of writing, each hour emitted once the watermark passes it.

    The watermark trails the latest reviewed_at seen by ``lateness``; an hour is final
    and appended when the watermark passes its end, and rows arriving for an hour
    already closed are dropped, which keeps the state to the open hours only.
    """
    hourly = (reviews.where(F.col("reviewed_at").isNotNull())
              .withWatermark("reviewed_at", lateness)
              .groupBy(F.window("reviewed_at", "1 hour").alias("w"))
              .agg(F.count(F.lit(1)).alias("review_rows"))
              .select(F.col("w.start").alias("hour_start"), F.col("w.end").alias("hour_end"),
                      "review_rows"))
    return start(hourly.writeStream.format("parquet").option("path", sink).outputMode("append"),
                 checkpoint, trigger, "hourly_counts_with_watermark")


__all__ = [
    "BATCH_COL", "ingest_review_feed", "read_ingested", "dedup_feed_by_review_id",
    "read_deduplicated", "feed_business_averages", "read_business_averages",
    "top_rated_businesses_stream", "area_ratings_stream", "daily_review_counts_stream",
    "read_daily_counts", "hourly_counts_with_watermark",
]
