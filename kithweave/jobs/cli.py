"""Command-line launchers: ``python -m kithweave.jobs <job> <args>``.

Inputs are either plain text files (adjacency lines ``user<TAB>f,f,...`` and
``::``-separated review and business lines) or Parquet tables, chosen with
``--input-format``. Every job replaces its output folder.

Jobs
  mutual-friends   IN OUT USER1 USER2   common friends of two members  -> 'a,b<TAB>list'
  top-pairs        IN OUT [--doubled]   ten pairs by common friends    -> 'a,b<TAB>count'
  pair-files       IN OUT [--files N]   common friends of all pairs    -> N sorted files
  top-rated        REVIEWS BUSINESSES OUT --stage DIR
                                        ten best-rated businesses      -> 'id<TAB>addr<TAB>cats<TAB>mean'
  ratings-in-area  BUSINESSES REVIEWS OUT [--area TEXT]
                                        ratings of an area's businesses -> 'user<TAB>stars', by user
  feed-top-rated   FEED BUSINESSES OUT  top-rated job over landed lines (invalid lines dropped)
  read-feed        FEED OUT [--strict]  typed rows of the valid landed lines (Parquet); with
                                        --strict any invalid line fails the job, writing nothing
  quarantine       FEED OUT             rejected landed lines with their reason (Parquet)
  ingest-stream    LANDING SINK QUARANTINE CHECKPOINT [--every SECONDS]
                                        continuous ingest of landed line files
"""

from __future__ import annotations

import argparse
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kithweave.operators import graph
from kithweave.operators import reviews as rv
from kithweave.operators.relational import cluster_by_pair, sort_by_key, staged, top_k
from kithweave.session import build_session
from kithweave.sources import feed, tables, text


def _adjacency(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return text.read_adjacency_lines(spark, path)
    return spark.read.schema(tables.FRIEND_LISTS).parquet(path)


def _reviews(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return text.read_review_lines(spark, path, on_error="fail")
    return spark.read.schema(tables.REVIEWS).parquet(path)


def _businesses(spark: SparkSession, path: str, fmt: str) -> DataFrame:
    if fmt == "text":
        return text.read_business_lines(spark, path, on_error="fail")
    return spark.read.schema(tables.BUSINESSES).parquet(path)


def mutual_friends(spark, a) -> None:
    rows = graph.mutual_friends_of_pair(_adjacency(spark, a.input, a.input_format), a.user1, a.user2)
    text.write_keyed(rows, a.output, ["user_a", "user_b"], ["mutual_friends"], single_file=True)


def top_pairs(spark, a) -> None:
    ranked = graph.top_mutual_friend_pairs(_adjacency(spark, a.input, a.input_format), a.k,
                                           double_count=a.doubled)
    value = "score" if a.doubled else "mutual_count"
    text.write_keyed(ranked.orderBy(F.desc(value), "user_a", "user_b"), a.output,
                     ["user_a", "user_b"], [value], single_file=True)


def pair_files(spark, a) -> None:
    rows = graph.common_friends(_adjacency(spark, a.input, a.input_format))
    text.write_keyed(cluster_by_pair(rows, a.files, ["user_a", "user_b"]), a.output,
                     ["user_a", "user_b"], ["mutual_friends"])


def top_rated(spark, a) -> None:
    ratings = _reviews(spark, a.reviews, a.input_format).select("business_id", "stars")
    avg = rv.average_rating(ratings).select("business_id", "avg_stars")
    ranked = staged(top_k(avg, a.k, [F.desc("avg_stars"), F.col("business_id")]), a.stage)
    out = rv.rank_then_attach(ranked, _businesses(spark, a.businesses, a.input_format), a.k)
    text.write_keyed(out, a.output, ["business_id"], ["full_address", "categories", "avg_stars"],
                     single_file=True)


def ratings_in_area(spark, a) -> None:
    rows = rv.ratings_in_area(_reviews(spark, a.reviews, a.input_format),
                              _businesses(spark, a.businesses, a.input_format), a.area)
    text.write_keyed(sort_by_key(rows, "user_id"), a.output, ["user_id"], ["stars"])


def _feed(spark, path: str) -> DataFrame:
    return spark.read.schema(tables.REVIEW_FEED).parquet(path)


def feed_top_rated(spark, a) -> None:
    ratings = feed.valid_feed_rows(_feed(spark, a.feed)).select("business_id", "stars")
    avg = rv.average_rating(ratings).select("business_id", "avg_stars")
    best = top_k(avg, a.k, [F.desc("avg_stars"), F.col("business_id")])
    out = rv.rank_then_attach(best, _businesses(spark, a.businesses, a.input_format), a.k)
    text.write_keyed(out, a.output, ["business_id"], ["full_address", "categories", "avg_stars"],
                     single_file=True)


def read_feed(spark, a) -> None:
    lines = _feed(spark, a.feed)
    if a.strict:
        bad = feed.first_invalid_line(lines)
        if bad is not None:
            raise SystemExit(f"invalid review line {bad[0]}:{bad[1]} ({bad[2]}); nothing written")
    feed.valid_feed_rows(lines).write.mode("overwrite").parquet(a.output)


def quarantine(spark, a) -> None:
    feed.rejected_feed_rows(_feed(spark, a.feed)).write.mode("overwrite").parquet(a.output)


def ingest_stream(spark, a) -> None:
    from kithweave.streaming import jobs
    from kithweave.streaming.sinks import file_stream

    lines = file_stream(spark, a.landing, tables.REVIEW_FEED, a.max_files)
    trigger = {"processingTime": f"{a.every} seconds"} if a.every else None
    query = jobs.ingest_review_feed(lines, a.sink, a.quarantine, a.checkpoint, trigger)
    query.awaitTermination()


def parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="python -m kithweave.jobs", description=__doc__,
                                formatter_class=argparse.RawDescriptionHelpFormatter)
    p.add_argument("--master", default=None, help="Spark master; omit under spark-submit")
    p.add_argument("--input-format", choices=["text", "parquet"], default="text")
    p.add_argument("--cluster", action="store_true",
                   help="use the settings for large inputs (see kithweave.session.CLUSTER_CONF)")
    sub = p.add_subparsers(dest="job", required=True)

    s = sub.add_parser("mutual-friends")
    s.add_argument("input"), s.add_argument("output"), s.add_argument("user1"), s.add_argument("user2")
    s.set_defaults(run=mutual_friends)

    s = sub.add_parser("top-pairs")
    s.add_argument("input"), s.add_argument("output")
    s.add_argument("--k", type=int, default=10), s.add_argument("--doubled", action="store_true")
    s.set_defaults(run=top_pairs)

    s = sub.add_parser("pair-files")
    s.add_argument("input"), s.add_argument("output"), s.add_argument("--files", type=int, default=8)
    s.set_defaults(run=pair_files)

    s = sub.add_parser("top-rated")
    s.add_argument("reviews"), s.add_argument("businesses"), s.add_argument("output")
    s.add_argument("--stage", required=True), s.add_argument("--k", type=int, default=10)
    s.set_defaults(run=top_rated)

    s = sub.add_parser("ratings-in-area")
    s.add_argument("businesses"), s.add_argument("reviews"), s.add_argument("output")
    s.add_argument("--area", default="Palo Alto")
    s.set_defaults(run=ratings_in_area)

    s = sub.add_parser("feed-top-rated")
    s.add_argument("feed"), s.add_argument("businesses"), s.add_argument("output")
    s.add_argument("--k", type=int, default=10)
    s.set_defaults(run=feed_top_rated)

    s = sub.add_parser("read-feed")
    s.add_argument("feed"), s.add_argument("output"), s.add_argument("--strict", action="store_true")
    s.set_defaults(run=read_feed)

    s = sub.add_parser("quarantine")
    s.add_argument("feed"), s.add_argument("output")
    s.set_defaults(run=quarantine)

    s = sub.add_parser("ingest-stream")
    for name in ("landing", "sink", "quarantine", "checkpoint"):
        s.add_argument(name)
    s.add_argument("--every", type=int, default=0, help="seconds between batches; 0 = run once")
    s.add_argument("--max-files", type=int, default=None)
    s.set_defaults(run=ingest_stream)
    return p


def main(argv: list[str] | None = None) -> int:
    args = parser().parse_args(argv)
    spark = build_session(args.master, app_name=f"kithweave-{args.job}", cluster=args.cluster)
    args.run(spark, args)
    return 0


if __name__ == "__main__":
    sys.exit(main())
