"""Join two streams: landed ratings and the landed business lines that describe them.

A rating gets the details of the last line of its business that arrived no later than itself,
or else of the first one after it, however much later. Both streams run in one query, so a batch
holds what is new in either. Ratings whose details can still change wait in a table with the best
details known so far; the others go to the sink for good.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithweave.operators.relational import semi_join_small
from kithweave.session import path_exists
from kithweave.sources.business_feed import ARRIVAL, DETAILS, classify_business_feed
from kithweave.sources.feed import PARSED_COLUMNS, classify_feed
from kithweave.streaming.sinks import BATCH_COL, last_batch, start, write_batch

RATING = [*PARSED_COLUMNS, "arrived_at"]
#: How far business lines may be read out of the order in which they arrived.
LATENESS = "2 days"


def with_details(ratings: DataFrame, lines: DataFrame) -> DataFrame:
    """Ratings with ``full_address``, ``categories`` and ``details_arrived_at`` of the right line.

    The lines of a business are gathered in one array, so its ratings, however many, are
    joined without being multiplied or brought together.
    """
    wanted = semi_join_small(lines, ratings.select("business_id"), "business_id")
    of_business = wanted.groupBy("business_id").agg(
        F.array_sort(F.collect_list(F.struct(*ARRIVAL, *DETAILS))).alias("_lines"))
    joined = ratings.join(of_business, "business_id", "left")
    before = F.filter("_lines", lambda line: line["arrived_at"] <= F.col("arrived_at"))
    best = F.when(F.size(before) > 0, F.element_at(before, -1)).otherwise(F.get("_lines", F.size(before)))
    return joined.withColumn("_best", F.when(F.col("_lines").isNotNull(), best)).select(
        *RATING, *(F.col(f"_best.{c}").alias(c) for c in DETAILS), F.col("_best.arrived_at").alias("details_arrived_at"))


def attach_details_stream(ratings: DataFrame, lines: DataFrame, out: str, checkpoint: str,
                          lateness: str = LATENESS, trigger: dict | None = None) -> StreamingQuery:
    """Attach details to each valid landed rating while both streams go on.

    Below ``out``, every batch writes its folder of ``lines``, ``settled`` ratings and
    ``waiting`` ones. A batch that is repeated after a failure starts from the same
    waiting ratings and replaces its own folders, so no rating is lost or repeated. Read
    the result with :func:`read_ratings_with_details`.
    """
    both = ratings.withColumn("rating", F.lit(True)).unionByName(lines.withColumn("rating", F.lit(False)))

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch = batch.persist()
        try:
            write_batch(classify_business_feed(batch.where("not rating")).where("status = 'valid'")
                        .select(*ARRIVAL, "business_id", *DETAILS), f"{out}/lines", batch_id)
            new = classify_feed(batch.where("rating")).where("status = 'valid'").select(*RATING)
            before = f"{out}/waiting/{BATCH_COL}={batch_id - 1}"
            if path_exists(spark, before):
                new = new.unionByName(spark.read.parquet(before).select(*RATING))
            known = spark.read.parquet(f"{out}/lines").where(F.col(BATCH_COL) <= batch_id)
            # Lines that arrived up to here have all been read.
            [complete] = known.agg(F.max("arrived_at") - F.expr(f"INTERVAL {lateness}")).first()
            attached = with_details(new, known).persist()
            until = F.greatest("arrived_at", "details_arrived_at")
            settled = F.coalesce(F.col("details_arrived_at").isNotNull() & (until < F.lit(complete)), F.lit(False))
            write_batch(attached.where(settled), f"{out}/settled", batch_id)
            write_batch(attached.where(~settled), f"{out}/waiting", batch_id)
            attached.unpersist()
        finally:
            batch.unpersist()

    return start(both.writeStream.foreachBatch(write), checkpoint, trigger, "attach_details_stream")


def read_ratings_with_details(spark: SparkSession, out: str) -> DataFrame:
    """All ratings read so far, each once, with the best details known."""
    # A batch writes its waiting ratings last; without them it is not complete.
    last = last_batch(spark, f"{out}/waiting")
    settled = spark.read.parquet(f"{out}/settled").where(F.col(BATCH_COL) <= last)
    waiting = spark.read.parquet(f"{out}/waiting").where(F.col(BATCH_COL) == last)
    return settled.unionByName(waiting).select(*PARSED_COLUMNS, *DETAILS, "details_arrived_at")
