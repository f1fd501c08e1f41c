"""Alerts for businesses whose recent ratings fall well below their earlier ones.

The stream keeps one total for each business and day. A rating is recent for 90 days and
earlier from then on, so a business's means change only on days on which it was rated and 90 days
after them; between those days nothing needs to be computed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from kithweave.functions.columns import utc_date
from kithweave.session import path_exists
from kithweave.streaming.sinks import BATCH_COL, last_batch, merge_version, start, write_batch

RECENT_DAYS = 90
#: How far the recent mean must lie below the earlier one; a little less, for rounding.
DROP = 1 - 1e-9


def daily_totals(reviews: DataFrame) -> DataFrame:
    """Number and sum of the finite stars of every business and UTC day of arrival."""
    stars = F.when(F.abs("stars") < float("inf"), F.col("stars"))
    return (reviews.groupBy("business_id", utc_date(F.col("ingested_at")).alias("day"))
            .agg(F.count(stars).alias("n"), F.coalesce(F.sum(stars), F.lit(0.0)).alias("total")))


def rating_alerts(totals: DataFrame) -> DataFrame:
    """One row for each business and day on which its mean has dropped but had not the day before.

    Takes daily totals; days count up to the last one of them.
    """
    last = totals.agg(F.max("day")).first()[0]
    rated = totals.where("business_id IS NOT NULL AND n > 0")
    # A day's ratings come in, and later pass from the recent ones to the earlier ones.
    moves = rated.select("business_id", F.expr(
        f"stack(2, day, n, total, 0L, 0D, date_add(day, {RECENT_DAYS}), -n, -total, n, total)"
        " AS (day, recent_n, recent, earlier_n, earlier)"))
    parts = ("recent_n", "recent", "earlier_n", "earlier")
    by_day = moves.where(F.col("day") <= F.lit(last)).groupBy("business_id", "day").agg(
        *(F.sum(c).alias(c) for c in parts))
    in_order = Window.partitionBy("business_id").orderBy("day")
    means = (by_day.select("business_id", "day", *(F.sum(c).over(in_order).alias(c) for c in parts))
             .select("business_id", "day", *(F.when(F.col(f"{c}_n") > 0, F.col(c) / F.col(f"{c}_n")).alias(f"{c}_avg")
                                             for c in ("recent", "earlier"))))
    low = F.coalesce(F.col("earlier_avg") - F.col("recent_avg") >= DROP, F.lit(False))
    return (means.withColumn("low", low).withColumn("before", F.lag("low", 1, False).over(in_order))
            .where("low AND NOT before").select("business_id", "day", "recent_avg", "earlier_avg"))


def rating_alerts_stream(reviews: DataFrame, totals_out: str, sink: str, checkpoint: str,
                         trigger: dict | None = None) -> StreamingQuery:
    """Append an alert to ``sink`` for every drop, while reviews arrive in ``ingested_at`` order.

    A day is judged once reviews of a later day have been read. Each batch judges the days
    since the one that was open before it and writes them to its own folder, also when it is
    repeated, so no alert is lost or doubled. :func:`read_rating_alerts` adds the open day.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        spark, changed = batch.sparkSession, batch.persist()
        try:
            before = f"{totals_out}/v={batch_id - 1}"
            judged = spark.read.parquet(before).agg(F.max("day")).first()[0] if path_exists(spark, before) else None
            totals = merge_version(changed, totals_out, batch_id, ["business_id", "day"])
        finally:
            changed.unpersist()
        open_day = totals.agg(F.max("day")).first()[0]
        new = (F.col("day") < F.lit(open_day)) & (F.lit(judged is None) | (F.col("day") >= F.lit(judged)))
        write_batch(rating_alerts(totals).where(new), sink, batch_id)

    return start(daily_totals(reviews).writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger,
                 "rating_alerts_stream")


def read_rating_alerts(spark: SparkSession, totals_out: str, sink: str) -> DataFrame:
    """All alerts in the sink, and those of the day that is still open."""
    last = last_batch(spark, sink)
    totals = spark.read.parquet(f"{totals_out}/v={last}")
    open_day = totals.agg(F.max("day")).first()[0]
    return (spark.read.parquet(sink).where(F.col(BATCH_COL) <= last).drop(BATCH_COL)
            .unionByName(rating_alerts(totals).where(F.col("day") == F.lit(open_day))))
