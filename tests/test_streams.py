"""Streams keep their state in no more parts than there are cores."""

from __future__ import annotations

import os

from kithweave.session import shuffle_parts_up_to, work_dir
from kithweave.sources.tables import REVIEWS, reviews
from kithweave.streaming import jobs
from kithweave.streaming.sinks import file_stream, run_to_end


def test_state_parts_follow_cores(spark, sf001):
    root = work_dir(spark, "state-parts")
    landing, out, ckpt = (os.path.join(root, x) for x in ("landing", "out", "ckpt"))
    reviews(spark, sf001).write.parquet(landing)
    name, cores = "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
    before = spark.conf.get(name)
    spark.conf.set(name, str(4 * cores))
    try:
        query = jobs.daily_review_counts_stream(file_stream(spark, landing, REVIEWS), out, ckpt)
        assert spark.conf.get(name) == str(4 * cores)
        run_to_end(query)
        parts = {s["numShufflePartitions"] for p in query.recentProgress for s in p["stateOperators"]}
        assert parts == {cores}
        with shuffle_parts_up_to(spark, 8 * cores):
            assert spark.conf.get(name) == str(4 * cores)
    finally:
        spark.conf.set(name, before)
