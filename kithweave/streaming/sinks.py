"""Restart-safe sinks and stream helpers.

Exactly-once output comes from two properties together: the checkpoint records which
source files each micro-batch covered, so a restart replays an unfinished batch with
the same batch id and the same rows; and every sink write for a batch goes to a folder
named after that batch id and replaces it, so a replay overwrites a partial attempt
instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from kithweave.session import hadoop_path, path_exists, remove_path, shuffle_parts_up_to

BATCH_COL = "batch_id"

# Version folders written by this process; only these are ever removed again.
_WRITTEN_HERE: set[str] = set()


def file_stream(spark: SparkSession, path: str, schema: StructType,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the Parquet files landing in ``path``, oldest first.

    New files are picked up while the query runs; ``max_files_per_trigger`` bounds a
    micro-batch so a backlog is worked off in arrival order. No file is too old to be read:
    one that was dated long before the others still counts when it lands.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)


def write_batch(df: DataFrame, root: str, batch_id: int) -> None:
    """Replace the folder of one micro-batch under ``root`` with ``df``."""
    df.write.mode("overwrite").parquet(f"{root}/{BATCH_COL}={batch_id}")


def changelog_writer(root: str) -> Callable[[DataFrame, int], None]:
    """foreachBatch function appending each batch's updated rows as its own folder."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(df, root, batch_id)
    return write


def read_changelog(spark: SparkSession, root: str) -> DataFrame:
    """All rows written by a changelog sink, with their batch id."""
    return spark.read.parquet(root)


def last_batch(spark: SparkSession, root: str) -> int:
    """Number of the last batch whose folder under ``root`` is complete, also if it has no rows."""
    path, fs = hadoop_path(spark, root)
    done = [entry.getPath().getName() for entry in fs.listStatus(path)
            if path_exists(spark, f"{entry.getPath()}/_SUCCESS")]
    return max(int(name.removeprefix(f"{BATCH_COL}=")) for name in done)


def latest_per_key(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """The newest version of every key: the row written by the highest batch id.

    Update-mode aggregations emit a key's full new value whenever it changes, so the
    newest row is the current state.
    """
    values = [c for c in changelog.columns if c not in keys and c != BATCH_COL]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COL)).alias("_v")
    return changelog.groupBy(*keys).agg(newest).select(*keys, *[F.col("_v")[c].alias(c)
                                                                 for c in values])


def merge_version(batch: DataFrame, root: str, batch_id: int, keys: list[str]) -> DataFrame:
    """Write version ``batch_id`` of a keyed table: the previous version with the batch's
    keys replaced by the batch's rows. Returns the new version.

    Update-mode aggregations emit the full new value of every key they change, so the
    version is the current state. A replayed batch rewrites its version from the
    same previous version and the same rows, so replays are harmless. Versions older
    than the previous one are removed if this process wrote them; versions left by an
    earlier run stay for the operator to prune.
    """
    spark = batch.sparkSession
    prev = f"{root}/v={batch_id - 1}"
    if batch_id > 0 and path_exists(spark, prev):
        old = spark.read.parquet(prev)
        merged = old.join(batch.select(*keys), keys, "left_anti").unionByName(batch)
    elif batch_id > 0 and path_exists(spark, root):
        raise RuntimeError(f"version {batch_id - 1} of {root} is missing; cannot merge batch {batch_id}")
    else:
        merged = batch
    path = f"{root}/v={batch_id}"
    merged.write.mode("overwrite").parquet(path)
    _WRITTEN_HERE.add(path)
    old_path = f"{root}/v={batch_id - 2}"
    if old_path in _WRITTEN_HERE:
        remove_path(spark, old_path)
        _WRITTEN_HERE.discard(old_path)
    return spark.read.parquet(path)


def start(df_writer, checkpoint: str, trigger: dict | None = None,
          query_name: str | None = None) -> StreamingQuery:
    """Start a stream with its checkpoint; by default run until caught up, then stop.

    A new stream keeps its state in at most one part per core. Every micro-batch opens and
    commits each part, however few rows changed, so that more parts only add fixed cost.
    """
    w = df_writer.option("checkpointLocation", checkpoint)
    if query_name:
        w = w.queryName(query_name)
    w = w.trigger(**(trigger or {"availableNow": True}))
    spark = SparkSession.active()
    with shuffle_parts_up_to(spark, spark.sparkContext.defaultParallelism):
        return w.start()


def run_to_end(query: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait for a caught-up run to finish and surface its failure, if any."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")
