"""Spark session defaults and the shared work folder for checkpoints and staged tables."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC timestamps, adaptive execution with skew-join
# splitting, and the RocksDB state store so streaming state can exceed the heap.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


# Settings for large inputs (tens of terabytes on hundreds of executors). Shuffle
# partitions start high and adaptive execution coalesces them towards 256 MB each,
# so no reducer holds more than it can sort in memory; scan splits stay at 256 MB;
# a partition is treated as skewed above 5x the median and 512 MB and split in joins;
# broadcasts stay below 64 MB (sides the library broadcasts are also size-checked).
CLUSTER_CONF = {
    "spark.sql.shuffle.partitions": "20000",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "256m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64m",
    "spark.sql.files.maxPartitionBytes": "256m",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "512m",
    "spark.sql.autoBroadcastJoinThreshold": "64m",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "64m",
    "spark.sql.parquet.filterPushdown": "true",
}


def build_session(master: str | None = None, app_name: str = "kithweave",
                  shuffle_partitions: int | None = None,
                  extra_conf: dict[str, str] | None = None,
                  cluster: bool = False) -> SparkSession:
    """Create (or reuse) a session with the library defaults.

    ``master`` is only set when given, so cluster launches keep the master chosen by
    ``spark-submit``. ``cluster=True`` adds :data:`CLUSTER_CONF` for large inputs.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(CLUSTER_CONF if cluster else {})}.items():
        builder = builder.config(key, value)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    for key, value in (extra_conf or {}).items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("WARN")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    On a cluster the setting must be given (a machine-local folder would vanish with
    the executor that wrote it). In local mode, when unset, a fresh folder under the
    system temp directory is created and registered.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if not root:
        if not _is_local(spark):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; iterative and staged jobs need a "
                "shared folder on a cluster")
        root = tempfile.mkdtemp(prefix="kithweave-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(base: str, name: str) -> str:
    """Path of table ``name`` stored as ``<base>/<name>.parquet``."""
    return os.path.join(base, f"{name}.parquet")


@contextmanager
def shuffle_files_removed(spark: SparkSession) -> Iterator[None]:
    """Have each query that runs in this block remove its shuffle files when it ends.

    Otherwise they stay until the launching process collects its garbage, and a job of
    many steps fills the disks with shuffles that nobody reads again.
    """
    name = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "true")
    try:
        yield
    finally:
        spark.conf.set(name, before)


@contextmanager
def shuffle_parts_up_to(spark: SparkSession, most: int) -> Iterator[None]:
    """Have queries that start in this block shuffle into ``most`` parts, or fewer if the session says so."""
    name = "spark.sql.shuffle.partitions"
    before = spark.conf.get(name)
    spark.conf.set(name, str(min(int(before), most)))
    try:
        yield
    finally:
        spark.conf.set(name, before)


class StateTables:
    """Per-round state of an iterative job, stored as Parquet tables in the shared folder.

    ``put`` writes a round's state and reads it back, which cuts the lineage completely:
    the next round plans against a plain file scan (a checkpointed DataFrame would keep
    the whole history of plans for its statistics, so planning would slow down with
    every round). The tables sit under the shared checkpoint folder, so they survive
    the loss of any executor. ``drop_older`` removes rounds this object wrote itself and
    no longer needs; nothing else is ever deleted.
    """

    def __init__(self, spark: SparkSession, name: str):
        self.spark = spark
        self.root = work_dir(spark, name)
        self.written: list[str] = []
        self.rounds = 0

    def put(self, df, keep: int | None = 2):
        """Write ``df`` as the next table and read it back; keep only the newest ``keep``
        tables (at least the one just written), or all of them when ``keep`` is None."""
        path = f"{self.root}/round-{self.rounds:05d}"
        self.rounds += 1
        with shuffle_files_removed(self.spark):
            df.write.mode("overwrite").parquet(path)
        self.written.append(path)
        if keep is not None:
            self.drop_older(max(keep, 1))
        return self.spark.read.parquet(path)

    def result(self, df):
        """The rows of ``df`` as a DataFrame that needs none of these tables any more.

        It is checkpointed, and all tables of this object go. Spark's cleaner removes the
        checkpoint itself once no DataFrame refers to it (see
        ``spark.cleaner.referenceTracking.cleanCheckpoints`` in :data:`DEFAULT_CONF`).
        """
        checkpoint_root(self.spark)
        out = self.put(df, keep=None).checkpoint()
        self.drop_older(0)
        return out

    def drop_older(self, keep: int) -> None:
        old = self.written[:len(self.written) - keep] if keep else self.written
        for path in old:
            remove_path(self.spark, path)
        self.written = self.written[len(old):]


def hadoop_path(spark: SparkSession, path: str):
    """``path`` and its file system (local, HDFS, object store) as Hadoop objects."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS, object store)."""
    p, fs = hadoop_path(spark, path)
    return bool(fs.exists(p))


def remove_path(spark: SparkSession, path: str) -> None:
    """Delete a folder the calling job created itself; callers never pass user paths."""
    p, fs = hadoop_path(spark, path)
    fs.delete(p, True)
