"""General relational building blocks: top-k, checked broadcast joins, dedupe, staging."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A join side is broadcast only when it is shown to have at most this many rows and bytes.
DEFAULT_BROADCAST_ROWS = 2_000_000
BROADCAST_BYTES = 64 << 20


def top_k(df: DataFrame, k: int, order: list[Column]) -> DataFrame:
    """The first ``k`` rows by ``order``; fewer only when fewer rows exist.

    ``orderBy(...).limit(k)`` plans as TakeOrderedAndProject: every task keeps a k-row
    heap and only k rows per task cross the network, so it works at any input size.
    """
    return df.orderBy(*order).limit(k)


def broadcast_if_small(side: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS,
                       known_rows: int | None = None) -> DataFrame:
    """Mark ``side`` for broadcast only when its size is proven small.

    ``known_rows`` is a bound the caller can prove (for example the k of a top-k);
    without one its rows and bytes are summed per task, which runs the side once and
    suits filtered or aggregated sides whose size is not known in advance. Larger sides
    are left to a shuffle join (with AQE's skew splitting), so the plan stays correct
    whatever the data size.
    """
    if known_rows is not None and known_rows <= max_rows:
        return F.broadcast(side)
    width = F.octet_length(F.to_json(F.struct(*side.columns)))
    rows, size = side.agg(F.count(F.lit(1)), F.coalesce(F.sum(width), F.lit(0))).first()
    return F.broadcast(side) if rows <= max_rows and size <= BROADCAST_BYTES else side


def semi_join_small(facts: DataFrame, keys: DataFrame, on: str | list[str],
                    max_rows: int = DEFAULT_BROADCAST_ROWS,
                    known_rows: int | None = None) -> DataFrame:
    """Rows of ``facts`` whose key is in ``keys``; repeated keys never multiply rows.

    The key set is broadcast (a map-side hash join, no shuffle of the facts) when it
    is provably small; otherwise a shuffled semi join is used.
    """
    cols = [on] if isinstance(on, str) else list(on)
    small = broadcast_if_small(keys.select(*cols).distinct(), max_rows, known_rows)
    return facts.join(small, cols, "left_semi").select(*facts.columns)


def greatest_per_key(df: DataFrame, key: str, value_cols: list[str]) -> DataFrame:
    """One row per ``key``: the greatest tuple of ``value_cols`` in binary order.

    A null sorts below any text. All values come from one input row, and repeated
    rows change nothing. Partial aggregation keeps hot keys cheap.
    """
    best = F.max(F.struct(*[F.col(c) for c in value_cols])).alias("_best")
    return df.groupBy(key).agg(best).select(key, *[F.col("_best")[c].alias(c) for c in value_cols])


def tagged_union(sources: dict[str, DataFrame], source_col: str = "source") -> DataFrame:
    """UNION ALL of differently shaped inputs, each row marked with its origin."""
    out = None
    for name, df in sources.items():
        tagged = df.withColumn(source_col, F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    if out is None:
        raise ValueError("tagged_union needs at least one source")
    return out


def sort_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Total order by key; range-partitioned, so part files are sorted in name order."""
    return df.orderBy(*keys)


def cluster_by_pair(df: DataFrame, n: int, keys: list[str]) -> DataFrame:
    """Hash-partition into ``n`` partitions by ``keys`` and sort each partition.

    All rows of one key land in one partition (one output file), sorted within it.
    """
    return df.repartition(n, *keys).sortWithinPartitions(*keys)


def staged(df: DataFrame, stage_dir: str | None, fmt: str = "parquet") -> DataFrame:
    """Store ``df`` under ``stage_dir`` (replacing what was there) and read it back.

    With no ``stage_dir`` the plan stays one lazy pipeline. Staging cuts the lineage and
    lets a later step, or a rerun after a failure, start from the stored result.
    """
    if not stage_dir:
        return df
    df.write.mode("overwrite").format(fmt).save(stage_dir)
    return df.sparkSession.read.format(fmt).load(stage_dir)


def staged_pipeline(first: Callable[[], DataFrame],
                    second: Callable[[DataFrame], DataFrame],
                    stage_dir: str | None = None) -> DataFrame:
    """Run ``first``, optionally stage its result, and feed it to ``second``.

    Job chaining as a pipeline: a failure of the first step propagates before the
    second reads anything, and a rerun replaces the stale staged result.
    """
    return second(staged(first(), stage_dir))
