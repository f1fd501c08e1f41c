"""Compare a Spark DataFrame with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("friend_lists", "friend_lists_later", "reviews", "businesses", "review_feed", "business_feed",
          "saved_ratings")


def duckdb_rows(base: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 9)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, pd.Timestamp):
        if v is pd.NaT:
            return None
        return v.tz_convert("UTC").tz_localize(None) if v.tzinfo else v
    if hasattr(v, "isoformat") and not isinstance(v, str):
        ts = pd.Timestamp(v)
        return ts.tz_convert("UTC").tz_localize(None) if ts.tzinfo else ts
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(x) for x in rec))
    return out


def _key(row: tuple):
    return tuple((x is None, str(x)) for x in row)


def assert_same_rows(spark_df, base: str, sql: str, ordered: bool = False) -> int:
    """Assert the Spark result equals the SQL result as a multiset (or a sequence)."""
    expected = duckdb_rows(base, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    cols = list(expected.columns)
    g, e = _rows(got, cols), _rows(expected, cols)
    if not ordered:
        g, e = sorted(g, key=_key), sorted(e, key=_key)
    assert len(g) == len(e), f"{len(g)} rows vs {len(e)} expected"
    for a, b in zip(g, e):
        assert a == b, f"{a} != {b}"
    return len(g)
