"""The named end-to-end queries, one function per query, taking (spark, base folder).

Queries whose result can be stated exactly in plain SQL also ship that SQL in
``plans/sql/<query>.sql`` (DuckDB dialect, over views named after the tables); the test
suite runs it against the same tables and compares it with the Spark result.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    """The SQL that states what query ``name`` returns."""
    return (SQL_DIR / f"{name}.sql").read_text()


def reference_sql_names() -> list[str]:
    """Names of all queries that have reference SQL."""
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))
