"""Delimited text formats: adjacency lines, '::' review and business lines, keyed output.

The CSV source is deliberately not used: with a multi-character separator an opening
quote would swallow the delimiter, and its writer quotes and trims values. The plain
text source and ``split`` keep every byte as it is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kithweave.functions.columns import decimal_stars, is_blank, split_tokens
from kithweave.sources.business_feed import classify_business_feed


def read_adjacency_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``user<TAB>friend,friend,...`` lines into the ``friend_lists`` shape.

    A line without a tab gives a null friend list, what follows a second tab is ignored, and
    empty lines are skipped. The result has the same columns as the ``friend_lists`` table, so every graph operator accepts
    either source.
    """
    lines = spark.read.text(path).where(~is_blank("value"))
    parts = F.split(F.col("value"), "\t", -1)
    return lines.select(
        F.get(parts, 0).alias("user_id"),
        F.get(parts, 1).alias("friends"),
    )


def _check_or_drop(df: DataFrame, ok: Column, on_error: str, what: Column) -> DataFrame:
    if on_error == "drop":
        return df.where(ok)
    if on_error == "fail":
        # raise_error sits in a filter so it is evaluated for every row; as a projected
        # column it could be pruned away and bad lines would pass.
        return df.where(F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), what))))
    raise ValueError(f"on_error must be 'fail' or 'drop', not {on_error!r}")


def read_review_lines(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read ``review_id::user_id::business_id::stars`` lines (extra fields ignored)."""
    lines = spark.read.text(path).where(~is_blank("value"))
    parts = split_tokens("value", "::")
    parsed = lines.select(
        F.col("value"),
        F.size(parts).alias("_n"),
        F.get(parts, 0).alias("review_id"),
        F.get(parts, 1).alias("user_id"),
        F.get(parts, 2).alias("business_id"),
        decimal_stars(F.get(parts, 3)).alias("stars"),
    )
    ok = (F.col("_n") >= 4) & F.col("stars").isNotNull()
    return _check_or_drop(parsed, ok, on_error, F.col("value")).drop("value", "_n")


def read_business_lines(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame:
    """Read ``business_id::full_address::categories`` lines; quotes are kept as text.

    Which lines are valid is decided as for landed lines, see
    :func:`kithweave.sources.business_feed.classify_business_feed`.
    """
    parsed = classify_business_feed(spark.read.text(path).withColumnRenamed("value", "line"))
    return (_check_or_drop(parsed.where("status != 'blank'"), F.col("status") == "valid", on_error, F.col("line"))
            .select("business_id", "full_address", "categories"))


def keyed_lines(df: DataFrame, key_cols: list[str], value_cols: list[str],
                key_sep: str = ",", field_sep: str = "\t") -> DataFrame:
    """Format rows as ``k1,k2<TAB>v1<TAB>v2`` text; nulls become empty fields."""
    def text(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    key = F.concat_ws(key_sep, *[text(c) for c in key_cols])
    return df.select(F.concat_ws(field_sep, key, *[text(c) for c in value_cols]).alias("value"))


def write_keyed(df: DataFrame, path: str, key_cols: list[str], value_cols: list[str],
                single_file: bool = False) -> None:
    """Write keyed text lines to ``path``, replacing any existing output there.

    Row order is kept: a sorted input is written as sorted part files. ``single_file``
    gathers a small result (such as a top-k report) into one file.
    """
    out = keyed_lines(df, key_cols, value_cols)
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").text(path)


def read_keyed(spark: SparkSession, path: str, schema: T.StructType,
               field_sep: str = "\t") -> DataFrame:
    """Read ``key<TAB>value...`` lines written by :func:`write_keyed` back into typed columns.

    Empty lines are skipped and the key is trimmed; fields are cast to ``schema``.
    """
    lines = spark.read.text(path).where(F.length("value") > 0)
    parts = F.split(F.col("value"), field_sep, -1)
    cols = []
    for i, field in enumerate(schema.fields):
        raw = F.get(parts, i)
        if i == 0:
            raw = F.trim(raw)
        if not isinstance(field.dataType, T.StringType):
            raw = F.nullif(raw, F.lit("")).try_cast(field.dataType)
        cols.append(raw.alias(field.name))
    return lines.select(*cols)
