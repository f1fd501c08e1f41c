"""Column expressions shared by the operators (all built-in Spark functions)."""

from kithweave.functions.columns import (
    by_length_then_text,
    decimal_stars,
    is_blank,
    pair_high,
    pair_low,
    split_tokens,
    utc_date,
)

__all__ = [
    "by_length_then_text",
    "decimal_stars",
    "is_blank",
    "pair_high",
    "pair_low",
    "split_tokens",
    "utc_date",
]
