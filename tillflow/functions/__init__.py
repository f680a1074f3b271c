"""Shared column expressions."""

from tillflow.functions.cleaning import (
    NULL_TOKENS,
    exact_sum,
    null_tokens_to_null,
    strip,
    title_case,
    to_instant,
    to_money,
    to_whole,
    utc_day,
    utc_month,
)

__all__ = [
    "NULL_TOKENS",
    "exact_sum",
    "null_tokens_to_null",
    "strip",
    "title_case",
    "to_instant",
    "to_money",
    "to_whole",
    "utc_day",
    "utc_month",
]
