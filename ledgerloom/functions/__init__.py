"""Column expressions shared by the jobs: missing-value tests, number and
timestamp parsing, calendar parts."""

from ledgerloom.functions.columns import (
    MISSING_TOKENS,
    WEEKDAYS,
    calendar_columns,
    date_key,
    is_missing,
    null_if_missing,
    weekday_name,
)

__all__ = [
    "MISSING_TOKENS",
    "WEEKDAYS",
    "calendar_columns",
    "date_key",
    "is_missing",
    "null_if_missing",
    "weekday_name",
]
