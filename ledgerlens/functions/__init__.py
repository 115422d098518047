"""Column expressions shared by the reports: piece parsing, UTC calendar buckets and unit conversion."""

from ledgerlens.functions.calendar import (
    month_index,
    month_key,
    month_key_label,
    month_label,
    month_week_key,
    month_week_key_label,
    month_week_label,
    utc_day,
    week_digits,
    year_digits,
)
from ledgerlens.functions.pieces import (
    MAX_TIMESTAMP,
    as_bigint,
    as_timestamp,
    as_wei,
    integer_text,
    piece,
    split_pieces,
    string_piece,
)

__all__ = [
    "MAX_TIMESTAMP",
    "as_bigint",
    "as_timestamp",
    "as_wei",
    "integer_text",
    "month_index",
    "month_key",
    "month_key_label",
    "month_label",
    "month_week_key",
    "month_week_key_label",
    "month_week_label",
    "piece",
    "split_pieces",
    "string_piece",
    "utc_day",
    "week_digits",
    "year_digits",
]
