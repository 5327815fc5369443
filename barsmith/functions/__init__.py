"""Column expressions built only from Spark's built-in functions."""

from barsmith.functions.columns import (
    epoch_to_exchange_time,
    nan_to_null,
    parse_bar_time,
    safe_div,
    utc_day,
    utc_hour_start,
    whole_window,
)

__all__ = [
    "epoch_to_exchange_time",
    "nan_to_null",
    "parse_bar_time",
    "safe_div",
    "utc_day",
    "utc_hour_start",
    "whole_window",
]
