"""Column expressions shared by the operators; all are Spark built-ins."""

from paylens.functions.columns import (
    game_key,
    month_start,
    months_between_months,
    not_equal_or_unknown,
    strip_ws,
    to_money_sum,
    utc_date,
    utc_midnight,
)

__all__ = [
    "game_key",
    "month_start",
    "months_between_months",
    "not_equal_or_unknown",
    "strip_ws",
    "to_money_sum",
    "utc_date",
    "utc_midnight",
]
