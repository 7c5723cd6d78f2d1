"""Column expressions: time zones, exact decimal rounding and column helpers."""

from tidemark.functions.columns import all_of, as_list, rows_equal, to_col, trim_space
from tidemark.functions.numeric import (
    cents_to_double,
    exact_price,
    percent_deviation,
    round_div_half_away,
    rounded_mean,
    rounded_mean_of,
)
from tidemark.functions.time import (
    epoch_seconds_to_date,
    instant_date,
    on_or_after_days_before,
    parse_instant,
    time_of_day,
    wall_clock,
)

__all__ = [
    "all_of",
    "as_list",
    "cents_to_double",
    "epoch_seconds_to_date",
    "exact_price",
    "instant_date",
    "on_or_after_days_before",
    "parse_instant",
    "percent_deviation",
    "round_div_half_away",
    "rounded_mean",
    "rounded_mean_of",
    "rows_equal",
    "time_of_day",
    "to_col",
    "trim_space",
    "wall_clock",
]
