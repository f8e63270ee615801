"""Column expressions shared by every job."""

from ohlcforge.functions.columns import (
    DEFAULT_SCALE,
    MS_PER_DAY,
    MS_PER_HOUR,
    MS_PER_MINUTE,
    as_col,
    exact_decimal,
    exact_sum,
    floor_div,
    is_positive_number,
    iso_utc_text,
    market_symbol,
    tick_order,
    triangular,
    utc_day,
    utc_hour,
    utc_weekday,
)

__all__ = [
    "DEFAULT_SCALE",
    "MS_PER_DAY",
    "MS_PER_HOUR",
    "MS_PER_MINUTE",
    "as_col",
    "exact_decimal",
    "exact_sum",
    "floor_div",
    "is_positive_number",
    "iso_utc_text",
    "market_symbol",
    "tick_order",
    "triangular",
    "utc_day",
    "utc_hour",
    "utc_weekday",
]
