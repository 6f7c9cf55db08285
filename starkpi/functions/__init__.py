"""Column helpers: exact money arithmetic, safe ratios, calendar parts and hashing."""

from starkpi.functions.columns import (
    date_key,
    format_money,
    month_factor,
    pct_change,
    quarter_num,
    ratio,
    round_ratio,
    uniform,
    utc_date,
    utc_midnight,
    year_month,
)
from starkpi.functions.dates import date_dimension

__all__ = [
    "date_dimension",
    "date_key",
    "format_money",
    "month_factor",
    "pct_change",
    "quarter_num",
    "ratio",
    "round_ratio",
    "uniform",
    "utc_date",
    "utc_midnight",
    "year_month",
]
