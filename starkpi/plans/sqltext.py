"""Fragments for the reference SQL texts (DuckDB dialect).

DuckDB divides decimals as doubles, so exact rounding is written with integer arithmetic
on whole cents: ``sign(n) * sign(d) * ((2|n| * 10^p + |d|) // (2|d|))`` in units of 10^-p.
"""

from __future__ import annotations


def cents(expr: str) -> str:
    """A two-decimal money expression as an exact integer number of cents."""
    return f"CAST(({expr}) * 100 AS HUGEINT)"


def round_div(num: str, den: str, places: int = 2, out: str = "DECIMAL(10,2)") -> str:
    """num / den rounded half away from zero; num and den are exact integer expressions."""
    scale = 10**places
    unit = "0." + "0" * (places - 1) + "1"
    q = f"sign({num}) * sign({den}) * ((2 * abs({num}) * {scale} + abs({den})) // (2 * abs({den})))"
    return f"CASE WHEN ({den}) <> 0 THEN CAST(CAST({q} AS DECIMAL(38,0)) * {unit} AS {out}) END"


def ratio(num: str, den: str) -> str:
    """num / den as a double, NULL when den is NULL or zero."""
    return f"CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def pct(num: str, den: str) -> str:
    """100 x num / den as a double, NULL when den is NULL or zero."""
    return f"CASE WHEN ({den}) <> 0 THEN 100.0 * CAST({num} AS DOUBLE) / CAST({den} AS DOUBLE) END"


def pct_change(cur: str, prev: str) -> str:
    """100 x (cur - prev) / prev as a double, NULL when prev is NULL or zero."""
    return f"CASE WHEN ({prev}) <> 0 THEN 100.0 * CAST(({cur}) - ({prev}) AS DOUBLE) / CAST({prev} AS DOUBLE) END"


def round_pct_change(cur: str, prev: str) -> str:
    """100 x (cur - prev) / prev of two money values, rounded to DECIMAL(10,2)."""
    return round_div(f"100 * ({cents(cur)} - {cents(prev)})", cents(prev))
