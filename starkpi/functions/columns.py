"""Scalar column expressions used across the reports.

All helpers return JVM-side expressions (no Python UDFs), so they stay inside whole-stage
code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ColumnOrName = Column | str

MICROS_PER_DAY = 86_400_000_000

# Seasonal price factor per calendar month: a summer discount in July to September and a
# holiday uplift in November and December; every other month is priced at 1.
SUMMER_MONTHS = (7, 8, 9)
SUMMER_FACTOR = "0.84"
HOLIDAY_MONTHS = (11, 12)
HOLIDAY_FACTOR = "1.06"

# Quarter labels in calendar order.
QUARTER_LABELS = ("Q1", "Q2", "Q3", "Q4")


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: ColumnOrName, den: ColumnOrName) -> Column:
    """num / den as a double; NULL when either side is NULL or den is zero.

    The exact values are cast to double first and then divided, so the result is the
    correctly rounded double of the exact quotient's inputs.
    """
    n = _col(num).cast("double")
    d = _col(den).cast("double")
    return F.when(d != 0, n / d)


def pct_change(cur: ColumnOrName, prev: ColumnOrName) -> Column:
    """100 x (cur - prev) / prev as a double; NULL when prev is NULL or zero."""
    cur, prev = _col(cur), _col(prev)
    return F.when(prev != 0, F.lit(100.0) * (cur - prev).cast("double") / prev.cast("double"))


def round_ratio(
    num: ColumnOrName,
    den: ColumnOrName,
    places: int = 2,
    out: T.DecimalType = T.DecimalType(10, 2),
) -> Column:
    """num / den rounded half away from zero to ``places`` decimals, exactly.

    Works on exact numerics (integers or decimals). The rounding uses integral division
    of the exact values, ``(2|n| * 10^p + |d|) div (2|d|)``, so no intermediate decimal
    scale can round twice. NULL when either input is NULL or den is zero.
    """
    n, d = _col(num), _col(den)
    scale = 10**places
    an, ad = F.abs(n), F.abs(d)
    units = F.call_function("div", an * F.lit(2 * scale) + ad, ad * F.lit(2))
    signed = units * (F.signum(n) * F.signum(d)).cast("long")
    value = signed.cast("decimal(38,0)") / F.lit(scale).cast("decimal(38,0)")
    return F.when(d != 0, value.cast(out))


def quarter_num(label: ColumnOrName) -> Column:
    """Map 'Q1'..'Q4' to 1..4 and any other label to NULL."""
    lab = _col(label)
    expr = None
    for i, q in enumerate(QUARTER_LABELS, start=1):
        expr = F.when(lab == q, F.lit(i)) if expr is None else expr.when(lab == q, F.lit(i))
    return expr.cast("int")


def month_factor(month: ColumnOrName) -> Column:
    """Seasonal price factor of a calendar month as DECIMAL(3,2); NULL for a NULL month."""
    m = _col(month)
    return (
        F.when(m.isin(*SUMMER_MONTHS), F.lit(SUMMER_FACTOR))
        .when(m.isin(*HOLIDAY_MONTHS), F.lit(HOLIDAY_FACTOR))
        .when(m.isNotNull(), F.lit("1.00"))
        .cast("decimal(3,2)")
    )


def year_month(year: ColumnOrName, month: ColumnOrName) -> Column:
    """'YYYY-MM' with a zero-padded month."""
    return F.concat_ws("-", _col(year).cast("string"), F.lpad(_col(month).cast("string"), 2, "0"))


def date_key(d: ColumnOrName) -> Column:
    """yyyyMMdd integer key of a date."""
    d = _col(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def utc_date(ts: ColumnOrName) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    return F.date_from_unix_date(F.floor(micros / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_midnight(d: ColumnOrName) -> Column:
    """The instant of 00:00 UTC at the start of a date."""
    return F.timestamp_micros(F.unix_date(_col(d)).cast("long") * F.lit(MICROS_PER_DAY))


def format_money(c: ColumnOrName, currency: str = "$") -> Column:
    """Money as display text with thousands separators, e.g. '$1,234.50'."""
    return F.concat(F.lit(currency), F.format_number(_col(c), 2))


def uniform(seed: int, stream: str, key: ColumnOrName) -> Column:
    """A repeatable uniform number in [0, 1) drawn from a row key.

    The first 53 bits of md5('seed:stream:key') over 2^53: the same key always gives the
    same number, whatever the partitioning, and each named stream is independent.
    """
    text = F.concat_ws(":", F.lit(str(seed)), F.lit(stream), _col(key).cast("string"))
    bits = F.shiftright(F.conv(F.substring(F.md5(text), 1, 14), 16, 10).cast("long"), 3)
    return bits.cast("double") / F.lit(float(2**53))
