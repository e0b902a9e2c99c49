"""Column expressions shared by the models and reports.

All of these are built-in Spark expressions, so they stay inside whole-stage
code generation. Money is kept in integer cents until the last step; ratios are
rounded from the exact integer numerator and denominator, never from a float,
so that a value lying exactly on a rounding boundary always rounds the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

EXACT = T.DecimalType(38, 0)


def usd(cents: Column | str) -> Column:
    """Cents to dollars as a double."""
    c = F.col(cents) if isinstance(cents, str) else cents
    return c.cast("double") / F.lit(100.0)


def month_start(d: Column | str) -> Column:
    """First day of the month of a DATE."""
    c = F.col(d) if isinstance(d, str) else d
    return F.trunc(c, "month")


MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / MICROS_PER_DAY).cast("int"))


def utc_midnight(d: Column) -> Column:
    """Midnight UTC at the start of a DATE, as a timestamp, whatever the session time zone."""
    return F.timestamp_micros(F.unix_date(d).cast("long") * MICROS_PER_DAY)


def whole_months(start: Column, end: Column) -> Column:
    """Whole calendar months from ``start`` to ``end``, truncated toward zero.

    Jan 31 to Feb 29 is 0 months; Jan 31 to Mar 31 is 2 (unlike
    ``floor(months_between)``, which counts month ends as whole months).
    """
    return F.timestamp_diff("MONTH", start, end).cast("int")


def divide_rounded(numerator: Column, denominator: Column, factor: int) -> Column:
    """``factor * numerator / denominator`` rounded half away from zero to an integer.

    Exact: q = (2·|n|·factor + |d|) div (2·|d|) in 38-digit decimals, sign
    restored. NULL when the denominator is 0 or NULL.
    """
    n = numerator.cast(EXACT)
    d = denominator.cast(EXACT)
    an = F.abs(n) * F.lit(factor).cast(EXACT)
    ad = F.abs(d)
    q = F.floor((an * F.lit(2) + ad) / (ad * F.lit(2)))
    signed = F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q)
    return F.when(d != 0, signed)


def round_ratio(numerator: Column, denominator: Column, digits: int = 2, scale: int = 1) -> Column:
    """``scale * numerator / denominator`` rounded half away from zero to ``digits``.

    Returns a double; NULL when the denominator is 0 or NULL.
    """
    q = divide_rounded(numerator, denominator, scale * 10**digits)
    return q.cast("double") / F.lit(float(10**digits))


def pct(numerator: Column, denominator: Column, digits: int) -> Column:
    """Percentage ``100 * numerator / denominator`` rounded to ``digits``."""
    return round_ratio(numerator, denominator, digits=digits, scale=100)


def truncating_div(numerator: Column, denominator: Column) -> Column:
    """Integer division truncating toward zero, as SQL does for integers."""
    n = numerator.cast(EXACT)
    d = denominator.cast(EXACT)
    q = F.floor(F.abs(n) / F.abs(d))
    return F.when(d != 0, F.when(F.signum(n) * F.signum(d) < 0, -q).otherwise(q).cast("long"))


def safe_ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator`` as a double, NULL when the denominator is 0."""
    return F.when(denominator != 0, numerator.cast("double") / denominator.cast("double"))


def sum_where(condition: Column, value: Column) -> Column:
    """Sum of ``value`` over rows where ``condition`` holds; 0 when none."""
    return F.coalesce(F.sum(F.when(condition, value)), F.lit(0))
