"""Exact aggregate measures shared by the KPI reports.

Ratios and means are computed in decimal arithmetic and rounded half to even,
so a mean of 0.125 rounds to 0.12 whatever the floating-point error would
have been.  Sums of money stay exact decimals until they are returned as
doubles.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COUNT_TYPE = "decimal(18,0)"


def fraud(col: str = "is_fraud") -> Column:
    """Fraud rows are those stored with ``is_fraud = 1``."""
    return F.col(col) == 1


def exact_sum(x: Column) -> Column:
    """Exact decimal sum, 0 when there is nothing to add."""
    return F.coalesce(F.sum(x), F.lit(0).cast("decimal(22,2)"))


def money(x: Column) -> Column:
    """An exact decimal sum as the double a report returns."""
    return x.cast("double")


def exact_ratio(num: Column, den: Column, scale: int = 1) -> Column:
    """``num / den * scale`` as a decimal with at least 16 fractional digits.

    Null when ``den`` is 0 or null.
    """
    q = F.try_divide(num.cast(COUNT_TYPE), den.cast(COUNT_TYPE))
    return q * F.lit(scale) if scale != 1 else q


def exact_mean(total: Column, n: Column) -> Column:
    """Exact mean of a decimal or integer ``total`` over ``n`` rows."""
    return F.try_divide(total.cast("decimal(22,2)"), n.cast(COUNT_TYPE))


def round_even(x: Column, places: int) -> Column:
    """Round half to even and return a double."""
    return F.bround(x, places).cast("double")


def pct(num: Column, den: Column, places: int = 2) -> Column:
    """``num / den × 100`` rounded half to even; null when ``den`` is 0."""
    return round_even(exact_ratio(num, den, 100), places)


def mean_even(total: Column, n: Column, places: int) -> Column:
    """Exact mean rounded half to even; null when ``n`` is 0."""
    return round_even(exact_mean(total, n), places)


def count_if(cond: Column) -> Column:
    return F.count_if(cond).cast("bigint")


def utc_date(col: str = "timestamp") -> Column:
    return F.to_date(F.col(col))
