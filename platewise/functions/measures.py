"""Exact decimal measures shared by the reports.

Averages and shares are computed in decimal arithmetic and rounded half away from zero
to two places. ``avg`` of an integer is a double, and ``avg`` of a decimal rounds to a
few places before the final rounding, so both are avoided: the sum is divided by the
count as decimals, which keeps at least 18 fractional digits before ``round``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"
PCT = "decimal(5,2)"


def r2_ratio(numerator: Column, denominator: Column) -> Column:
    """round(numerator / denominator, 2) in exact decimal arithmetic; null when dividing by 0 or null."""
    num = numerator.cast("decimal(22,2)")
    return F.round(F.try_divide(num, denominator.cast("decimal(20,0)")), 2)


def mean2(x: Column | str) -> Column:
    """Average of the non-null values, rounded to 2 places; null when there are none."""
    col = F.col(x) if isinstance(x, str) else x
    return r2_ratio(F.sum(col), F.count(col)).cast(MONEY)


def money_sum(x: Column | str) -> Column:
    """Sum of a decimal money column as decimal(22,2); null when there are no values."""
    col = F.col(x) if isinstance(x, str) else x
    return F.sum(col).cast(MONEY)


def pct(part: Column, whole: Column) -> Column:
    """round(100 * part / whole, 2) as decimal(5,2); null when whole is 0 or null."""
    return r2_ratio(part * F.lit(100), whole).cast(PCT)
