"""Exact rounding of ratios and small statistics helpers.

Rounding a floating-point mean can go the wrong way at a tie: 201/200 is
stored as 1.00499999... The reports round the exact ratio instead, using
integer arithmetic: ``round_half_up(a / b, p) = ((2 * 10^p * a + b) div (2 * b)) / 10^p``
for non-negative ``a`` and positive ``b``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def integral_divide(a: Column, b: Column) -> Column:
    """SQL ``a div b``: integer quotient truncated toward zero."""
    return F.call_function("div", a, b)


def ratio_half_up(numerator: Column | str, denominator: Column | str, places: int) -> Column:
    """Exact ``numerator / denominator`` rounded half up; NULL when the denominator is 0."""
    a, b = _c(numerator).cast("bigint"), _c(denominator).cast("bigint")
    scale = 10**places
    q = integral_divide(F.lit(2 * scale) * a + b, F.lit(2) * b)
    return F.when(b > 0, q.cast("double") / F.lit(float(scale)))


def share_of(part: Column | str, whole: Column | str) -> Column:
    return _c(part).cast("double") / _c(whole).cast("double")


def entropy_term(p: Column | str) -> Column:
    """``p * ln p``: the Shannon component of one share, never positive."""
    x = _c(p)
    return x * F.log(x)


# Exact sums of coordinates: each double becomes the decimal of its shortest
# written form, and decimal sums do not depend on the order of addition, so a
# mean is the same however the rows are partitioned.
EXACT_SUM_TYPE = "decimal(38,18)"


def exact(col: Column | str) -> Column:
    return _c(col).cast(EXACT_SUM_TYPE)


def exact_mean(total: Column | str, count: Column | str) -> Column:
    """Mean from an exact decimal sum, converted to double once."""
    return _c(total).cast("double") / _c(count)


def ntz_literal(value) -> Column:
    """A zone-less timestamp literal from a Python datetime, independent of any time zone."""
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
