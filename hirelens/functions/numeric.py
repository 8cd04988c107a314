"""Exact half-up rounding of ratios and means.

Rounding a double such as 0.285 gives different answers in different
engines, so ratios are rounded from their integer numerator and
denominator: exact, and halves go away from zero.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ratio_half_up(num: Column, den: Column, decimals: int) -> Column:
    """round(num / den, decimals) half away from zero for integer inputs; NULL if den is 0."""
    scale = 10 ** decimals
    n = num.cast("long")
    d = den.cast("long")
    magnitude = F.floor((F.abs(n) * F.lit(2 * scale) + d) / (d * F.lit(2)))
    signed = F.when(n < 0, -magnitude).otherwise(magnitude)
    return F.when(d > 0, (signed / F.lit(scale)).cast("double"))


def pct_half_up(num: Column, den: Column, decimals: int) -> Column:
    """100 x num / den rounded half up; NULL if den is 0."""
    return ratio_half_up(num.cast("long") * F.lit(100), den, decimals)


def mean_half_up(total: Column, count: Column, decimals: int) -> Column:
    """Mean of integer values from their sum and count, rounded half up; NULL if count is 0."""
    return ratio_half_up(total, count, decimals)
