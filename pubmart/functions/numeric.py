"""Exact decimal rounding of ratios of integers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_up_ratio(numerator: Column, denominator: Column, digits: int) -> Column:
    """``numerator / denominator`` rounded half away from zero to ``digits`` decimals.

    The rounding is done in integer arithmetic on the exact ratio, so a mean
    such as 201/200 gives 1.01 and never suffers from binary floating point.
    Null when either side is null or the denominator is 0.
    """
    scale = 10**digits
    num = numerator.cast("long")
    den = denominator.cast("long")
    magnitude = F.call_function("div", F.abs(num) * (2 * scale) + den, den * 2)
    rounded = F.when(num < 0, -magnitude).otherwise(magnitude)
    return F.when(den != 0, rounded.cast("double") / scale)
