"""Numeric column helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column | str, digits: int) -> Column:
    """Round a double to ``digits`` decimals, halves away from zero.

    Scales, rounds to an integer and scales back, the way most SQL engines
    round doubles, so 1.005 gives 1.0 (its binary value lies below the half).
    """
    c = F.col(c) if isinstance(c, str) else c
    scale = float(10 ** digits)
    return F.round(c * F.lit(scale), 0) / F.lit(scale)


def safe_div(num: Column, den: Column) -> Column:
    """Double division that gives NULL instead of failing on a zero divisor."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def pct(num: Column, den: Column) -> Column:
    """100 x num / den as a double, NULL for a zero divisor."""
    return F.lit(100.0) * safe_div(num, den)
