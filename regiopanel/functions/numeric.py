"""Rounding and clamping."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def round_half_away(c: Column, places: int = 2) -> Column:
    """Round half away from zero on the decimal value.

    Rounding a double directly is at the mercy of its binary value: a mean that
    should be 10.125 may be stored as 10.124999999999998. Going through
    ``decimal(38, 12)`` first removes that noise, then rounds HALF_UP, which is
    half away from zero for decimals.
    """
    return F.round(c.try_cast("decimal(38,12)"), places).cast("double")


def clamp(c: Column, low: float, high: float) -> Column:
    """Limit a value to ``[low, high]``; NULL stays NULL (never a bound)."""
    return F.when(c.isNotNull(), F.greatest(F.lit(float(low)), F.least(F.lit(float(high)), c)))
