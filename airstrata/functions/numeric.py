"""Rounding and means that give the same answer on every engine and partitioning.

Spark's round() on a double rounds the value's shortest decimal text, while most SQL
engines scale in binary first; the two disagree at 2+ decimals (0.145 is really
0.14499999...). round_half_away() scales in binary, then rounds half away from zero.

Floating-point sums depend on the order rows arrive in, so a mean can come out differently from
one run to the next. nearest_mean() is the double nearest to the exact mean of the stored
doubles: each value x is split into two whole numbers, hi = floor(x * 2^30) and lo = the next
40 bits of x * 2^30, so that x * 2^70 = hi * 2^40 + lo exactly for |x| in [2^-18, 2^33). Sums of
those are exact integers. exact_mean() is the unrounded mean from 38-digit decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

EXACT_DECIMAL = "decimal(38,18)"
WHOLE = "decimal(38,0)"
_HI_SHIFT = 2**30
_LO_SHIFT = 2**40
_UNIT = 2**70


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _whole(value: int) -> Column:
    """A whole-number decimal literal of any size."""
    return F.lit(str(value)).cast(WHOLE)


def round_half_away(c: Column | str, digits: int = 0) -> Column:
    """Round a double half away from zero to `digits` decimals; null stays null."""
    c = _col(c).cast("double")
    if digits == 0:
        return F.round(c, 0)
    scale = float(10**digits)
    return F.round(c * scale, 0) / scale


def exact_mean(c: Column | str) -> Column:
    """Aggregate: the mean of a double column from exact decimal sums, decimal(38, 18+)."""
    return F.avg(_col(c).cast(EXACT_DECIMAL))


def _scaled_parts(x: Column) -> tuple[Column, Column]:
    """Whole numbers hi and lo with x * 2^70 = hi * 2^40 + lo."""
    scaled = x * float(_HI_SHIFT)
    hi = F.floor(scaled)
    return hi.cast(WHOLE), F.floor((scaled - hi) * float(_LO_SHIFT)).cast(WHOLE)


def exact_scaled_sum(c: Column | str) -> Column:
    """Aggregate: sum of x * 2^70 over the non-null values, as an exact whole decimal."""
    hi, lo = (F.sum(part).cast(WHOLE) for part in _scaled_parts(_col(c).cast("double")))
    return (hi * _whole(_LO_SHIFT) + lo).cast(WHOLE)


def nearest_mean(c: Column | str) -> Column:
    """Aggregate: the double nearest to the exact mean of the non-null values; null for none.

    A first quotient is off by a few units in its last place at most. What it misses of the sum
    is a whole number known exactly, so adding that part's quotient rounds correctly.
    """
    total, n = exact_scaled_sum(c), F.count(_col(c))
    unit = n * F.lit(float(_UNIT))
    first = total.cast("double") / unit
    hi, lo = _scaled_parts(first)
    missed = total - ((hi * _whole(_LO_SHIFT) + lo).cast(WHOLE) * n.cast("decimal(18,0)")).cast(WHOLE)
    return F.when(n > 0, first + missed.cast("double") / unit)


def rounded_mean(c: Column | str, digits: int) -> Column:
    """Aggregate: the nearest double to the mean, rounded half away from zero to `digits`
    decimals; null for no values."""
    return round_half_away(nearest_mean(c), digits)
