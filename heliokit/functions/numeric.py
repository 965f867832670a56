"""Numeric helpers: missing values, safe ratios and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_missing(c: Column) -> Column:
    """True when a double is NULL or NaN."""
    return c.isNull() | F.isnan(c)


def nan_to_null(c: Column) -> Column:
    """Turn NaN into NULL so SQL null rules apply uniformly."""
    return F.when(~F.isnan(c), c)


def ratio(num: Column, den: Column) -> Column:
    """num / den, NULL when den is 0 or NULL."""
    return F.try_divide(num, den)


_SPLIT = 134217729.0  # 2**27 + 1, Veltkamp's splitting constant for doubles.


def _two_product_error(x: Column, s: float) -> Column:
    """Exact rounding error of the double product x * s (Dekker)."""
    y = x * F.lit(s)
    t = x * F.lit(_SPLIT)
    xh = t - (t - x)
    xl = x - xh
    ts = s * _SPLIT
    sh = ts - (ts - s)
    sl = s - sh
    return ((xh * F.lit(sh) - y) + xh * F.lit(sl) + xl * F.lit(sh)) + xl * F.lit(sl)


def round_half_even(c: Column, digits: int) -> Column:
    """Round to ``digits`` places, half to even, on the exact binary value.

    ``x * 10**d`` is rounded once by the hardware; when that product lands
    exactly on a half, the exact product error decides the direction, so
    ``2.675`` (really 2.67499999...) rounds down while a true tie such as
    ``21.25`` goes to the even neighbour. This is the rounding of Python's
    ``round(x, d)``.
    """
    scale = float(10 ** digits)
    y = c * F.lit(scale)
    r = F.rint(y)
    err = _two_product_error(c, scale)
    tie = F.abs(y - F.floor(y)) == F.lit(0.5)
    adjusted = (F.when(tie & (err > 0), F.floor(y) + 1.0)
                 .when(tie & (err < 0), F.floor(y))
                 .otherwise(r))
    return F.when(c.isNull() | F.isnan(c), c).otherwise(adjusted / F.lit(scale))
