"""Arithmetic expressions with explicit NULL, zero and rounding behaviour."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPLITTER = 134217729.0  # 2**27 + 1, splits a double into two 26-bit halves (Dekker)


def rescale(col: Column, divisor: float) -> Column:
    """Unit change by division (tenths to units, m² to km²)."""
    return col / F.lit(float(divisor))


def ratio(a: Column, b: Column) -> Column:
    """a / b as a double, NULL when b is 0 or NULL."""
    return F.try_divide(a.cast("double"), b.cast("double"))


def nan_to_null(col: Column) -> Column:
    return F.when(~F.isnan(col), col)


def round_half_even(x: Column, digits: int = 2) -> Column:
    """Round to ``digits`` decimals, ties to even, judged on the exact value of the double.

    ``x * 10**digits`` is rounded to a double; when that product lands exactly on a half,
    the exact rounding error (Dekker's two-product, all in double arithmetic) says on which
    side of the half the true value lies. Spark's ``bround`` instead rounds the shortest
    decimal text of the double, so 1.015 would become 1.02 although its value is below 1.015.
    """
    if not 0 <= digits <= 8:
        raise ValueError("digits must be between 0 and 8")
    scale = float(10 ** digits)
    x = x.cast("double")
    p = x * F.lit(scale)
    c = x * F.lit(_SPLITTER)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * F.lit(scale) - p) + lo * F.lit(scale)
    fl = F.floor(p).cast("double")
    tie = (p - fl) == F.lit(0.5)
    rounded = (F.when(tie & (err > 0), fl + 1)
               .when(tie & (err < 0), fl)
               .otherwise(F.rint(p)))
    return F.when(F.isnan(x) | F.abs(x).isNull() | (F.abs(p) >= F.lit(2.0 ** 52)), x) \
        .otherwise(rounded / F.lit(scale))


def fixed_point(x: Column, digits: int = 8) -> Column:
    """Text with exactly ``digits`` decimals."""
    return F.format_string(f"%.{digits}f", x)
