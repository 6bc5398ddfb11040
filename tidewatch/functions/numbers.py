"""Numeric coercion, clamping and exact decimal rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Optional sign, digits with an optional fraction (or a dot and digits), optional exponent.
_NUMBER_SHAPE = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def lenient_double(c: Column | str) -> Column:
    """Plain decimal text as a double; null for anything else (hex, 'inf', '1_000', ...)."""
    c = _col(c)
    return F.when(c.rlike(_NUMBER_SHAPE), c.try_cast("double"))


def numeric_status(c: Column | str) -> Column:
    """'missing_numeric' for null, 'type_mismatch' for unparseable text, else 'ok'."""
    c = _col(c)
    return (
        F.when(c.isNull(), F.lit("missing_numeric"))
        .when(lenient_double(c).isNull(), F.lit("type_mismatch"))
        .otherwise(F.lit("ok"))
    )


def clamp(c: Column, lo: float, hi: float) -> Column:
    return F.least(F.greatest(c, F.lit(lo)), F.lit(hi))


def _scaled_exact_rint(x: Column, scale: int) -> Column:
    """Round x * scale half-to-even using the exact binary value of x.

    x * scale is rounded by the floating-point multiply; when that product lands exactly on
    a half, the exact residual (Dekker's split, exact because scale is a small integer)
    decides the direction, so 0.15 -> 0.1 and 52.45 -> 52.5 as with correctly rounded
    decimal formatting, while true ties such as 6.25 go to the even digit.
    """
    s = F.lit(float(scale))
    t = x * s
    c = x * F.lit(134217729.0)
    hi = c - (c - x)
    lo = x - hi
    err = (hi * s - t) + lo * s
    f = F.floor(t).cast("double")
    tie = (t - f) == F.lit(0.5)
    return (
        F.when(tie & (err > 0), f + 1.0)
        .when(tie & (err < 0), f)
        .otherwise(F.rint(t))
    )


def round_half_even(c: Column | str, decimals: int) -> Column:
    """Round a double to `decimals` places, halves to even on the exact stored value."""
    x = _col(c)
    scale = 10**decimals
    return _scaled_exact_rint(x, scale) / F.lit(float(scale))


def format_fixed(c: Column | str, decimals: int) -> Column:
    """Fixed-point text with `decimals` places, rounded half-to-even on the exact value."""
    x = _col(c)
    scale = 10**decimals
    n = _scaled_exact_rint(x, scale)
    a = F.abs(n).cast("long")
    # Negative values keep their sign even when they round to zero (-0.04 -> '-0.0'), and
    # so does a negative zero; its text is the one place the sign of -0.0 shows.
    sign = F.when(F.startswith(x.cast("string"), F.lit("-")), F.lit("-")).otherwise(F.lit(""))
    if decimals == 0:
        return F.concat(sign, a.cast("string"))
    frac = F.lpad((a % F.lit(scale)).cast("string"), decimals, "0")
    return F.concat(sign, F.floor(a / F.lit(scale)).cast("string"), F.lit("."), frac)
