"""Numeric helpers: exact half-even rounding, null-safe arithmetic, money."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(18,2)"
_WIDE = "decimal(38,0)"


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def money(col: Column | str) -> Column:
    """Cast to the money type DECIMAL(18,2)."""
    return _c(col).cast(MONEY)


def half_even(col: Column | str, places: int = 0) -> Column:
    """Round a double half to even at ``places`` decimals.

    ``rint`` rounds the exact binary value to the nearest integer with ties to
    even, so ``2.5 -> 2`` and ``3.5 -> 4``. Adding ``0.0`` turns ``-0.0`` into
    ``0.0``.
    """
    c = _c(col).cast("double")
    if places == 0:
        return F.rint(c) + F.lit(0.0)
    scale = float(10**places)
    return F.rint(c * F.lit(scale)) / F.lit(scale) + F.lit(0.0)


def safe_divide(num: Column | str, den: Column | str) -> Column:
    """Division that gives null, not an error, for a zero or null divisor."""
    return F.try_divide(_c(num), _c(den))


def strict_min(a: Column | str, b: Column | str) -> Column:
    """Smaller of two values, null when either is null (``least`` skips nulls)."""
    a, b = _c(a), _c(b)
    return F.when(a.isNotNull() & b.isNotNull(), F.least(a, b))


def sum_or_zero(col: Column | str) -> Column:
    """Sum of the non-null values, 0 when there are none."""
    return F.coalesce(F.sum(_c(col)), F.lit(0))


def _half_even_integer_division(n: Column, d: Column) -> Column:
    """``n / d`` rounded half to even, for integral DECIMAL(38,0) operands.

    Integral division truncates toward zero, so the remainder has the sign of
    ``n``; the quotient moves one step away from zero when twice the remainder
    exceeds the divisor, or equals it and the quotient is odd.
    """
    q = F.call_function("div", n, d)
    r = n - q.cast(_WIDE) * d
    twice_r = F.abs(r) * F.lit(2)
    step = F.when((n < 0) != (d < 0), F.lit(-1)).otherwise(F.lit(1))
    bump = (twice_r > F.abs(d)) | ((twice_r == F.abs(d)) & (q % 2 != 0))
    return F.when(d == 0, F.lit(None)).otherwise(
        F.when(bump, q + step).otherwise(q)
    )


def decimal_half_even_ratio(
    num: Column | str, den: Column | str, places: int, scale: int = 2
) -> Column:
    """Exact ``num / den`` rounded half to even at ``places`` decimals.

    Both operands are decimals of at most ``scale`` places (money). They are
    turned into integers of the smallest unit, so the quotient is rounded once,
    from its exact value; decimal division would first round it to six places.
    Returns DECIMAL(38, places); null when ``den`` is 0 or either side is null.
    """
    unit = 10**scale
    n = (_c(num) * F.lit(unit) * F.lit(10**places)).cast(_WIDE)
    d = (_c(den) * F.lit(unit)).cast(_WIDE)
    q = _half_even_integer_division(n, d)
    return (q.cast(_WIDE) / F.lit(10**places)).cast(f"decimal(38,{places})")
