"""Salary conversions and rounding helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fixed conversion rate of the harmonized user view (whole units per unit).
SALARY_FIXED_RATE = 30
# Rate of the stand-alone salary handler, applied to doubles and rounded to cents.
SALARY_HANDLER_RATE = 28.82


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_away(c: Column | str, scale: int = 0) -> Column:
    """Round half away from zero (Spark's ``round`` is HALF_UP on magnitudes)."""
    return F.round(_col(c), scale)


def to_whole_number(c: Column | str) -> Column:
    """Round to a whole number, half away from zero, as a 64-bit integer.

    A bare cast would truncate (2.5 -> 2); this gives 2.5 -> 3 and -2.5 -> -3.
    """
    return F.round(_col(c)).cast("long")


def salary_fixed_rate(salary: Column | str, rate: int = SALARY_FIXED_RATE) -> Column:
    """Whole-number salary times a whole-number rate, in 64-bit arithmetic.

    100.5 gives 101 x 30 = 3030; null stays null.
    """
    return to_whole_number(salary) * F.lit(rate).cast("long")


def salary_rounded_rate(salary: Column | str, rate: float = SALARY_HANDLER_RATE) -> Column:
    """``salary x rate`` in double precision, rounded to cents on its exact value.

    The product y is a double. Rounding must look at the exact binary value of
    y, so a product that prints as x.xx5 but is stored slightly below it rounds
    down, and only true ties go to the even cent. Spark's ``round`` and
    ``bround`` scale by 100 first, which moves those ties, so the error of the
    scaling is recovered with Dekker's exact product (1971):

    1. p = y * 100 as a double, e = the exact rounding error of that product.
    2. If p sits exactly on a .5 boundary but e != 0, the exact value lies on
       the side of e's sign: nudge p by half a unit that way; otherwise round
       half to even (``rint``).
    3. Divide by 100.
    """
    y = _col(salary).cast("double") * F.lit(float(rate))
    p = y * F.lit(100.0)
    # Dekker split of y into hi + lo with hi exactly representable in 26 bits.
    c = F.lit(134217729.0) * y
    hi = c - (c - y)
    lo = y - hi
    # Exact error of p = fl(y * 100): 100 has no low part.
    err = (hi * F.lit(100.0) - p) + lo * F.lit(100.0)
    frac = p - F.floor(p)
    on_half = frac == F.lit(0.5)
    nudged = F.when(err > 0, F.floor(p) + 1.0).otherwise(F.floor(p))
    cents = F.when(on_half & (err != 0), nudged).otherwise(F.rint(p))
    return F.when(y.isNull(), F.lit(None).cast("double")).otherwise(cents / F.lit(100.0))
