"""Weather unit conversions as exact decimal column expressions.

Both conversions stay in decimal arithmetic so that averages of converted
values are exact and reproducible, and both run inside whole-stage codegen.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# 5/9 written as the six-place decimal the Celsius conversion multiplies by.
CELSIUS_PER_FAHRENHEIT_DEGREE = "0.555556"
# Millimetres in one inch.
MILLIMETERS_PER_INCH = "25.4"

CONVERTED_TYPE = "decimal(35,4)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fahrenheit_to_celsius(c: Column | str) -> Column:
    """(F - 32) x 0.555556, rounded half away from zero to four places.

    The difference is narrowed to decimal(31,4) so that the product keeps all
    of its digits (decimal(38,10)) and is rounded only once.
    """
    diff = (_col(c) - F.lit(32)).cast("decimal(31,4)")
    product = diff * F.lit(CELSIUS_PER_FAHRENHEIT_DEGREE).cast("decimal(6,6)")
    return F.round(product, 4).cast(CONVERTED_TYPE)


def inch_to_millimeter(c: Column | str) -> Column:
    """Inches x 25.4, rounded half away from zero to four places."""
    product = _col(c).cast("decimal(31,4)") * F.lit(MILLIMETERS_PER_INCH).cast("decimal(3,1)")
    return F.round(product, 4).cast(CONVERTED_TYPE)
