"""Decimal arithmetic for values of arbitrary magnitude, such as exchange rates, that do not fit a fixed scale.

Inputs may be doubles, decimals or strings such as ``4.0E-10``. Values are rescaled losslessly to fit a decimal type
by shifting the exponent of their string form. Results are strings, which can be passed back in or cast at the end.
"""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cuadre.functions.columns import as_column


def magnitude(*numbers: Column | str) -> Column:
    """Return the exponent of the next power of ten above the largest absolute value, or 0 if all values are zero."""
    max_abs = F.greatest(
        *(F.abs(as_column(number).cast("double")) for number in numbers), F.lit(0.0)
    )
    return F.coalesce(F.floor(F.log10(max_abs)) + 1, F.lit(0))


def mantissa(number: Column | str, exponent: Column, scale: int = 20) -> Column:
    """Return ``number / 10**exponent`` as a decimal, or null if its absolute value is 10 or more."""
    return _shift_exponent(number, -exponent).try_cast(DecimalType(scale + 1, scale))


def midpoint(one: Column | str, other: Column | str) -> Column:
    exponent = magnitude(one, other)
    return _shift_exponent(
        (mantissa(one, exponent) + mantissa(other, exponent)) * Decimal("0.5"), exponent
    )


def difference(one: Column | str, other: Column | str) -> Column:
    exponent = magnitude(one, other)
    return _shift_exponent(
        mantissa(one, exponent, 36) - mantissa(other, exponent, 36), exponent
    )


def product(one: Column | str, other: Column | str) -> Column:
    """Multiply two numbers. Exact for factors of up to 18 and 17 significant digits, which covers every double."""
    exponent = magnitude(one)
    other_exponent = magnitude(other)
    return _shift_exponent(
        mantissa(one, exponent, 18) * mantissa(other, other_exponent, 17),
        exponent + other_exponent,
    )


def _shift_exponent(number: Column | str, offset: Column) -> Column:
    digits, exponent = (
        F.split_part(as_column(number).cast("string"), F.lit("E"), F.lit(part))
        for part in (1, 2)
    )
    return F.concat(
        digits,
        F.lit("E"),
        (F.coalesce(exponent.try_cast("int"), F.lit(0)) + offset).cast("string"),
    )
