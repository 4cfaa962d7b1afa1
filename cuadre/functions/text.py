"""Strict parsers for manually entered text. Invalid input returns null instead of raising an error.

Spark's casts are too lenient for accounting data (``22d`` and ``nan`` cast to double, ``y`` casts
to boolean), so every cast here is guarded by a regex match on the whole string.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

# The characters with Unicode's White_Space property, and the separators U+001C to U+001F.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
# The same characters, for use inside a regex character class.
WHITE_SPACE_CLASS = r"\t-\r\x1c-\x1f\x85\p{Z}"

# Strings that commonly represent a missing value in spreadsheets.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NULL", "null", "NaN", "nan", "None")

NUMBER = r"\A *+[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)? *+\z"
DIGITS = r"\A *+[0-9]++ *+\z"


def strip(text: Column) -> Column:
    """Remove all leading and trailing whitespace; ``trim`` only removes ASCII spaces."""
    return F.btrim(text, F.lit(WHITE_SPACE))


def finite_number(text: Column) -> Column:
    """Parse a finite double in decimal or scientific notation, optionally signed and padded with spaces."""
    number = text.try_cast("double")
    return F.when(text.rlike(NUMBER) & (F.abs(number) < math.inf), number)


def parse_decimal(text: Column, decimal_type: DecimalType) -> Column:
    """Like :func:`finite_number`, but return a decimal rounded to the scale of ``decimal_type``, or null on overflow.

    Zeros are handled first because the cast rejects ``0e99`` and is very slow on ``1e-999999999``.
    """
    number = F.when(
        text.try_cast("double") == 0, F.lit(0).cast(decimal_type)
    ).otherwise(text.try_cast(decimal_type))
    return F.when(text.rlike(NUMBER), number)


def parse_whole_number(text: Column) -> Column:
    """Parse ASCII digits, optionally padded with spaces, as a bigint."""
    return F.when(text.rlike(DIGITS), text.try_cast("bigint"))


def true_or_false(text: Column) -> Column:
    """Parse ``true`` or ``false`` (case-insensitive, optionally padded with spaces) as a boolean."""
    return F.when(text.rlike(r"(?i)\A *+(?:true|false) *+\z"), text.try_cast("boolean"))
