"""Exact arithmetic on monetary amounts.

Amounts are stored as doubles, so sums depend on row order and rounding ties depend on representation
error. Reports therefore compute in decimals and cast back to doubles only at the end, which makes
results deterministic regardless of cluster or partitioning.
"""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from cuadre.functions.columns import as_column

# Scale 9, for amounts and totals below 10^28. Precision is one below Spark's maximum of 38 so that adding or
# subtracting two values stays exact; at precision 38, Spark would reduce the scale by one.
AMOUNT_TYPE = DecimalType(37, 9)


def to_decimal(amount: Column | str) -> Column:
    """Cast an amount or total to ``AMOUNT_TYPE``."""
    return as_column(amount).cast(AMOUNT_TYPE)


def or_zero(amount: Column | str) -> Column:
    return F.coalesce(amount, F.lit(0))


def total(amount: Column | str) -> Column:
    """Return the exact sum of the non-null amounts, or null if there are none."""
    return to_decimal(F.sum(to_decimal(amount)))


def total_or_zero(amount: Column | str, condition: Column | None = None) -> Column:
    """Return the exact sum over rows matching ``condition``, or 0 if there are none."""
    return or_zero(
        total(amount if condition is None else F.when(condition, as_column(amount)))
    )


def conditional_total(amount: Column | str, condition: Column) -> Column:
    """Return the exact sum, counting non-matching rows as 0. Null only if every row matches and has a null amount."""
    return to_decimal(F.sum(F.when(condition, to_decimal(amount)).otherwise(0)))


def multiply_exact(amount: Column | str, factor: Column | str | int) -> Column:
    """Multiply an amount by an integer, handling its whole and fractional parts separately to avoid precision loss."""
    amount = to_decimal(amount)
    factor = (F.lit(factor) if isinstance(factor, int) else as_column(factor)).cast(
        "bigint"
    )
    return to_decimal(
        to_decimal(F.floor(amount) * factor)
        + to_decimal(F.pmod(amount, F.lit(1)) * factor)
    )


def ratio(dividend: Column | str, divisor: Column | str) -> Column:
    """Return the unrounded quotient as a double, or null for a zero divisor. Adding 0.0 normalises negative zero."""
    return (
        F.try_divide(
            as_column(dividend).cast("double"), as_column(divisor).cast("double")
        )
        + 0.0
    )


def rounded_ratio(dividend: Column | str, divisor: Column | str, scale: int) -> Column:
    """Round the exact quotient to ``scale`` decimal places, half away from zero. Return null for a zero divisor.

    Decimal division already rounds, so double rounding could push 0.00499999… up. Subtracting remainder / divisor
    truncates the quotient at least one place beyond ``scale``, preserving the digit that determines rounding.
    This is skipped when the double estimate is further from a tie than its error bound, as it rounds the same way.
    """
    estimate = ratio(dividend, divisor) * 10**scale
    is_unambiguous = (
        F.abs(estimate - F.rint(estimate)) < 0.499 - F.abs(estimate) * 1e-14
    )
    trunc_scale = max(scale + 1, 3)
    scaled = to_decimal(dividend) * 10**trunc_scale
    divisor = F.nullif(to_decimal(divisor), F.lit(0))
    truncated = F.round(scaled / divisor - scaled % divisor / divisor) * Decimal(
        1
    ).scaleb(-trunc_scale)
    rounded_estimate = F.rint(estimate).cast("bigint") * Decimal(1).scaleb(-scale)
    return F.when(is_unambiguous, rounded_estimate).otherwise(F.round(truncated, scale))


def format_percent(numerator: Column | str, denominator: Column | str) -> Column:
    """Format a ratio as a percentage with up to two decimal places and no trailing zeros, e.g. ``12.5%``, ``120%``."""
    percent_text = (rounded_ratio(numerator, denominator, 4) * 100).cast("string")
    return F.concat(F.rtrim(F.rtrim(percent_text, F.lit("0")), F.lit(".")), F.lit("%"))


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast every decimal column to double, the output type used by reports."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})
