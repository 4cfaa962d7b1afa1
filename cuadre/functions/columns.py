"""Helpers for building column expressions."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value


def all_not_null(*columns: str) -> Column:
    """Return whether all columns are non-null. Unlike ``dropna``, this predicate is pushed down to the Parquet scan."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition


def most_frequent(value_col: str, count_col: str) -> Column:
    """Aggregate to the ``value_col`` of the row with the highest ``count_col``, breaking ties by smallest value."""
    return F.min(F.struct(-F.col(count_col), value_col))[value_col]


def evaluate_once(expr: Column, name: str) -> Column:
    """Alias an expensive expression through a generator so downstream filters reuse it instead of inlining it."""
    return F.explode(F.array(expr)).alias(name)
