"""Compute exact ranks and medians without sorting a whole group in one task.

Both take a histogram with one row per group and distinct value, and its count in ``n``. Values are
bucketed into narrow bands on a logarithmic scale. Each band is sorted independently, and only the
band totals, at most a few thousand per group, are shuffled to a single task.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup_join

_BANDS_PER_DOUBLING = 32


def value_band(value_col: str) -> Column:
    """Return a band index that is non-decreasing in the value. Each band spans about two percent."""
    number = F.col(value_col).cast("double")
    return (F.signum(number) * F.log2(F.abs(number) + 1) * _BANDS_PER_DOUBLING).cast(
        "int"
    )


def _rows_before(keys: Sequence[str], order_col: str) -> Column:
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return F.sum("n").over(running_window) - F.col("n")


def _with_positions(
    histogram: DataFrame, keys: Sequence[str], value_col: str, predicate: Column
) -> DataFrame:
    """Add ``rows_below`` and ``group_rows``, filtering first the bands and then the values by ``predicate``."""
    banded = histogram.withColumn("band", value_band(value_col))
    band_offsets = (
        banded.groupBy(*keys, "band")
        .agg(F.sum("n").alias("n"))
        .withColumn("rows_below", _rows_before(keys, "band"))
        .withColumn("group_rows", F.sum("n").over(Window.partitionBy(*keys)))
        .filter(predicate)
        .drop("n")
    )
    return (
        lookup_join(banded, band_offsets, [*keys, "band"])
        .withColumn(
            "rows_below", F.col("rows_below") + _rows_before([*keys, "band"], value_col)
        )
        .filter(predicate)
        .drop("band")
    )


def descending_ranks(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Rank the values in each group. ``place`` is 1 plus the number of the group's rows with a greater value."""
    rank = F.col("group_rows") - F.col("rows_below") - F.col("n") + 1
    return _with_positions(histogram, keys, value_col, F.lit(True)).select(
        *keys, value_col, rank.alias("place")
    )


def middle_values(
    histogram: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return each group's ``group_rows`` and the stored values ``low`` and ``high`` whose mean is the median.

    The two are equal when the count is odd. A value may span several histogram rows.
    """
    rows_below = F.col("rows_below")
    group_size = F.col("group_rows")
    spans_midpoint = (2 * rows_below <= group_size) & (
        2 * (rows_below + F.col("n")) >= group_size
    )
    return (
        _with_positions(histogram, keys, value_col, spans_midpoint)
        .groupBy(*keys)
        .agg(
            F.max("group_rows").alias("group_rows"),
            F.min(value_col).alias("low"),
            F.max(value_col).alias("high"),
        )
    )
