"""Approximate quantiles, distinct counts and frequent notes, each in a single pass that shuffles only sketches."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import period_columns
from cuadre.functions.ledger import is_expense, is_positive_expense, upper_category
from cuadre.operators.joins import rows_within
from cuadre.sources.warehouse import Warehouse

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}

# 2^14 registers: 8 KiB per sketch and a standard error of 0.8%.
_HLL_PRECISION = 14


def estimate_expense_quantiles(ledger: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Estimate p50, p90 and p99 expense amounts per year and category.

    Each estimate is an observed amount with a relative rank error of at most 1/``accuracy``.
    """
    category_stats = (
        ledger.filter(is_positive_expense() & all_not_null("fecha", "categoria"))
        .groupBy(F.year("fecha").cast("bigint").alias("anio"), upper_category())
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx(
                "importe_soles", list(_QUANTILES.values()), accuracy
            ).alias("quantiles"),
        )
    )
    quantile_cols = {
        name: F.col("quantiles")[index] for index, name in enumerate(_QUANTILES)
    }
    return category_stats.withColumns(quantile_cols).drop("quantiles")


def estimate_frequent_notes(ledger: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Return the notes that make up at least ``min_share`` of a category's expenses, with estimated counts.

    The sketch's error is well below a quarter of ``min_share``, so a threshold at three quarters of it
    keeps every qualifying note and excludes any note below half of it.
    """
    threshold = 0.75 * min_share
    top_k = F.call_function(
        "approx_top_k",
        F.upper("nota"),
        F.lit(math.ceil(2 / min_share)),
        F.lit(int(100 / min_share)),
    )
    return (
        ledger.filter(is_expense() & all_not_null("categoria", "nota"))
        .groupBy(upper_category())
        .agg(F.count("*").alias("category_rows"), top_k.alias("top"))
        .select("categoria", "category_rows", F.inline("top"))
        .filter(F.col("count") >= threshold * F.col("category_rows"))
        .select(
            "categoria",
            F.col("item").alias("nota"),
            "category_rows",
            F.col("count").alias("n_estimated"),
        )
    )


def build_monthly_usage_sketches(ledger: DataFrame) -> DataFrame:
    """Return the row count and HyperLogLog sketches of books and notes for each calendar month."""
    note_hash = F.when(all_not_null("nota"), F.xxhash64("nota"))
    return (
        ledger.filter(all_not_null("fecha"))
        .groupBy(*period_columns())
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("libro_id", _HLL_PRECISION).alias("books"),
            F.hll_sketch_agg(note_hash, _HLL_PRECISION).alias("notes"),
        )
    )


def write_usage_sketches(
    warehouse: Warehouse, ledger: DataFrame, reloaded_months: DataFrame | None = None
) -> None:
    """Rebuild ``usage_sketches`` from the ledger, limited to the calendar months in ``reloaded_months`` if given."""
    table = warehouse.table("usage_sketches")
    if reloaded_months is None:
        table.overwrite(build_monthly_usage_sketches(ledger))
        return
    months = reloaded_months.select("anio", "mes").distinct()
    table.merge(
        build_monthly_usage_sketches(rows_within(ledger, months, months.columns)),
        months.columns,
        months,
    )


def estimate_distinct_usage(sketches: DataFrame) -> DataFrame:
    """Estimate active books and distinct notes per month, per year and overall by merging the monthly sketches."""
    grain = F.element_at(
        F.lit(["month", "year", "all"]), F.bit_count(F.grouping_id()) + 1
    )
    estimates = sketches.rollup("anio", "mes").agg(
        grain.alias("grain"),
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("books")).alias("n_books"),
        F.hll_sketch_estimate(F.hll_union_agg("notes")).alias("n_notes"),
    )
    return estimates.select("grain", "anio", "mes", "n_rows", "n_books", "n_notes")
