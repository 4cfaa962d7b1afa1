"""Approximate queries over a snapshot directory."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.sketches import estimates
from cuadre.sources.snapshot import read_table, restore_warehouse


def approx_expense_quantiles(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate expense quantiles per category and year across all books."""
    return estimates.estimate_expense_quantiles(
        read_table(spark, snapshot_dir, "historico")
    )


def approx_distinct_usage(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate active books and distinct notes per month, per year and overall from stored monthly sketches."""
    warehouse = restore_warehouse(spark, snapshot_dir)
    estimates.write_usage_sketches(
        warehouse, read_table(spark, snapshot_dir, "historico")
    )
    return estimates.estimate_distinct_usage(warehouse.read("usage_sketches"))


def approx_frequent_notes(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Estimate the most frequent notes (shops and items) per expense category across all books."""
    return estimates.estimate_frequent_notes(
        read_table(spark, snapshot_dir, "historico")
    )
