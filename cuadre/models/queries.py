"""Queries that train and test the models on a snapshot folder. The default dates hold out the year 2025."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cuadre.models import categories, forecast, overruns, segments
from cuadre.sources.snapshot import read_table, read_tables


def predict_category(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict a category for new and uncategorised expenses."""
    return categories.predict_category(read_table(spark, snapshot, "historico"), cutoff)


def forecast_category_spend(
    spark: SparkSession, snapshot: str, start: date = date(2025, 3, 1)
) -> DataFrame:
    """Forecast three months of spending per book and category, alongside the actuals."""
    return forecast.forecast_category_spend(
        read_table(spark, snapshot, "historico"), start
    )


def predict_budget_overrun(
    spark: SparkSession, snapshot: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Estimate, as of mid-month, the probability that a category ends the month over budget."""
    return overruns.predict_budget_overrun(
        *read_tables(spark, snapshot, "historico", "presupuesto"), cutoff
    )


def segment_books(spark: SparkSession, snapshot: str) -> DataFrame:
    """Cluster books into five segments with similar spending habits."""
    return segments.segment_books(read_table(spark, snapshot, "historico"))
