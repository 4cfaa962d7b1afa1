"""Propose budgets by forecasting each book's monthly spending per category."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import month_index, month_start
from cuadre.functions.money import cast_decimals_to_double, or_zero
from cuadre.operators.joins import lookup_join
from cuadre.reports.budgets import BUDGET_KEYS, monthly_spending
from cuadre.runtime import materialize

_SERIES_KEYS = ["libro_id", "categoria"]


def forecast_category_spend(
    ledger: DataFrame,
    start: date,
    horizon: int = 3,
    decay: float = 0.9,
    min_months: int = 3,
) -> DataFrame:
    """Forecast spending for ``horizon`` months, beginning with the month of ``start``.

    The result includes ``actual`` spending and a ``baseline``, the total for the month before ``start``.
    The forecast is the weighted median of earlier monthly totals, with weights multiplied by ``decay`` per
    month of age. A median minimises absolute error and is robust to one-off purchases and mistyped amounts.
    A month with spending only in other categories counts as 0; a month that was never uploaded is skipped.
    A series needs ``min_months`` months of spending, and its book must have spending in the baseline month.
    """
    first_month = month_start(F.lit(start))
    totals = materialize(
        monthly_spending(ledger.filter(F.col("importe_soles") > 0)), "monthly-spending"
    )
    age = month_index(first_month) - month_index("month")
    # Integer weights keep the sums deterministic regardless of summation order.
    weight = F.ceil(F.pow(decay, age) * 1e12)
    history = totals.filter(age > 0)

    active_books = (
        history.select("libro_id", "month")
        .distinct()
        .groupBy("libro_id")
        .agg(F.sum(weight).alias("all_weight"), F.min(age).alias("idle_months"))
        .filter(F.col("idle_months") == 1)
    )
    cumulative_weight = F.sum(weight).over(
        Window.partitionBy(*_SERIES_KEYS).orderBy(F.desc("spent"))
    )
    series = (
        lookup_join(history, active_books, ["libro_id"])
        .withColumn("is_usual", 2 * cumulative_weight > F.col("all_weight"))
        .groupBy(*_SERIES_KEYS)
        .agg(
            F.count("*").alias("months"),
            or_zero(F.max(F.when(age == 1, F.col("spent")))).alias("baseline"),
            or_zero(F.max(F.when(F.col("is_usual"), F.col("spent")))).alias("forecast"),
        )
        .filter(F.col("months") >= min_months)
    )
    forecast_month = F.explode(
        F.array(*(F.add_months(first_month, step) for step in range(horizon)))
    )
    report = series.withColumn("month", forecast_month).join(
        totals, BUDGET_KEYS, "left"
    )
    return cast_decimals_to_double(
        report.select(
            *_SERIES_KEYS,
            F.col("month").alias("fecha"),
            or_zero("spent").alias("actual"),
            "baseline",
            "forecast"
        )
    )
