"""Estimate, as of mid-month, the probability that a category ends the month over budget."""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start
from cuadre.functions.ledger import is_positive_expense, upper_category
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    or_zero,
    total_or_zero,
)
from cuadre.reports.budgets import BUDGET_KEYS, get_monthly_budgets
from cuadre.runtime import materialize

MID_MONTH = 15


def overrun_cases(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Return the mid-month spending and outcome of each positive budget in a book month that has ledger rows.

    ``late_before`` lists the spending after mid-month in each of the category's earlier budgeted months.
    """
    is_first_half = F.day("fecha") <= MID_MONTH
    half_month_totals = (
        ledger.filter(is_positive_expense() & all_not_null("fecha", "categoria"))
        .groupBy("libro_id", month_start().alias("month"), upper_category())
        .agg(
            total_or_zero("importe_soles", is_first_half).alias("early"),
            total_or_zero("importe_soles", ~is_first_half).alias("late"),
        )
    )
    recorded_months = ledger.select("libro_id", month_start().alias("month")).distinct()
    monthly_budgets = get_monthly_budgets(budgets.filter(F.col("presupuesto") > 0))
    early_spend = or_zero("early")
    late_spend = or_zero("late")
    history_window = Window.partitionBy("libro_id", "categoria").orderBy("month")
    history_window = history_window.rowsBetween(Window.unboundedPreceding, -1)
    return cast_decimals_to_double(
        monthly_budgets.join(half_month_totals, BUDGET_KEYS, "left")
        .join(recorded_months, ["libro_id", "month"], "left_semi")
        .select(
            "libro_id",
            F.col("month").alias("fecha"),
            "categoria",
            "presupuesto",
            early_spend.alias("spent_by_15"),
            (early_spend + late_spend > to_decimal("presupuesto")).alias("exceeded"),
            F.collect_list(late_spend.cast("double"))
            .over(history_window)
            .alias("late_before"),
        )
    )


def _historical_overrun_rate() -> Column:
    """Return the smoothed fraction of earlier months whose second-half spending exceeds the remaining budget."""
    remaining = F.col("presupuesto") - F.col("spent_by_15")
    return (F.size(F.filter("late_before", lambda spend: spend > remaining)) + 0.5) / (
        F.size("late_before") + 1.5
    )


def _features() -> list[Column]:
    rate = _historical_overrun_rate()
    utilization = F.least(F.col("spent_by_15") / F.col("presupuesto"), F.lit(1.0))
    prior_weight = 1 / (F.size("late_before") + 1)
    smoothed_late_spend = (
        F.aggregate("late_before", F.lit(0.0), lambda acc, x: acc + x) * prior_weight
    )
    return [
        F.log(rate / (1 - rate)),
        utilization,
        prior_weight,
        utilization * prior_weight,
        F.log1p(smoothed_late_spend / F.col("presupuesto")),
    ]


def _fit_overrun_probability(examples: DataFrame) -> Column:
    """Fit a logistic regression and return it as a column expression, so scoring is a plain projection."""
    exceeded = F.col("exceeded")
    if 0 in tuple(examples.agg(F.count_if(exceeded), F.count_if(~exceeded)).first()):
        return _historical_overrun_rate()
    features = _features()
    training_data = examples.withColumns(
        {
            "label": exceeded.cast("double"),
            "features": array_to_vector(F.array(features)),
        }
    )
    model = LogisticRegression(regParam=1e-3, maxIter=30, tol=1e-4).fit(training_data)
    log_odds = model.intercept + sum(
        float(weight) * feature for weight, feature in zip(model.coefficients, features)
    )
    return 1 / (1 + F.exp(-log_odds))


def predict_budget_overrun(
    ledger: DataFrame, budgets: DataFrame, cutoff: date
) -> DataFrame:
    """Train on the months before the ``cutoff`` month and predict an overrun ``probability`` for the rest.

    A budget that is already exceeded at mid-month gets probability 1. The others are scored by a logistic
    regression on the category's history and budget utilization. If either class is missing from the
    training data, the historical overrun rate is used instead.
    """
    cases = materialize(overrun_cases(ledger, budgets), "overrun-cases")
    is_training_month = F.col("fecha") < month_start(F.lit(cutoff))
    is_within_budget = F.col("spent_by_15") <= F.col("presupuesto")
    probability = F.when(
        is_within_budget,
        _fit_overrun_probability(cases.filter(is_training_month & is_within_budget)),
    ).otherwise(1.0)
    return (
        cases.filter(~is_training_month)
        .withColumn("probability", probability)
        .drop("late_before")
    )
