"""Account balances and exchange rates derived from ledger transactions."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions import floating
from cuadre.functions.columns import all_not_null
from cuadre.functions.ledger import BASE_CURRENCY, is_expense, is_income, signed_amount
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    total,
    total_or_zero,
)
from cuadre.operators.joins import as_of_join, lookup_join
from cuadre.operators.ranking import middle_values


def account_balances(ledger: DataFrame) -> DataFrame:
    """Compute each account's daily inflow, outflow and running balance in its native currency, starting from 0.

    Transfers are excluded because their rows do not record a direction.
    """
    account_keys = ["libro_id", "cuenta", "moneda_nativo"]
    daily_flows = (
        ledger.filter(
            (is_income() | is_expense()) & all_not_null("fecha", "importe_nativo")
        )
        .groupBy(*account_keys, "fecha")
        .agg(
            total_or_zero("importe_nativo", is_income()).alias("inflow"),
            total_or_zero("importe_nativo", is_expense()).alias("outflow"),
        )
    )
    running_window = Window.partitionBy(*account_keys).orderBy("fecha")
    return cast_decimals_to_double(
        daily_flows.withColumn(
            "balance", F.sum(F.col("inflow") - F.col("outflow")).over(running_window)
        )
    )


def get_rate_observations(ledger: DataFrame) -> DataFrame:
    """Return dated foreign-currency rows with a positive rate, adding the upper-cased currency as ``moneda``."""
    observations = ledger.filter(
        all_not_null("fecha")
        & (F.col("tipo_cambio") > 0)
        & (F.col("moneda_cambio") != BASE_CURRENCY)
    )
    return observations.withColumn("moneda", F.upper("moneda_cambio")).filter(
        F.col("moneda") != BASE_CURRENCY
    )


def compute_median_rates(observations: DataFrame, period_col: str) -> DataFrame:
    """Compute the exact ``median`` rate (a decimal string) and ``group_rows`` per currency and ``period_col``."""
    histogram = observations.groupBy("moneda", period_col, "tipo_cambio").agg(
        F.count("*").alias("n")
    )
    median_bounds = middle_values(histogram, ["moneda", period_col], "tipo_cambio")
    return median_bounds.select(
        "moneda",
        period_col,
        "group_rows",
        floating.midpoint("low", "high").alias("median"),
    )


def daily_exchange_rates(ledger: DataFrame) -> DataFrame:
    """Compute the daily median rate across all books, from each currency's first observation to its last.

    Days without transactions are forward-filled from the date in ``observed_on``.
    """
    next_observed_date = F.lead("fecha").over(
        Window.partitionBy("moneda").orderBy("fecha")
    )
    daily_rates = (
        compute_median_rates(get_rate_observations(ledger), "fecha")
        .withColumn(
            "days_valid", F.coalesce(F.datediff(next_observed_date, "fecha"), F.lit(1))
        )
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.col("days_valid") - 1)))
    )
    return daily_rates.select(
        "moneda",
        F.date_add("fecha", F.col("age")).alias("fecha"),
        F.col("median").cast("double").alias("rate"),
        F.when(F.col("age") == 0, F.col("group_rows")).otherwise(0).alias("n_observed"),
        F.col("fecha").alias("observed_on"),
    )


def revalue_foreign_balances(ledger: DataFrame) -> DataFrame:
    """Compute the month-end cost, market value and FX gain or loss of each book's foreign-currency holdings."""
    holding_keys = ["libro_id", "moneda"]

    def running_balance(amount_col: str) -> Column:
        return to_decimal(
            F.sum(total(signed_amount(amount_col))).over(
                Window.partitionBy(*holding_keys).orderBy("month_end")
            )
        )

    foreign_transactions = (
        ledger.filter(
            (is_income() | is_expense())
            & all_not_null("fecha", "importe_nativo", "importe_soles")
        )
        .withColumns(
            {"moneda": F.upper("moneda_nativo"), "month_end": F.last_day("fecha")}
        )
        .filter(F.col("moneda") != BASE_CURRENCY)
    )
    balances = foreign_transactions.groupBy(*holding_keys, "month_end").agg(
        running_balance("importe_nativo").alias("balance_native"),
        running_balance("importe_soles").alias("cost_soles"),
    )
    observed_rates = compute_median_rates(
        get_rate_observations(ledger), "fecha"
    ).select("moneda", F.col("fecha").alias("month_end"), F.col("median").alias("rate"))
    revalued_balances = (
        lookup_join(
            balances,
            as_of_join(foreign_transactions, observed_rates, ["moneda"], "month_end"),
            ["moneda", "month_end"],
            "left",
        )
        .withColumn("value_soles", floating.product("rate", "balance_native"))
        .withColumn("gain_soles", floating.difference("value_soles", "cost_soles"))
    )
    string_cols = ["rate", "value_soles", "gain_soles"]
    return cast_decimals_to_double(
        revalued_balances.withColumns(
            {name: F.col(name).cast("double") for name in string_cols}
        )
    )
