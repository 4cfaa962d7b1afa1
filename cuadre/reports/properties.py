"""Rental property reports, based on transactions tagged ``Inm/ <property>``."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_index, month_start, period_columns
from cuadre.functions.ledger import REFUNDS, is_expense, is_income
from cuadre.functions.money import cast_decimals_to_double, conditional_total
from cuadre.operators.joins import lookup_join

# The property tag key, the rental income subcategory and the property cost category.
PROPERTY_TAG = "Inm/"
RENT = "Inmuebles"
INVESTMENT = "Inversiones"

_PROPERTY_KEYS = ["libro_id", "valor"]
_BISECTION_ITERATIONS = 100


def _compute_monthly_balances(transactions: DataFrame) -> DataFrame:
    is_rent = (
        is_income() & (F.col("subcategoria") == RENT) & (F.col("categoria") != REFUNDS)
    )
    income = conditional_total("importe_soles", is_rent)
    cost = conditional_total(
        "importe_soles", is_expense() & (F.col("categoria") == INVESTMENT)
    )
    return transactions.groupBy(
        *_PROPERTY_KEYS, month_start().alias("fecha_trunc")
    ).agg(
        F.round(income, 2).alias("ingreso_inmueble"),
        F.round(cost, 2).alias("gastos_inmueble"),
        F.round(income - cost, 2).alias("balance"),
    )


def property_balance(ledger: DataFrame, tag: str = PROPERTY_TAG) -> DataFrame:
    """Join each property transaction to that property's rent, costs and balance for the month."""
    transactions = ledger.filter(F.col("clave") == tag)
    balances = cast_decimals_to_double(_compute_monthly_balances(transactions))
    report = lookup_join(
        transactions.withColumn("fecha_trunc", month_start()),
        balances,
        [*_PROPERTY_KEYS, "fecha_trunc"],
    )
    return report.select(
        "libro_id",
        "fecha",
        "fecha_trunc",
        *period_columns(),
        "nota",
        "valor",
        F.col("importe_soles").alias("importe"),
        "ingreso_inmueble",
        "gastos_inmueble",
        "balance",
        "comentario",
    )


def property_return_rate(ledger: DataFrame, tag: str = PROPERTY_TAG) -> DataFrame:
    """Compute each property's payback month and monthly internal rate of return (IRR).

    Both are null unless the running balance starts negative, changes sign once and ends positive.
    Norström's criterion then guarantees a unique positive rate at which the net present value is zero.
    """
    cash_flows = _compute_monthly_balances(
        ledger.filter((F.col("clave") == tag) & all_not_null("fecha", "valor"))
    ).withColumn(
        "running",
        F.sum("balance").over(
            Window.partitionBy(*_PROPERTY_KEYS).orderBy("fecha_trunc")
        ),
    )
    cash_flow = F.struct(
        month_index("fecha_trunc").alias("month"),
        F.col("balance").cast("double").alias("amount"),
    )
    properties = cash_flows.groupBy(*_PROPERTY_KEYS).agg(
        F.min("fecha_trunc").alias("first_month"),
        F.coalesce(F.sum("balance"), F.lit(0)).alias("net_total"),
        F.max(F.when(F.col("running") < 0, F.col("fecha_trunc"))).alias("last_in_debt"),
        F.min(F.when(F.col("running") > 0, F.col("fecha_trunc"))).alias(
            "first_in_profit"
        ),
        F.sort_array(F.collect_list(F.when(F.col("balance") != 0, cash_flow))).alias(
            "flows"
        ),
    )
    is_paid_back = (F.col("last_in_debt") < F.col("first_in_profit")) & (
        F.col("net_total") > 0
    )
    report = properties.select(
        *_PROPERTY_KEYS,
        "first_month",
        "net_total",
        F.when(is_paid_back, F.col("first_in_profit")).alias("payback_month"),
        F.when(is_paid_back, _compute_irr(F.col("flows"))).alias("monthly_rate"),
    )
    return cast_decimals_to_double(report)


def _compute_irr(cash_flows: Column) -> Column:
    """Compute the IRR of monthly ``cash_flows`` by bisecting the discount factor 1 / (1 + rate) between 0 and 1."""

    def net_present_value(factor: Column) -> Column:
        discounted_flows = F.transform(
            cash_flows,
            lambda flow: flow["amount"]
            * factor ** (flow["month"] - cash_flows[0]["month"]),
        )
        return F.aggregate(
            discounted_flows, F.lit(0.0), lambda acc, amount: acc + amount
        )

    def refine_factor(factor: Column, step: Column) -> Column:
        midpoint = factor - F.pow(0.5, step)
        return F.when(net_present_value(midpoint) > 0, midpoint).otherwise(factor)

    steps = F.sequence(F.lit(1), F.lit(_BISECTION_ITERATIONS))
    return F.aggregate(
        steps, F.lit(1.0), refine_factor, lambda factor: (1 - factor) / factor
    )
