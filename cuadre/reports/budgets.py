"""Budget versus actual spending reports.

:func:`budget_vs_actual` and :func:`budget_burn` do not deduplicate the budget table, so spending is
double-counted for a month and category budgeted twice; ``audits.quality.budget_audit`` detects such rows.
The other reports first deduplicate the table to one budget per month and category.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start, period_columns, with_period
from cuadre.functions.ledger import is_expense, upper_category
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    or_zero,
    format_percent,
    ratio,
    rounded_ratio,
    multiply_exact,
    total,
)
from cuadre.functions.text import parse_whole_number
from cuadre.runtime import estimate_num_partitions
from cuadre.schemas import BOOK_MONTH_KEYS

# Composite key of a budget: book, first day of the month, and upper-cased category.
BUDGET_KEYS = ["libro_id", "month", "categoria"]


def get_monthly_budgets(budgets: DataFrame) -> DataFrame:
    """Deduplicate budgets, keeping the largest ``presupuesto`` per book, month and category."""
    return (
        budgets.filter(all_not_null("fecha", "categoria", "presupuesto"))
        .groupBy("libro_id", month_start().alias("month"), upper_category())
        .agg(F.max("presupuesto").alias("presupuesto"))
    )


def monthly_spending(ledger: DataFrame) -> DataFrame:
    """Return the exact amount ``spent`` per book, month and category, including unbudgeted spending."""
    return (
        ledger.filter(
            is_expense() & all_not_null("fecha", "categoria", "importe_soles")
        )
        .groupBy("libro_id", month_start().alias("month"), upper_category())
        .agg(total("importe_soles").alias("spent"))
    )


def budget_vs_actual(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Join each category's monthly spending to its budget, using the largest if there are several.

    The join is case-insensitive, but "Comida" and "comida" remain separate output rows.
    """
    spending = (
        ledger.filter(is_expense())
        .groupBy("libro_id", month_start().alias("fecha"), "categoria")
        .agg(total("importe_soles").alias("spent"))
        .withColumn("category_key", F.upper("categoria"))
    )
    budget_limits = (
        budgets.filter(all_not_null("fecha", "categoria"))
        .groupBy(
            "libro_id",
            month_start().alias("fecha"),
            F.upper("categoria").alias("category_key"),
        )
        .agg(F.count("*").alias("copies"), F.max("presupuesto").alias("presupuesto"))
    )
    report = spending.join(
        budget_limits, ["libro_id", "fecha", "category_key"], "left"
    ).select(
        "libro_id",
        "fecha",
        "categoria",
        multiply_exact("spent", F.coalesce("copies", F.lit(1))).alias(
            "gasto_acumulado_mes"
        ),
        "presupuesto",
    )
    return cast_decimals_to_double(report)


def budget_burn(
    ledger: DataFrame, budgets: DataFrame, reset_each_year: bool = False
) -> DataFrame:
    """Compute cumulative spending and budget utilization per budgeted category, expense date and budget value.

    Budgets are joined on their year and month columns, not their date. The running total is partitioned by
    month number, so January accumulates across years unless ``reset_each_year`` is set.
    """
    join_keys = [*BOOK_MONTH_KEYS, "category_key"]
    num_partitions = estimate_num_partitions(ledger)
    daily_spending = (
        ledger.filter(is_expense() & all_not_null("fecha", "categoria"))
        .transform(with_period)
        .withColumn("category_key", F.upper("categoria"))
        .repartition(num_partitions, *join_keys)
        .groupBy(*join_keys, "fecha", "categoria")
        .agg(total("importe_soles").alias("spent"))
    )
    budget_limits = budgets.select(
        "libro_id",
        parse_whole_number(F.col("year_text")).alias("anio"),
        parse_whole_number(F.col("month_text")).alias("mes"),
        F.upper("categoria").alias("category_key"),
        "presupuesto",
    )
    partition_keys = [
        "libro_id",
        "categoria",
        *(["anio", "mes"] if reset_each_year else ["mes"]),
    ]
    running_window = Window.partitionBy(*partition_keys).orderBy("fecha")
    budget_limits = (
        budget_limits.repartition(num_partitions, *join_keys)
        .groupBy(*join_keys)
        .agg(
            F.count("*").alias("copies"),
            F.collect_set(F.struct("presupuesto")).alias("all"),
        )
    )
    budgeted_spending = daily_spending.join(
        budget_limits.hint("shuffle_hash"), join_keys
    ).repartition(num_partitions, *partition_keys)
    running_totals = budgeted_spending.withColumn(
        "gasto_acumulado_mes",
        F.sum(multiply_exact("spent", "copies")).over(running_window),
    )
    report = running_totals.select("*", F.inline("all")).select(
        "libro_id",
        "fecha",
        "categoria",
        "gasto_acumulado_mes",
        "presupuesto",
        rounded_ratio("gasto_acumulado_mes", "presupuesto", 3).alias("porc_consumido"),
        format_percent("gasto_acumulado_mes", "presupuesto").alias(
            "porc_consumido_str"
        ),
    )
    return cast_decimals_to_double(report)


def budget_burn_within_month(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute month-to-date budget utilization by day and project the month's total at the current run rate."""
    daily_spending = (
        ledger.filter(
            is_expense() & all_not_null("fecha", "categoria", "importe_soles")
        )
        .select(
            "libro_id",
            "fecha",
            month_start().alias("month"),
            upper_category(),
            "importe_soles",
        )
        .repartition(estimate_num_partitions(ledger), *BUDGET_KEYS)
        .groupBy(*BUDGET_KEYS, "fecha")
        .agg(total("importe_soles").alias("gasto_dia"))
    )
    running_totals = daily_spending.join(
        get_monthly_budgets(budgets), BUDGET_KEYS
    ).withColumn(
        "gasto_acumulado_mes",
        F.sum("gasto_dia").over(Window.partitionBy(*BUDGET_KEYS).orderBy("fecha")),
    )
    report = running_totals.select(
        "libro_id",
        "fecha",
        "categoria",
        "gasto_dia",
        "gasto_acumulado_mes",
        "presupuesto",
        rounded_ratio("gasto_acumulado_mes", "presupuesto", 3).alias("porc_consumido"),
        ratio(
            multiply_exact("gasto_acumulado_mes", F.day(F.last_day("fecha"))),
            F.day("fecha"),
        ).alias("projected"),
    )
    return cast_decimals_to_double(report)


def budget_year_to_date(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Compute year-to-date budget variance, including unspent budgets and unbudgeted spending."""
    monthly_totals = (
        get_monthly_budgets(budgets)
        .join(monthly_spending(ledger), BUDGET_KEYS, "full")
        .select(
            "libro_id",
            *period_columns("month"),
            "categoria",
            "presupuesto",
            or_zero("spent").alias("spent")
        )
    )
    budget = to_decimal("presupuesto")
    spent = F.col("spent")
    ytd_window = Window.partitionBy("libro_id", "anio", "categoria").orderBy("mes")
    return cast_decimals_to_double(
        monthly_totals.withColumns(
            {
                "status": F.when(budget.isNull(), "unbudgeted")
                .when(spent > budget, "over")
                .otherwise("within"),
                "budget_ytd": F.sum(or_zero(budget)).over(ytd_window),
                "spent_ytd": F.sum(spent).over(ytd_window),
                "variance_ytd": F.sum(or_zero(budget) - spent).over(ytd_window),
            }
        )
    )


def budget_rollover(ledger: DataFrame, budgets: DataFrame) -> DataFrame:
    """Carry unspent budget into the next budgeted month and write off overruns (envelope budgeting).

    The monthly recurrence needs no loop: the cumulative write-off equals the largest cumulative deficit
    to date, and the carryover is the running surplus plus that write-off.
    """
    category_window = Window.partitionBy("libro_id", "categoria").orderBy("month")
    monthly_balances = (
        get_monthly_budgets(budgets)
        .join(monthly_spending(ledger), BUDGET_KEYS, "left")
        .withColumn("spent", or_zero("spent"))
        .withColumn(
            "surplus",
            to_decimal(
                F.sum(to_decimal("presupuesto") - F.col("spent")).over(category_window)
            ),
        )
        .withColumn(
            "written_off", F.greatest(-F.min("surplus").over(category_window), F.lit(0))
        )
        .withColumn("carry_out", F.col("surplus") + F.col("written_off"))
    )
    report = monthly_balances.select(
        "libro_id",
        "categoria",
        F.col("month").alias("fecha"),
        "presupuesto",
        "spent",
        or_zero(F.lag("carry_out").over(category_window)).alias("carry_in"),
        "carry_out",
        (
            F.col("written_off") - or_zero(F.lag("written_off").over(category_window))
        ).alias("overrun"),
    )
    return cast_decimals_to_double(report)
