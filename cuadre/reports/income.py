"""Income, spending share and savings rate reports per book."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_index, month_start, period_columns
from cuadre.functions.ledger import LOANS, is_expense, is_own_income
from cuadre.functions.money import (
    cast_decimals_to_double,
    conditional_total,
    format_percent,
    ratio,
    rounded_ratio,
    total_or_zero,
)

# Categories that make up gross income, and those deducted from it.
EARNINGS = ("Salario", "Freelance", "Negocios")
DEDUCTIONS = ("Impuestos", "Jubilación", "Inversiones")

TRACKED_SUBCATEGORY = "Mujeres"


def subcategory_share(
    ledger: DataFrame, subcategory: str = TRACKED_SUBCATEGORY
) -> DataFrame:
    """Compute monthly spending on one subcategory, excluding loans, as a share of the owner's own income.

    The spending and share columns are named after the subcategory. Undated rows are grouped under a null month.
    """
    is_tracked = (
        is_expense()
        & (F.col("subcategoria") == subcategory)
        & (F.col("categoria") != LOANS)
    )
    monthly_totals = ledger.groupBy("libro_id", month_start().alias("fecha_trunc")).agg(
        conditional_total("importe_soles", is_own_income()).alias("income"),
        conditional_total("importe_soles", is_tracked).alias("spent"),
    )
    report = monthly_totals.select(
        "libro_id",
        "fecha_trunc",
        *period_columns("fecha_trunc"),
        F.round("income", 2).alias("ingreso_total"),
        F.round("spent", 3).alias(f"gasto_{subcategory.lower()}"),
        format_percent("spent", "income").alias(f"porc_{subcategory.lower()}"),
    )
    return cast_decimals_to_double(report)


def income_summary(
    ledger: DataFrame,
    earnings: Sequence[str] = EARNINGS,
    deductions: Sequence[str] = DEDUCTIONS,
) -> DataFrame:
    """Compute monthly gross income, deductions, net income and the mean net over the year's recorded months.

    Rows are classified by category, regardless of direction. A month with only other categories counts as 0
    in the mean.
    """
    monthly_totals = ledger.groupBy("libro_id", month_start().alias("fecha")).agg(
        conditional_total("importe_soles", F.col("categoria").isin(*earnings)).alias(
            "ingreso_bruto"
        ),
        conditional_total("importe_soles", F.col("categoria").isin(*deductions)).alias(
            "descuentos"
        ),
    )
    net_income = F.col("ingreso_bruto") - F.col("descuentos")
    year_window = Window.partitionBy("libro_id", F.year("fecha"))
    report = monthly_totals.withColumns(
        {
            "year_net": F.sum(net_income).over(year_window),
            "n_months": F.count(net_income).over(year_window),
        }
    ).select(
        "libro_id",
        "fecha",
        *period_columns(),
        "ingreso_bruto",
        "descuentos",
        net_income.alias("ingreso_neto"),
        rounded_ratio("year_net", "n_months", 2).alias("ingreso_neto_promedio"),
    )
    return cast_decimals_to_double(report)


def savings_rate_trend(ledger: DataFrame) -> DataFrame:
    """Compute monthly income and spending, the trailing 12-month savings rate, and spending a year earlier."""
    monthly_totals = (
        ledger.filter(all_not_null("fecha"))
        .groupBy("libro_id", month_start().alias("fecha"))
        .agg(
            total_or_zero("importe_soles", is_own_income()).alias("income"),
            total_or_zero("importe_soles", is_expense()).alias("spent"),
        )
        .withColumn("month", month_index())
    )
    book_window = Window.partitionBy("libro_id").orderBy("month")
    trailing_window = book_window.rangeBetween(-11, 0)
    trailing_income = F.sum("income").over(trailing_window)
    trailing_savings = F.sum(F.col("income") - F.col("spent")).over(trailing_window)
    trend = monthly_totals.withColumns(
        {
            "months_present": F.count("*").over(trailing_window),
            "savings_rate": F.when(
                trailing_income > 0, ratio(trailing_savings, trailing_income)
            ),
            "spent_year_before": F.max("spent").over(
                book_window.rangeBetween(-12, -12)
            ),
        }
    )
    return cast_decimals_to_double(trend.drop("month"))
