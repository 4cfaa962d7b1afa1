"""Hourly pay, and expenses converted to hours of work."""

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_index, month_start, period_columns, with_period
from cuadre.functions.ledger import is_expense
from cuadre.functions.money import (
    cast_decimals_to_double,
    conditional_total,
    ratio,
    rounded_ratio,
    multiply_exact,
    total,
)
from cuadre.operators.joins import as_of_join, lookup_join
from cuadre.runtime import materialize

# The salary category, and the notes that identify payroll withholdings: pension, pension insurance and tax.
SALARY = "Salario"
WITHHOLDINGS = ("Aporte AFP", "Seguro AFP", "Quinta categoría")

# The fraction of calendar days that are working days, and the hours per working day.
WORKDAY_FACTOR = 0.723
HOURS_PER_DAY = 8


def hourly_pay(
    ledger: DataFrame,
    workday_factor: float = WORKDAY_FACTOR,
    hours_per_day: float = HOURS_PER_DAY,
) -> DataFrame:
    """Compute each month's net salary per hour worked.

    Payslips count calendar days; ``workday_factor`` is the fraction of those that are working days.
    ``fecha`` and ``fecha_carga`` come from the month's latest payroll row.
    """
    is_salary = F.col("categoria") == SALARY
    monthly_payroll = (
        ledger.filter(is_salary | F.col("nota").isin(*WITHHOLDINGS))
        .groupBy("libro_id", *period_columns())
        .agg(
            conditional_total("importe_soles", is_salary).alias("bruto_mensual"),
            conditional_total("importe_soles", ~is_salary).alias("descuentos"),
            total("dias_trabajados").alias("trabajo_mensual"),
            F.max(F.struct("fecha", "fecha_carga")).alias("latest"),
        )
    )
    net_pay = F.col("bruto_mensual") - F.col("descuentos")
    numerator, denominator = Decimal(str(workday_factor)).as_integer_ratio()
    working_days = rounded_ratio(
        multiply_exact("trabajo_mensual", numerator), F.lit(denominator), 2
    )
    hours_worked = F.col("trabajo_neto") * Decimal(str(hours_per_day))
    report = monthly_payroll.withColumn("trabajo_neto", working_days).select(
        "libro_id",
        "latest.fecha",
        "anio",
        "mes",
        "bruto_mensual",
        "descuentos",
        net_pay.alias("neto_mensual"),
        "trabajo_mensual",
        "trabajo_neto",
        hours_worked.alias("horas_trabajadas"),
        rounded_ratio(net_pay, hours_worked, 2).alias("pago_por_hora"),
        "latest.fecha_carga",
    )
    return cast_decimals_to_double(report)


def cost_in_hours(ledger: DataFrame, pay: DataFrame) -> DataFrame:
    """Convert each expense to hours of work, for books present in ``pay`` (see :func:`hourly_pay`).

    Hours and rate come from the expense's month. Each falls back independently to the book's latest payroll
    month, even if it is after the expense. Each book's payslips are collected into a single row, bounded in
    size by the number of months, so the expenses are scanned and joined only once.
    """
    measure_cols = ["horas_trabajadas", "pago_por_hora"]
    payslip = F.struct(
        month_index().alias("month"), F.struct(*measure_cols).alias("rates")
    )
    pay_by_book = pay.groupBy("libro_id").agg(
        F.map_from_entries(
            F.collect_list(F.when(all_not_null("fecha"), payslip))
        ).alias("by_month"),
        F.max(payslip).rates.alias("latest"),
    )
    same_month_pay = F.try_element_at("by_month", month_index())
    report = lookup_join(
        with_period(ledger.filter(is_expense())), pay_by_book, ["libro_id"]
    ).withColumns(
        {
            name: F.coalesce(same_month_pay[name], f"latest.{name}")
            for name in measure_cols
        }
    )
    report = report.select(
        "libro_id",
        "fecha",
        "anio",
        "mes",
        "cuenta",
        "categoria",
        "subcategoria",
        "nota",
        "comentario",
        F.col("importe_soles").alias("importe"),
        *measure_cols,
        rounded_ratio("importe_soles", "pago_por_hora", 3).alias("costo_en_horas"),
        F.col("moneda_cambio").alias("moneda"),
        "fecha_carga",
    )
    return cast_decimals_to_double(report)


def cost_in_hours_as_of(ledger: DataFrame, pay: DataFrame) -> DataFrame:
    """Convert each expense to hours at the latest positive rate as of its month, so raises are not retroactive."""
    expenses = ledger.filter(is_expense()).select(
        "libro_id",
        "fecha",
        "categoria",
        "nota",
        "importe_soles",
        month_start().alias("month"),
    )
    rate_history = pay.filter(
        all_not_null("fecha") & (F.col("pago_por_hora") > 0)
    ).select(
        "libro_id",
        month_start().alias("month"),
        month_start().alias("rate_month"),
        "pago_por_hora",
    )
    effective_rates = as_of_join(expenses, rate_history, ["libro_id"], "month")
    expenses_with_rates = lookup_join(
        expenses, effective_rates, ["libro_id", "month"], "left"
    ).drop("month")
    return cast_decimals_to_double(
        expenses_with_rates.withColumn(
            "costo_en_horas", rounded_ratio("importe_soles", "pago_por_hora", 3)
        )
    )


def top_categories_in_hours(costs: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` categories per book and year by total hours in ``costs`` (see :func:`cost_in_hours`)."""
    book_year_keys = ["libro_id", "anio"]
    category_totals = (
        costs.filter(all_not_null("fecha", "categoria", "costo_en_horas"))
        .groupBy(*book_year_keys, "categoria")
        .agg(
            total("costo_en_horas").alias("horas"),
            total("importe").alias("spent"),
            F.count("*").alias("n_rows"),
        )
    )
    category_totals = materialize(category_totals, "category-hours")
    rank = F.row_number().over(
        Window.partitionBy(*book_year_keys).orderBy(F.desc("horas"), "categoria")
    )
    top_categories = category_totals.withColumn("place", rank).filter(
        F.col("place") <= top_n
    )
    yearly_totals = category_totals.groupBy(*book_year_keys).agg(
        F.sum("horas").alias("all_hours")
    )
    report = top_categories.join(yearly_totals, book_year_keys).select(
        *book_year_keys,
        "place",
        "categoria",
        "horas",
        "spent",
        "n_rows",
        ratio("horas", "all_hours").alias("share_of_hours"),
    )
    return cast_decimals_to_double(report)
