"""Monthly statements and control totals aggregated over whole tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start, period_columns
from cuadre.functions.money import (
    cast_decimals_to_double,
    or_zero,
    total,
    total_or_zero,
)
from cuadre.operators.routing import union_tables
from cuadre.reports.budgets import budget_vs_actual
from cuadre.reports.income import income_summary
from cuadre.reports.pay import cost_in_hours, hourly_pay
from cuadre.runtime import materialize
from cuadre.schemas import BOOK_MONTH_KEYS


def build_monthly_statement(
    ledger: DataFrame, budgets: DataFrame, reloaded_months: DataFrame
) -> DataFrame:
    """Return net income, hourly pay, spending in work hours and the number of exceeded budgets per book and month.

    ``reloaded_months`` lists the book months overwritten by uploads. Metrics that only sum amounts share one
    monthly aggregate; payroll rows and expenses, which are rounded individually, are read separately.
    """
    monthly_sums = ledger.filter(all_not_null("fecha")).groupBy(
        "libro_id", month_start().alias("fecha"), "categoria", "ingreso_gasto"
    )
    monthly_sums = materialize(
        monthly_sums.agg(
            total("importe_soles").alias("importe_soles"), F.count("*").alias("n")
        ),
        "month-sums",
    )
    pay = materialize(hourly_pay(ledger), "pay")
    is_over_budget = F.col("gasto_acumulado_mes") > F.col("presupuesto")
    sections = [
        reloaded_months.select(*BOOK_MONTH_KEYS, F.lit(True).alias("reloaded")),
        income_summary(monthly_sums).select(
            *BOOK_MONTH_KEYS, "ingreso_neto", "ingreso_neto_promedio"
        ),
        pay.select(*BOOK_MONTH_KEYS, "pago_por_hora"),
        cost_in_hours(ledger, pay)
        .groupBy(*BOOK_MONTH_KEYS)
        .agg(total("costo_en_horas").alias("horas_gastadas")),
        budget_vs_actual(monthly_sums, budgets)
        .groupBy("libro_id", *period_columns())
        .agg(F.count_if(is_over_budget).alias("over_budget")),
    ]
    statement = monthly_sums.groupBy("libro_id", *period_columns()).agg(
        F.sum("n").alias("n_rows")
    )
    for section in sections:
        statement = statement.join(section, BOOK_MONTH_KEYS, "left")
    return cast_decimals_to_double(
        statement.withColumns(
            {
                "reloaded": all_not_null("reloaded"),
                "over_budget": or_zero("over_budget"),
            }
        )
    )


def compute_monthly_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count rows and loads and sum soles per entry table, book and month. A correctly loaded month has one load."""
    load_totals = (
        union_tables(tables)
        .groupBy("tabla", "libro_id", *period_columns(), "fecha_carga")
        .agg(F.count("*").alias("n_rows"), total("importe_soles").alias("soles"))
    )
    return cast_decimals_to_double(
        load_totals.groupBy("tabla", *BOOK_MONTH_KEYS).agg(
            F.sum("n_rows").alias("n_rows"),
            total_or_zero("soles").alias("total_soles"),
            F.count("fecha_carga").alias("n_loads"),
            F.max("fecha_carga").alias("last_load"),
        )
    )


def get_monthly_lineage(
    tables: Mapping[str, DataFrame], sources: DataFrame, processed_files: DataFrame
) -> DataFrame:
    """Return the row count, total soles, source file and its first load number per entry table, book and month."""
    first_loads = processed_files.groupBy(F.col("file_id").alias("upload_id")).agg(
        F.min("load_no").alias("loaded_in")
    )
    lineage = sources.join(first_loads, "upload_id", "left").select(
        *BOOK_MONTH_KEYS, "object_name", "loaded_in"
    )
    totals = compute_monthly_totals(tables).join(lineage, BOOK_MONTH_KEYS, "left")
    return totals.select(
        "tabla", *BOOK_MONTH_KEYS, "n_rows", "total_soles", "object_name", "loaded_in"
    )


def compute_yearly_totals(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return row and book counts, date range and total per table and year, to reconcile a copy with its source."""
    column_mapping = {"importe_soles": "amount", "presupuesto": "amount"}
    renamed_tables = {
        name: df.withColumnsRenamed(column_mapping) for name, df in tables.items()
    }
    return cast_decimals_to_double(
        union_tables(renamed_tables)
        .groupBy("tabla", F.year("fecha").cast("bigint").alias("anio"))
        .agg(
            F.count("*").alias("n_rows"),
            F.count_distinct("libro_id").alias("n_books"),
            F.min("fecha").alias("first_date"),
            F.max("fecha").alias("last_date"),
            total_or_zero("amount").alias("total"),
        )
    )
