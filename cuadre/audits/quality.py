"""Data quality checks for invalid ledger, budget and payroll rows, missing months and undocumented tags."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_index, month_start
from cuadre.functions.ledger import BASE_CURRENCY, is_expense, is_income
from cuadre.functions.money import or_zero
from cuadre.functions.text import parse_whole_number
from cuadre.operators.joins import lookup_join
from cuadre.operators.routing import SIDE_ACCOUNTS, union_tables
from cuadre.runtime import estimate_num_partitions
from cuadre.schemas import BOOK_MONTH_KEYS


def ledger_quality_profile(ledger: DataFrame) -> DataFrame:
    """Count the rows that fail each quality check, per book. A row may fail several checks."""
    side_accounts = [account.lower() for account in SIDE_ACCOUNTS]
    checks = {
        "n_undated": F.col("fecha").isNull(),
        "n_no_amount": F.col("importe_soles").isNull(),
        "n_negative": F.col("importe_soles") < 0,
        "n_no_category": F.coalesce("categoria", F.lit("")) == "",
        "n_other_direction": F.col("ingreso_gasto").isNull()
        | ~(is_income() | is_expense()),
        "n_misrouted": F.trim(F.lower("cuenta")).isin(side_accounts),
        "n_no_rate": F.col("tipo_cambio").isNull()
        & (F.col("moneda_cambio") != BASE_CURRENCY),
    }
    row_count = F.col("copies")
    # Spark normalises floating-point grouping keys, so repartitioning by them would cause a second shuffle.
    partition_keys = [
        name for name, dtype in ledger.dtypes if dtype not in ("float", "double")
    ]
    repartitioned = ledger.repartition(estimate_num_partitions(ledger), *partition_keys)
    distinct_rows = repartitioned.groupBy(*ledger.columns).agg(
        F.count("*").alias("copies")
    )
    return distinct_rows.groupBy("libro_id").agg(
        F.sum(row_count).alias("n_rows"),
        *(
            F.sum(F.when(condition, row_count).otherwise(0)).alias(name)
            for name, condition in checks.items()
        ),
        F.sum(row_count - 1).alias("n_repeats"),
    )


def budget_audit(budgets: DataFrame) -> DataFrame:
    """Validate budgets, returning one row per budget row and ``finding``.

    A ``duplicate`` multiplies reported spending. A ``period_mismatch`` makes the two budget reports disagree,
    since one uses the date and the other the year and month columns. Other findings flag rows that match nothing.
    """
    budget_keys = ["libro_id", "month", "category_key"]
    keyed_budgets = budgets.withColumns(
        {"month": month_start(), "category_key": F.upper("categoria")}
    )
    duplicates = (
        keyed_budgets.filter(all_not_null("fecha", "categoria"))
        .groupBy(*budget_keys)
        .count()
        .filter(F.col("count") > 1)
    )

    year = parse_whole_number(F.col("year_text"))
    month = parse_whole_number(F.col("month_text"))
    has_valid_period = F.coalesce(
        year.between(1, 9999) & month.between(1, 12), F.lit(False)
    )
    checks = {
        "no_date": F.col("fecha").isNull(),
        "no_category": F.coalesce("categoria", F.lit("")) == "",
        "bad_amount": or_zero("presupuesto") <= 0,
        "bad_period": ~has_valid_period,
        "period_mismatch": has_valid_period
        & ((year != F.year("fecha")) | (month != F.month("fecha"))),
        "duplicate": all_not_null("count"),
    }
    return lookup_join(keyed_budgets, duplicates, budget_keys, "left").select(
        *budgets.columns, _explode_findings(checks)
    )


def payroll_audit(payroll: DataFrame) -> DataFrame:
    """Validate the rates in ``payroll`` (see ``reports.pay.hourly_pay``), returning one row per month and ``finding``.

    ``is_fallback`` marks a book's latest month, whose rate is also used for months that have no rate of their own.
    """
    days_worked = F.col("trabajo_mensual")
    gross_pay = or_zero("bruto_mensual")
    checks = {
        "undated": F.col("fecha").isNull(),
        "no_salary": gross_pay <= 0,
        "withheld_too_much": (gross_pay > 0) & (F.col("neto_mensual") <= 0),
        "no_days": or_zero(days_worked) <= 0,
        "too_many_days": days_worked > 31,
    }
    is_fallback = F.col("fecha").eqNullSafe(
        F.max("fecha").over(Window.partitionBy("libro_id"))
    )
    return payroll.withColumn("is_fallback", is_fallback).select(
        *BOOK_MONTH_KEYS,
        "neto_mensual",
        days_worked,
        "pago_por_hora",
        "is_fallback",
        _explode_findings(checks),
    )


def _explode_findings(checks: Mapping[str, Column]) -> Column:
    findings = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in checks.items()))
    )
    return F.explode(findings).alias("finding")


def missing_months(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find month ranges in which a book has no rows in any table. Yearly averages silently skip these gaps."""
    months = (
        union_tables(tables)
        .filter(all_not_null("fecha"))
        .groupBy("libro_id", month_start().alias("month"))
        .agg(
            F.min("fecha").alias("first_date_after"), F.max("fecha").alias("last_date")
        )
        .withColumn(
            "last_date_before",
            F.lag("last_date").over(Window.partitionBy("libro_id").orderBy("month")),
        )
    )
    gaps = months.select(
        "libro_id",
        F.add_months(month_start("last_date_before"), 1).alias("first_missing"),
        F.add_months("month", -1).alias("last_missing"),
        (month_index("month") - month_index("last_date_before") - 1)
        .cast("bigint")
        .alias("n_months"),
        "last_date_before",
        "first_date_after",
    )
    return gaps.filter(F.col("n_months") > 0)


def tag_dictionary_coverage(
    dictionary: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return each book's tag keys with a ``status`` of ``undocumented``, ``unused`` or ``ok``."""
    defined_tags = (
        dictionary.withColumn("clave", F.trim("clave"))
        .filter(F.col("clave") != "")
        .groupBy("libro_id", "clave")
        .agg(
            F.min_by("nombre", "row_no").alias("nombre"),
            F.count("*").alias("n_definitions"),
        )
    )
    used_tags = (
        union_tables(tables)
        .filter(all_not_null("clave"))
        .groupBy("libro_id", "clave")
        .agg(
            F.count("*").alias("n_rows"),
            F.min("fecha").alias("first_used"),
            F.max("fecha").alias("last_used"),
        )
    )
    status = (
        F.when(F.col("n_definitions") == 0, "undocumented")
        .when(F.col("n_rows") == 0, "unused")
        .otherwise("ok")
    )
    coverage = defined_tags.join(used_tags, ["libro_id", "clave"], "full").fillna(
        0, ["n_definitions", "n_rows"]
    )
    return coverage.withColumn("status", status)
