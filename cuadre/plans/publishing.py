"""Publish reports as SQL views or as materialized tables that are kept up to date."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.dates import with_period
from cuadre.functions.money import cast_decimals_to_double, or_zero
from cuadre.operators.joins import rows_within, prefilter_by_keys, union_all
from cuadre.plans.ingest import ingest_landing
from cuadre.reports.budgets import budget_vs_actual
from cuadre.reports.income import income_summary
from cuadre.reports.statements import build_monthly_statement
from cuadre.reports.views import exact_sum_sql, build_report_views
from cuadre.schemas import BOOK_MONTH_KEYS
from cuadre.sources.sheets import (
    live_budget_sql,
    read_goal_budget,
    read_tag_dictionary,
    scan_sheet_files,
)
from cuadre.sources.warehouse import Warehouse

# Maps each view to the column that is summed for its control total.
VIEW_MEASURES = {
    "mujeres_agg": "gasto_mujeres",
    "agregado": "gasto_acumulado_mes",
    "acumulado": "gasto_acumulado_mes",
    "pago_por_hora": "neto_mensual",
    "costo_en_vida": "costo_en_horas",
    "ingresos_resumen": "ingreso_neto",
    "inmuebles": "balance",
}


def deploy_database(spark: SparkSession, location: str, database: str) -> None:
    """Register the warehouse tables and the seven report views as permanent objects in ``database``.

    Any session that shares the catalog can query them with plain SQL. The views are not materialized, so they
    reflect later loads. Redeploying replaces the definitions and preserves the data.
    """
    Warehouse.open(spark, location).register(database)
    sources = (
        f"{database}.{name}" for name in ("historico", "presupuesto", "pago_por_hora")
    )
    for name, statement in build_report_views(*sources).items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {statement}")


def publish_views(warehouse: Warehouse, database: str) -> None:
    """Run :func:`deploy_database` and expose the seven views to this session under unqualified names."""
    deploy_database(warehouse.spark, warehouse.location, database)
    for name in VIEW_MEASURES:
        warehouse.spark.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS TABLE {database}.{name}"
        )


def serve_budget_sheets(ledger: DataFrame, sheet_dir: str) -> None:
    """Create temporary views: ``presupuesto`` over the exports ``<sheet_dir>/<libro_id>.csv``, and the two budget
    reports over it and the ledger. Budgets added, changed or removed in a sheet are reflected without a load.
    """
    ledger.createOrReplaceTempView("budgeted_ledger")
    reports = build_report_views("budgeted_ledger", "presupuesto")
    views = {
        "presupuesto": live_budget_sql(sheet_dir),
        "agregado": reports["agregado"],
        "acumulado": reports["acumulado"],
    }
    for name, statement in views.items():
        ledger.sparkSession.sql(
            f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {statement}"
        )


def register_sheet_views(
    spark: SparkSession, goal_dir: str | None, tag_dir: str | None
) -> None:
    """Create temporary views of exported goal budgets (``presupuesto_independencia``) and tag dictionaries (``claves``)."""
    if goal_dir:
        read_goal_budget(scan_sheet_files(spark, goal_dir)).createOrReplaceTempView(
            "presupuesto_independencia"
        )
    if tag_dir:
        read_tag_dictionary(scan_sheet_files(spark, tag_dir)).createOrReplaceTempView(
            "claves"
        )


def view_control_totals(spark: SparkSession, database: str) -> DataFrame:
    """Query each view by name and return the row count and the measure's null count and sum per view and book."""

    def compute_totals(view: str, measure: str) -> DataFrame:
        rows = spark.sql(
            f"SELECT '{view}' AS view_name, libro_id, {measure} FROM {database}.{view}"
        )
        return rows.groupBy("view_name", "libro_id").agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col(measure).isNull()).alias("n_null"),
            or_zero(F.expr(exact_sum_sql(measure))).alias("total"),
        )

    return cast_decimals_to_double(
        union_all(
            compute_totals(view, measure) for view, measure in VIEW_MEASURES.items()
        )
    )


def store_income_summary(warehouse: Warehouse) -> None:
    """Rebuild the income summary table from the full ledger."""
    warehouse.table("income_summary").overwrite(
        income_summary(warehouse.read("historico"))
    )


def refresh_income_summary(
    warehouse: Warehouse, reloaded_months: DataFrame
) -> DataFrame:
    """Incrementally refresh the income summary for ``reloaded_months`` and return the recomputed book years.

    Each month affects its year's average, so whole years are recomputed, but only for the affected books.
    """
    year_keys = ["libro_id", "anio"]
    affected_years = reloaded_months.select(*year_keys).distinct()
    all_months = affected_years.withColumn(
        "mes", F.explode(F.sequence(F.lit(1), F.lit(12)))
    )
    entries = rows_within(
        warehouse.read("historico", near=all_months), affected_years, year_keys
    )
    warehouse.table("income_summary").merge(
        income_summary(entries), year_keys, affected_years
    )
    return affected_years


def store_budget_report(warehouse: Warehouse, budgets: DataFrame) -> None:
    """Rebuild the budget vs. actual table from ``budgets`` and the full ledger."""
    warehouse.table("budget_vs_actual").overwrite(
        budget_vs_actual(warehouse.read("historico"), budgets)
    )


def refresh_budget_report(
    warehouse: Warehouse, budgets: DataFrame, months: DataFrame
) -> None:
    """Recompute the given book months in the stored budget report. Categories with no rows left are deleted."""
    candidates, _ = prefilter_by_keys(
        with_period(warehouse.read("historico", near=months)), months, BOOK_MONTH_KEYS
    )
    entries = rows_within(candidates.drop("anio", "mes"), months)
    warehouse.table("budget_vs_actual").merge(
        budget_vs_actual(entries, rows_within(budgets, months)), BOOK_MONTH_KEYS, months
    )


def close_months(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    budgets: DataFrame | None = None,
) -> DataFrame:
    """Ingest a landing directory, then write and return the monthly statement of every book.

    Spending is compared with ``budgets``, which defaults to the warehouse's budget table.
    """
    ingest_landing(spark, landing_dir, location)
    warehouse = Warehouse.open(spark, location)
    budgets = warehouse.read("presupuesto") if budgets is None else budgets
    table = warehouse.table("monthly_close")
    table.overwrite(
        build_monthly_statement(
            warehouse.read("historico"), budgets, warehouse.read("month_sources")
        )
    )
    return table.read()
