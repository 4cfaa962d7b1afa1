"""Load budget sheet rows into the budget table."""

import logging
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import month_start
from cuadre.functions.ledger import upper_category
from cuadre.operators.joins import lookup_join, union_all
from cuadre.reports.budgets import BUDGET_KEYS, get_monthly_budgets
from cuadre.runtime import cached, materialize, run_concurrently
from cuadre.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def fill_period_from_date(budgets: DataFrame) -> DataFrame:
    """Derive the year and month columns from ``fecha`` where they are null or missing."""
    existing_cols = set(budgets.columns)
    derived_cols = {
        "year_text": F.year("fecha").cast("string"),
        "month_text": F.month("fecha").cast("string"),
    }
    return budgets.withColumns(
        {
            name: F.coalesce(name, expr) if name in existing_cols else expr
            for name, expr in derived_cols.items()
        }
    )


def write_budget(warehouse: Warehouse, budgets: DataFrame) -> int:
    """Append budgets to the table, which is partitioned by date and clustered by category."""
    rows_written = warehouse.table("presupuesto").append(fill_period_from_date(budgets))
    log.info("wrote %d rows to presupuesto", rows_written)
    return rows_written


def load_budget_sheets(warehouse: Warehouse, sheet_rows: DataFrame) -> int:
    """Append valid sheet rows as is, quarantine the rest and return the number of rows appended.

    This is not idempotent: loading a sheet twice duplicates its rows. :func:`upsert_budgets` avoids that.
    The append runs last, so a failed run appends nothing.
    """
    reason = F.when(F.col("bad_cells") > 0, "bad_cells").when(
        F.col("fecha").isNull(), "no_date"
    )
    with cached(sheet_rows):
        _quarantine(warehouse, reason, sheet=sheet_rows)
        return write_budget(warehouse, sheet_rows.filter(reason.isNull()))


def upsert_budgets(warehouse: Warehouse, sheet_rows: DataFrame) -> DataFrame:
    """Upsert the sheets into the table, leaving one budget per book, month and upper-cased category.

    The last sheet row for a key overrides the largest stored value. Returns every budget with its
    ``previous`` value and the ``outcome``. Rows missing a date, category or amount are quarantined before
    the table is modified. Only partitions with new, changed or not yet normalised rows are rewritten.
    """
    stored = warehouse.read("presupuesto")
    reason = (
        F.when(F.col("fecha").isNull(), "no_date")
        .when(F.col("categoria").isNull(), "no_category")
        .when(F.col("presupuesto").isNull(), "no_amount")
    )
    new, previous = F.col("new"), F.col("previous")
    outcome = (
        F.when(previous.isNull(), "inserted")
        .when(new.isNull(), "kept")
        .when(new == previous, "unchanged")
        .otherwise("updated")
    )
    with cached(sheet_rows):
        incoming = (
            sheet_rows.filter(reason.isNull())
            .groupBy("libro_id", month_start().alias("month"), upper_category())
            .agg(F.max_by("presupuesto", "row_no").alias("new"))
        )
        merged = (
            get_monthly_budgets(stored)
            .withColumnRenamed("presupuesto", "previous")
            .join(incoming, BUDGET_KEYS, "full")
            .select(
                "libro_id",
                F.col("month").alias("fecha"),
                "categoria",
                F.coalesce(new, previous).alias("presupuesto"),
                previous,
                outcome.alias("outcome"),
            )
        )
        steps = {
            "merge": partial(materialize, merged, "budgets"),
            "quarantine": partial(
                _quarantine, warehouse, reason, sheet=sheet_rows, stored=stored
            ),
        }
        merged = run_concurrently(warehouse.spark, steps)["merge"]
    desired_rows = fill_period_from_date(merged).select(*stored.columns)
    signed_rows = union_all(
        [
            desired_rows.withColumn("side", F.lit(1)),
            stored.withColumn("side", F.lit(-1)),
        ]
    )
    diff = (
        signed_rows.groupBy(*stored.columns)
        .agg(F.sum("side").alias("surplus"))
        .filter("surplus != 0")
    )
    changed_keys = materialize(
        diff.select("libro_id", "fecha").distinct(), "changed-budgets"
    )
    updates = lookup_join(desired_rows, changed_keys, changed_keys.columns, "left_semi")
    log.info(
        "wrote %d rows to presupuesto",
        warehouse.table("presupuesto").merge(
            updates, changed_keys.columns, changed_keys
        ),
    )
    return merged


def _quarantine(
    warehouse: Warehouse, reason: Column, **rows_by_origin: DataFrame
) -> None:
    """Upsert rows with a non-null ``reason`` into quarantine. A sheet row rejected again is not duplicated."""
    rows = union_all(
        df.withColumn("origin", F.lit(origin)) for origin, df in rows_by_origin.items()
    )
    table = warehouse.table("quarantined_budgets")
    table.merge(
        rows.withColumn("reason", reason).filter(reason.isNotNull()),
        table.layout.schema.names,
    )
