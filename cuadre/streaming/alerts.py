"""Generate alerts when a category's monthly spending reaches a percentage of its budget."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import month_start, period_columns, with_period
from cuadre.functions.ledger import is_positive_expense, upper_category
from cuadre.functions.money import (
    cast_decimals_to_double,
    to_decimal,
    multiply_exact,
    total,
)
from cuadre.operators.joins import rows_within
from cuadre.reports.budgets import BUDGET_KEYS, get_monthly_budgets
from cuadre.runtime import cached
from cuadre.schemas import BOOK_MONTH_KEYS
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.batches import for_each_batch

THRESHOLDS = (80, 100)

_DAILY_KEYS = ["libro_id", "fecha", "categoria"]


def compute_daily_spending(ledger: DataFrame) -> DataFrame:
    """Compute the exact total ``spent`` per book, day and upper-cased category."""
    return (
        ledger.filter(is_positive_expense() & all_not_null("fecha", "categoria"))
        .groupBy("libro_id", "fecha", upper_category())
        .agg(total("importe_soles").alias("spent"))
    )


def budget_alerts(
    daily_spending: DataFrame,
    monthly_budgets: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
) -> DataFrame:
    """Return the date each budget first reached each threshold, with the cumulative spending through that date."""
    running_totals = (
        daily_spending.withColumn("month", month_start())
        .join(monthly_budgets, BUDGET_KEYS)
        .withColumn(
            "so_far",
            to_decimal(
                F.sum("spent").over(Window.partitionBy(*BUDGET_KEYS).orderBy("fecha"))
            ),
        )
        .withColumn("threshold", F.explode(F.lit(list(thresholds))))
    )
    return cast_decimals_to_double(
        running_totals.filter(
            multiply_exact("so_far", 100) >= multiply_exact("presupuesto", "threshold")
        )
        .groupBy(*BUDGET_KEYS, "threshold", "presupuesto")
        .agg(F.min("fecha").alias("crossed_on"), F.min("so_far").alias("spent_then"))
        .select(
            "libro_id",
            *period_columns("month"),
            "categoria",
            "threshold",
            "presupuesto",
            "crossed_on",
            "spent_then"
        )
    )


def stream_budget_alerts(
    entries: DataFrame,
    checkpoint: str,
    warehouse: Warehouse,
    budgets: DataFrame,
    thresholds: Sequence[int] = THRESHOLDS,
    interval: str | None = None,
) -> StreamingQuery:
    """Update the ``budget_alerts`` table as ledger rows arrive. Late data may move an alert to an earlier date.

    Daily totals are never finalised, so a state store would grow without bound. They are stored in the
    ``budgeted_spending`` table instead, and each micro-batch reads only the partitions it affects. Each total
    records the last batch ID applied in order to detect replays, so keep the table and checkpoint in sync.
    Spending is counted only if its budget already exists when it arrives.
    """
    spending_table = warehouse.table("budgeted_spending")
    alerts_table = warehouse.table("budget_alerts")

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        months = batch.select("libro_id", *period_columns()).distinct()
        monthly_budgets = get_monthly_budgets(
            rows_within(budgets.filter(F.col("presupuesto") > 0), months)
        )
        with cached(
            compute_daily_spending(batch)
            .withColumn("month", month_start())
            .join(monthly_budgets, BUDGET_KEYS)
        ) as updates:
            spending_table.merge(
                _merge_daily_totals(
                    spending_table.read(near=updates), updates, batch_id
                ),
                _DAILY_KEYS,
                updates,
            )
            affected_budgets = updates.select(*BUDGET_KEYS, "presupuesto").distinct()
            alerts = budget_alerts(
                spending_table.read(near=updates), affected_budgets, thresholds
            )
            alerts_table.merge(
                alerts, [*BOOK_MONTH_KEYS, "categoria"], with_period(updates)
            )

    return for_each_batch(entries, upsert_batch, checkpoint, interval)


def _merge_daily_totals(
    stored: DataFrame, updates: DataFrame, batch_id: int
) -> DataFrame:
    """Return the new daily totals for the keys in ``updates``. Totals that already include this batch are unchanged."""
    stored_total = F.col("before")
    last_batch_id = F.col("batch_id")
    new_total = (
        F.when(stored_total.isNull(), F.col("spent"))
        .when(last_batch_id < batch_id, stored_total + F.col("spent"))
        .when(last_batch_id == batch_id, stored_total)
        .otherwise(
            F.raise_error(
                "budgeted_spending is ahead of the checkpoint; clear the table to start afresh"
            )
        )
    )
    joined = updates.join(
        stored.withColumnRenamed("spent", "before"), _DAILY_KEYS, "left"
    )
    return joined.withColumns(
        {"spent": to_decimal(new_total), "batch_id": F.lit(batch_id)}
    )
