"""Run each streaming job on a snapshot in three batches, stopping and restarting the query between batches."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cuadre.operators.routing import union_tables
from cuadre.runtime import small_file_defaults, new_scratch_path
from cuadre.schemas import ENTRY_TABLES
from cuadre.sources.landing import land_uploads
from cuadre.sources.snapshot import (
    read_table,
    read_tables,
    read_uploads,
    restore_warehouse,
)
from cuadre.streaming import activity, alerts, ingest
from cuadre.streaming.batches import split_into_ordered_batches, replay


def ingest_workbook_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Ingest workbooks as they land, in upload order, and return the union of the three entry tables."""
    warehouse = restore_warehouse(spark, snapshot, *ENTRY_TABLES)
    landing_dir = new_scratch_path(spark, "landing")
    checkpoint = new_scratch_path(spark, "checkpoint")
    for batch in split_into_ordered_batches(
        read_uploads(spark, snapshot), ["uploaded_at", "object_name", "file_id"]
    ):
        land_uploads(batch, landing_dir)
        with small_file_defaults(spark):
            ingest.ingest_stream(
                spark, landing_dir, warehouse.location, checkpoint
            ).awaitTermination()
    return union_tables(warehouse.entry_tables())


def ingest_event_stream(spark: SparkSession, snapshot: str) -> DataFrame:
    """Reload months from duplicated, out-of-order upload events and return the refreshed budget report."""
    warehouse = restore_warehouse(spark, snapshot, *ENTRY_TABLES)
    events, rows, budgets = read_tables(
        spark, snapshot, "upload_events", "export_rows", "presupuesto"
    )
    replay(
        events,
        partial(
            ingest.ingest_event_stream,
            warehouse=warehouse,
            export_rows=rows,
            budgets=budgets,
        ),
    )
    return warehouse.read("budget_vs_actual")


def stream_budget_alerts(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay the ledger and return the alerts raised when spending reaches 80% and 100% of a budget."""
    warehouse = restore_warehouse(spark, snapshot)
    ledger, budgets = read_tables(spark, snapshot, "historico", "presupuesto")
    replay(
        ledger,
        partial(alerts.stream_budget_alerts, warehouse=warehouse, budgets=budgets),
    )
    return warehouse.read("budget_alerts")


def stream_upload_activity(spark: SparkSession, snapshot: str) -> DataFrame:
    """Replay upload events and return daily counts of events, redeliveries, workbooks and active books."""
    warehouse = restore_warehouse(spark, snapshot)
    replay(
        read_table(spark, snapshot, "upload_events"),
        partial(activity.stream_upload_activity, warehouse=warehouse),
    )
    return warehouse.read("upload_activity")
