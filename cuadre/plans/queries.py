"""Entry points that run each batch job on a scratch warehouse restored from a snapshot directory."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.operators.joins import lookup_join, rows_within
from cuadre.operators.routing import union_tables
from cuadre.operators.validation import (
    validate_staged_uploads,
    validate_decoded_workbooks,
)
from cuadre.operators.versions import touched_months
from cuadre.plans import budgets, drills, ingest, maintenance, publishing
from cuadre.reports.statements import compute_monthly_totals, compute_yearly_totals
from cuadre.runtime import materialize, new_scratch_path, clone_session
from cuadre.schemas import ENTRY_TABLES
from cuadre.sources.sheets import read_budget
from cuadre.sources.snapshot import (
    read_table,
    read_tables,
    read_uploads,
    restore_landing,
    restore_warehouse,
)
from cuadre.sources.warehouse import BASE_TABLES
from cuadre.sources.workbooks import decode_workbooks

_STAGING_TABLES = ("upload_events", "export_rows")


def _new_database_name() -> str:
    return f"snapshot_{uuid.uuid4().hex[:12]}"


def create_warehouse_tables(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Create and populate the four tables, then query them by name and return yearly totals."""
    database = _new_database_name()
    restore_warehouse(spark, snapshot_dir, *BASE_TABLES).register(database)
    return compute_yearly_totals(
        {name: spark.table(f"{database}.{name}") for name in BASE_TABLES}
    )


def validate_workbooks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the uploaded files, record the rejected ones and return the result for each file."""
    verdicts = materialize(
        validate_decoded_workbooks(decode_workbooks(read_uploads(spark, snapshot_dir))),
        "verdicts",
    )
    ingest.record_rejects(
        restore_warehouse(spark, snapshot_dir),
        verdicts.withColumnRenamed("file_id", "upload_id"),
    )
    return verdicts.drop("uploaded_at", "months")


def validate_uploads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Validate the staged uploads, quarantine the rows of rejected ones and return the result for each upload."""
    events, export_rows = read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    verdicts = materialize(validate_staged_uploads(events, export_rows), "verdicts")
    ingest.quarantine_rows(
        restore_warehouse(spark, snapshot_dir), verdicts, export_rows
    )
    return verdicts.drop("object_name", "uploaded_at", "months")


def ingest_workbooks(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the workbooks in a landing directory and return all rows of the three entry tables."""
    warehouse = restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    ingest.ingest_landing(
        spark, restore_landing(spark, snapshot_dir), warehouse.location
    )
    return union_tables(warehouse.entry_tables())


def ingest_export_rows(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load a backlog of staged uploads and return all rows of the three entry tables."""
    warehouse = restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    ingest.ingest_export_rows(
        warehouse, *read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    )
    return union_tables(warehouse.entry_tables())


def ingest_restart_after_failure(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Inject a failure between a load's table writes, restart it and return totals per table and month."""
    warehouse = restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    drills.run_restart_drill(
        warehouse, *read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    )
    return compute_monthly_totals(warehouse.entry_tables())


def append_new_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load only the months that are not stored yet and return the appended rows."""
    warehouse = restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    months = ingest.append_new_months(
        warehouse, *read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    ).months
    return rows_within(union_tables(warehouse.entry_tables(near=months)), months)


def delete_months(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete the months covered by accepted uploads and return deleted and remaining totals per table and book."""
    months = touched_months(
        validate_staged_uploads(*read_tables(spark, snapshot_dir, *_STAGING_TABLES))
    )
    return maintenance.delete_months(
        restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES), months
    )


def repair_double_loads(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Delete the stale loads of months that were loaded more than once and report what was removed."""
    return maintenance.repair_double_loads(
        restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    )


def backfill_tags(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Reparse the stored comments and return the rows whose tag changed."""
    return maintenance.backfill_tags(
        restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    )


def load_budget_sheets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Append the budget sheets to the budget table and return the full table."""
    warehouse = restore_warehouse(spark, snapshot_dir, "presupuesto")
    budgets.load_budget_sheets(
        warehouse, read_budget(read_table(spark, snapshot_dir, "budget_sheets"))
    )
    return warehouse.read("presupuesto")


def upsert_budgets(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Upsert the budget sheets into the budget table and return every budget with its outcome."""
    warehouse = restore_warehouse(spark, snapshot_dir, "presupuesto")
    return budgets.upsert_budgets(
        warehouse, read_budget(read_table(spark, snapshot_dir, "budget_sheets"))
    )


def publish_report_views(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Publish the seven report views and return their control totals."""
    database = _new_database_name()
    publishing.publish_views(
        restore_warehouse(spark, snapshot_dir, "historico", "presupuesto"), database
    )
    return publishing.view_control_totals(spark, database)


def deploy_report_database(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Deploy tables and views as a database and return control totals read by other sessions before and after a load."""
    warehouse = restore_warehouse(spark, snapshot_dir, *BASE_TABLES)
    database = _new_database_name()
    publishing.deploy_database(spark, warehouse.location, database)
    totals_path = new_scratch_path(spark, "control-totals")

    def write_control_totals(stage: str) -> None:
        totals = publishing.view_control_totals(clone_session(spark), database)
        totals.select(F.lit(stage).alias("stage"), "*").write.mode("append").parquet(
            totals_path
        )

    write_control_totals("before")
    ingest.ingest_export_rows(
        warehouse, *read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    )
    write_control_totals("after")
    return spark.read.parquet(totals_path)


def refresh_income_summary(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Build the income summary, load the staged uploads, refresh the affected years and return the final report."""
    warehouse = restore_warehouse(spark, snapshot_dir, "historico")
    publishing.store_income_summary(warehouse)
    result = ingest.ingest_export_rows(
        warehouse, *read_tables(spark, snapshot_dir, *_STAGING_TABLES)
    )
    years = publishing.refresh_income_summary(warehouse, result.months).withColumn(
        "refreshed", F.lit(True)
    )
    return lookup_join(
        warehouse.read("income_summary"), years, ["libro_id", "anio"], "left"
    ).fillna(False, "refreshed")


def workbooks_to_monthly_close(spark: SparkSession, snapshot_dir: str) -> DataFrame:
    """Load the workbooks in a landing directory and return one statement per book and month."""
    warehouse = restore_warehouse(spark, snapshot_dir, *ENTRY_TABLES)
    landing_dir = restore_landing(spark, snapshot_dir)
    return publishing.close_months(
        spark,
        landing_dir,
        warehouse.location,
        read_table(spark, snapshot_dir, "presupuesto"),
    )
