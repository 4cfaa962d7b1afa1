"""Queries that run the source readers and raw zone archiving against a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession

from cuadre.runtime import new_scratch_path
from cuadre.sources import raw_zone, sheets, workbooks
from cuadre.sources.history_export import export_history
from cuadre.sources.landing import read_landing
from cuadre.sources.snapshot import (
    read_entry_tables,
    read_table,
    read_uploads,
    restore_landing,
)


def read_workbooks(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Restore the landing folder and read all its workbooks as typed rows."""
    return workbooks.read_workbooks(
        read_landing(spark, restore_landing(spark, snapshot_path))
    )


def archive_raw_zone(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Archive every upload, with a CSV copy of its first sheet, and return the manifest without paths."""
    manifest = raw_zone.archive_uploads(
        read_uploads(spark, snapshot_path), new_scratch_path(spark, "raw-zone")
    )
    return manifest.drop("path", "csv_path")


def read_csv_copies(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Archive the uploads, then read the CSV copies back as typed rows."""
    raw_zone_path = new_scratch_path(spark, "raw-zone")
    raw_zone.archive_uploads(read_uploads(spark, snapshot_path), raw_zone_path)
    return raw_zone.read_csv_copies(spark, raw_zone_path)


def export_history_workbooks(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Write the stored history as workbooks in the upload format, then read those back as typed rows."""
    export_path = new_scratch_path(spark, "history")
    export_history(read_entry_tables(spark, snapshot_path), export_path)
    return workbooks.read_workbooks(read_landing(spark, export_path)).drop(
        "file_id", "row_no"
    )


def read_budget_sheets(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the monthly budget sheets as typed rows."""
    return sheets.read_budget(read_table(spark, snapshot_path, "budget_sheets"))


def read_goal_sheets(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the goal budget sheets, parsing exact decimals and booleans."""
    return sheets.read_goal_budget(read_table(spark, snapshot_path, "goal_sheets"))


def read_tag_sheets(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the dictionaries that describe each book's comment tags."""
    return sheets.read_tag_dictionary(read_table(spark, snapshot_path, "tag_sheets"))
