"""Read and restore snapshots: folders with one Parquet file or folder per table, named ``<table>.parquet``.

A warehouse path can also be used as a snapshot of its four base tables.
"""

from pyspark.sql import DataFrame, SparkSession

from cuadre import schemas
from cuadre.runtime import new_scratch_path
from cuadre.sources.landing import land_uploads
from cuadre.sources.warehouse import BASE_TABLES, Warehouse, create_warehouse

SNAPSHOT_TABLES = {
    **schemas.ENTRY_TABLES,
    "presupuesto": schemas.BUDGET,
    "workbooks": schemas.UPLOADED_FILES,
    "upload_events": schemas.UPLOAD_EVENTS,
    "export_rows": schemas.EXPORT_ROWS,
    "budget_sheets": schemas.SHEET_TEXT,
    "goal_sheets": schemas.SHEET_TEXT,
    "tag_sheets": schemas.SHEET_TEXT,
}


def read_table(spark: SparkSession, snapshot_path: str, name: str) -> DataFrame:
    """Read a snapshot table with its declared schema."""
    if name in BASE_TABLES and Warehouse.exists(spark, snapshot_path):
        return Warehouse.open(spark, snapshot_path).read(name)
    return spark.read.schema(SNAPSHOT_TABLES[name]).parquet(
        f"{snapshot_path}/{name}.parquet"
    )


def read_tables(
    spark: SparkSession, snapshot_path: str, *names: str
) -> list[DataFrame]:
    return [read_table(spark, snapshot_path, name) for name in names]


def read_entry_tables(spark: SparkSession, snapshot_path: str) -> dict[str, DataFrame]:
    """Read the ledger and both side tables, keyed by table name."""
    return {
        name: read_table(spark, snapshot_path, name) for name in schemas.ENTRY_TABLES
    }


def read_uploads(spark: SparkSession, snapshot_path: str) -> DataFrame:
    """Read the uploaded files. They are expensive to process, so a small table is repartitioned across all cores."""
    uploads = read_table(spark, snapshot_path, "workbooks")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        uploads.repartition(parallelism, "file_id")
        if uploads.rdd.getNumPartitions() <= parallelism
        else uploads
    )


def restore_warehouse(
    spark: SparkSession, snapshot_path: str, *names: str
) -> Warehouse:
    """Create a warehouse in the scratch folder from the named snapshot tables.

    Jobs that write run against this copy, so the snapshot is never modified.
    """
    tables = {name: read_table(spark, snapshot_path, name) for name in names}
    return create_warehouse(spark, new_scratch_path(spark, "warehouse"), tables)


def restore_landing(spark: SparkSession, snapshot_path: str) -> str:
    """Write the snapshot's uploads to a new landing folder in the scratch folder and return its path."""
    landing_path = new_scratch_path(spark, "landing")
    land_uploads(read_uploads(spark, snapshot_path), landing_path)
    return landing_path
