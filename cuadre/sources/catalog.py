"""Register tables in the Spark catalog so SQL can query them by name with partition pruning.

Each table is registered as an external table, ``<name>_files``, whose partitions point to the current
data directories. Spark moves partition columns last, so ``<name>`` itself is a view that selects the
declared columns in order, followed by the derived partition columns.

Dropping an external table or changing its partition locations does not modify any data files.
"""

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from cuadre.sources import files

NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def sql_literal(text: str) -> str:
    """Escape and quote a string as a SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _partition_spec(partition: str) -> str:
    pairs = (segment.split("=") for segment in partition.split("/"))
    assignments = (
        f"{name} = {'null' if value == NULL_PARTITION else sql_literal(value)}"
        for name, value in pairs
    )
    return f"PARTITION ({', '.join(assignments)})"


def create_database(spark: SparkSession, name: str, location: str) -> None:
    spark.sql(
        f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_literal(files.qualify_path(spark, location))}"
    )


def register(
    spark: SparkSession,
    name: str,
    path: str,
    schema: StructType,
    partition_by: list[str],
    predicate: str,
) -> None:
    """Create or replace the external table and its view, without partitions. All rows must satisfy ``predicate``."""
    external_table = f"{name}_files"
    if spark.catalog.tableExists(external_table):
        if spark.catalog.getTable(external_table).tableType != "EXTERNAL":
            raise ValueError(
                f"{external_table} exists and owns its data; choose another name"
            )
        spark.sql(f"DROP TABLE {external_table}")
    columns_ddl = ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in schema
    )
    root = sql_literal(files.qualify_path(spark, path))
    spark.sql(
        f"CREATE TABLE {external_table} ({columns_ddl}) USING parquet PARTITIONED BY ({', '.join(partition_by)}) "
        f"LOCATION {root} COMMENT {root}"
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} AS SELECT {', '.join(schema.names)} FROM {external_table} WHERE {predicate}"
    )


def is_registered_at(spark: SparkSession, name: str, path: str) -> bool:
    """Return whether ``name`` is registered in this session's catalog for the table at ``path``."""
    external_table = f"{name}_files"
    if not spark.catalog.tableExists(external_table):
        return False
    return spark.catalog.getTable(external_table).description == files.qualify_path(
        spark, path
    )


def sync_partition_locations(
    spark: SparkSession,
    name: str,
    path: str,
    old_dirs: Mapping[str, str],
    new_dirs: Mapping[str, str],
) -> None:
    """Add, relocate and drop catalog partitions to match the table's new data directories."""
    external_table = f"{name}_files"
    root = files.qualify_path(spark, path)
    changed = {
        partition: sql_literal(f"{root}/{write_dir}/{partition}")
        for partition, write_dir in new_dirs.items()
        if old_dirs.get(partition) != write_dir
    }
    if changed:
        add_clauses = " ".join(
            f"{_partition_spec(partition)} LOCATION {location}"
            for partition, location in changed.items()
        )
        spark.sql(f"ALTER TABLE {external_table} ADD IF NOT EXISTS {add_clauses}")
    for partition in changed.keys() & old_dirs.keys():
        spark.sql(
            f"ALTER TABLE {external_table} {_partition_spec(partition)} SET LOCATION {changed[partition]}"
        )
    if removed := old_dirs.keys() - new_dirs.keys():
        spark.sql(
            f"ALTER TABLE {external_table} DROP IF EXISTS {', '.join(map(_partition_spec, removed))}"
        )
    spark.catalog.refreshTable(external_table)
