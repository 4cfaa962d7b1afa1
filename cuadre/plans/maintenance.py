"""Maintenance jobs for stored entries. Each rewrites only the affected partitions and reports its changes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.columns import evaluate_once, all_not_null
from cuadre.functions.dates import period_columns
from cuadre.functions.money import (
    cast_decimals_to_double,
    or_zero,
    total,
    total_or_zero,
)
from cuadre.functions.text import strip
from cuadre.operators.cleaning import extract_tags
from cuadre.operators.joins import lookup_join
from cuadre.operators.routing import union_tables
from cuadre.runtime import materialize
from cuadre.schemas import BOOK_MONTH_KEYS, ENTRY_TABLES
from cuadre.sources.tables import Table
from cuadre.sources.warehouse import Warehouse


def delete_months(warehouse: Warehouse, months: DataFrame) -> DataFrame:
    """Delete book months from all three tables and return before and after totals per table and book."""
    group_keys = ["tabla", "libro_id"]
    before = (
        union_tables(warehouse.entry_tables())
        .groupBy(*group_keys)
        .agg(F.count("*").alias("rows_before"))
    )
    warehouse.delete_months(
        materialize(months.select(*BOOK_MONTH_KEYS).distinct(), "months")
    )
    after = (
        union_tables(warehouse.entry_tables())
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("rows_left"), total("importe_soles").alias("soles_left")
        )
    )
    report = before.join(after, group_keys, "left").select(
        *group_keys,
        "rows_before",
        (F.col("rows_before") - or_zero("rows_left")).alias("rows_deleted"),
        or_zero("rows_left").alias("rows_left"),
        or_zero("soles_left").alias("soles_left"),
    )
    return cast_decimals_to_double(report)


def repair_double_loads(warehouse: Warehouse) -> DataFrame:
    """Keep only the latest load of each book and month, and report what was removed per table and month.

    A load spans all three tables, so the latest is determined across all three. Rows with a null date are kept.
    """
    loads = (
        union_tables(warehouse.entry_tables())
        .filter(all_not_null("fecha"))
        .groupBy("tabla", "libro_id", *period_columns(), "fecha_carga")
        .agg(F.count("*").alias("n_rows"), total("importe_soles").alias("soles"))
    )
    duplicated_months = (
        loads.groupBy(*BOOK_MONTH_KEYS)
        .agg(
            F.min("fecha_carga").alias("first_load"),
            F.max("fecha_carga").alias("kept_load"),
        )
        .filter(F.col("first_load") < F.col("kept_load"))
    )
    affected_loads = materialize(
        lookup_join(loads, duplicated_months, BOOK_MONTH_KEYS), "double-loads"
    )
    is_stale = F.col("fecha_carga") < F.col("kept_load")

    def drop_stale_loads(name: str, table: Table) -> None:
        table.delete(
            [*BOOK_MONTH_KEYS, "fecha_carga"],
            affected_loads.filter(is_stale & (F.col("tabla") == name)),
        )

    warehouse.each(ENTRY_TABLES, drop_stale_loads)
    report = affected_loads.groupBy("tabla", *BOOK_MONTH_KEYS, "kept_load").agg(
        F.count_if(is_stale).alias("loads_removed"),
        F.sum(F.when(is_stale, F.col("n_rows"))).alias("rows_removed"),
        F.sum(F.when(is_stale, 0).otherwise(F.col("n_rows"))).alias("rows_kept"),
        total_or_zero("soles", is_stale).alias("soles_removed"),
    )
    return cast_decimals_to_double(report.filter(F.col("loads_removed") > 0))


def backfill_tags(warehouse: Warehouse) -> DataFrame:
    """Reparse all stored comments, update their tags and return the rows whose tag changed."""
    is_unchanged = F.col("clave").eqNullSafe(F.col("old_clave")) & F.col(
        "valor"
    ).eqNullSafe(F.col("old_valor"))
    changes = materialize(
        _reextract_tags(union_tables(warehouse.entry_tables()))
        .select("*", evaluate_once(~is_unchanged, "has_changed"))
        .filter("has_changed")
        .select(
            "tabla",
            "libro_id",
            "fecha",
            "comentario",
            "fecha_carga",
            "old_clave",
            "old_valor",
            "clave",
            "valor",
        ),
        "tag-changes",
    )
    warehouse.each(
        ENTRY_TABLES,
        lambda name, table: table.update(
            _reextract_tags, changes.filter(F.col("tabla") == name)
        ),
    )
    return changes


def _reextract_tags(entries: DataFrame) -> DataFrame:
    prepared = entries.withColumns(
        {
            "old_clave": F.col("clave"),
            "old_valor": F.col("valor"),
            "stripped": strip(F.col("comentario")),
        }
    )
    return extract_tags(prepared, "stripped")
