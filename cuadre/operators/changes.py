"""Dry-run reports of what a reload would change."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import period_columns
from cuadre.functions.money import cast_decimals_to_double, total_or_zero
from cuadre.operators.joins import lookup_join, union_all
from cuadre.operators.routing import destination, route_accounts, union_tables
from cuadre.operators.versions import get_latest_entries
from cuadre.schemas import BOOK_MONTH_KEYS

# The ledger has no primary key, so these columns together identify a transaction.
TRANSACTION_COLUMNS = [
    "libro_id",
    "fecha",
    "cuenta",
    "categoria",
    "subcategoria",
    "nota",
    "ingreso_gasto",
    "importe_soles",
    "comentario",
]


def reload_preview(
    stored: Mapping[str, DataFrame], export_rows: DataFrame, latest_uploads: DataFrame
) -> DataFrame:
    """Compare stored and incoming row counts and totals in soles for each table and month to be replaced.

    ``days_lost`` counts the dates that have rows now but would have none after the reload. It flags partial
    exports, such as a single week, that would delete the rest of their month.
    """
    entries = union_tables(stored).select(
        "tabla", "libro_id", "fecha", "importe_soles", *period_columns()
    )
    existing = lookup_join(
        entries, latest_uploads.select(*BOOK_MONTH_KEYS, "upload_id"), BOOK_MONTH_KEYS
    )
    incoming = (
        get_latest_entries(export_rows, latest_uploads)
        .withColumn("tabla", destination())
        .select(*existing.columns)
    )
    keys = [*BOOK_MONTH_KEYS, "tabla", "upload_id"]
    is_new = F.col("is_new")
    measures = {
        "rows_stored": F.count_if(~is_new),
        "rows_incoming": F.count_if(is_new),
        "soles_stored": total_or_zero("importe_soles", ~is_new),
        "soles_incoming": total_or_zero("importe_soles", is_new),
    }
    daily_totals = (
        _union_old_and_new(existing, incoming)
        .groupBy(*keys, "fecha")
        .agg(*(measure.alias(name) for name, measure in measures.items()))
    )
    return cast_decimals_to_double(
        daily_totals.groupBy(*keys).agg(
            *(F.sum(name).alias(name) for name in measures),
            F.count_if(F.col("rows_incoming") == 0).alias("days_lost"),
        )
    )


def reload_change_feed(
    ledger: DataFrame, export_rows: DataFrame, latest_uploads: DataFrame
) -> DataFrame:
    """Return the transactions whose row count a reload changes. An edit appears as a removal and an addition.

    Only the replaced months are compared, since nothing else can differ.
    """
    before = lookup_join(
        ledger.select(*TRANSACTION_COLUMNS, *period_columns()),
        latest_uploads,
        BOOK_MONTH_KEYS,
        "left_semi",
    )
    after = route_accounts(get_latest_entries(export_rows, latest_uploads))["historico"]
    n_before = F.col("n_before")
    n_after = F.col("n_after")
    return (
        _union_old_and_new(before, after)
        .groupBy(*TRANSACTION_COLUMNS)
        .agg(
            F.count_if(~F.col("is_new")).alias("n_before"),
            F.count_if("is_new").alias("n_after"),
        )
        .filter(n_before != n_after)
        .withColumn(
            "change_kind", F.when(n_after > n_before, "added").otherwise("removed")
        )
    )


def _union_old_and_new(old: DataFrame, new: DataFrame) -> DataFrame:
    return union_all(
        [old.withColumn("is_new", F.lit(False)), new.withColumn("is_new", F.lit(True))]
    )
