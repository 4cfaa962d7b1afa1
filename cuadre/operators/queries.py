"""Read-only queries that run individual load steps on the staged uploads in a snapshot folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.comments import mentions_days
from cuadre.operators import changes, cleaning, date_order, versions
from cuadre.operators.routing import route_accounts, union_tables
from cuadre.operators.validation import validate_staged_uploads
from cuadre.schemas import LEDGER
from cuadre.sources.snapshot import read_entry_tables, read_table, read_tables


def clean_export_rows(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return export rows with ledger column names, parsed dates, trimmed text, account currency and exchange rate."""
    cleaned = cleaning.clean_export(read_table(spark, snapshot, "export_rows"))
    available_columns = set(cleaned.columns)
    return cleaned.select(
        "row_id",
        "upload_id",
        *(name for name in LEDGER.names if name in available_columns)
    )


def days_worked(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the rows whose comment mentions days worked, with the number if it can be parsed."""
    rows = cleaning.rename_columns(read_table(spark, snapshot, "export_rows"))
    parsed = cleaning.days_worked(rows.filter(mentions_days(F.col("comentario"))))
    return parsed.select(
        "row_id",
        "upload_id",
        "dias_trabajados",
        F.isnotnull("dias_trabajados").alias("is_valid"),
    )


def extract_tags(spark: SparkSession, snapshot: str) -> DataFrame:
    """Extract the kind, key and value of each comment's leading tag."""
    rows = cleaning.strip_text(
        cleaning.rename_columns(read_table(spark, snapshot, "export_rows"))
    )
    return cleaning.extract_tags(rows).select("row_id", "tag_kind", "clave", "valor")


def infer_date_order(spark: SparkSession, snapshot: str) -> DataFrame:
    """Recover dates from uploads that use a day-first or month-first format."""
    return date_order.infer_date_order(read_table(spark, snapshot, "export_rows"))


def recoverable_uploads(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the uploads with slash-separated dates and their validation status after date recovery."""
    events, rows = read_tables(spark, snapshot, "upload_events", "export_rows")
    validation_results = validate_staged_uploads(
        events, date_order.recover_dates(rows)
    ).join(date_order.detect_date_orders(rows), "upload_id")
    return validation_results.select(
        "upload_id", "libro_id", "date_order", "status", "n_rows", "n_bad_dates"
    )


def touched_months(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the book months that the pending uploads would replace, with the latest upload for each."""
    return versions.pending_months(
        *read_tables(spark, snapshot, "upload_events", "export_rows")
    )


def incoming_entries(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the rows that the pending uploads would write: cleaned, parsed, timestamped and routed to tables."""
    entries = versions.get_latest_entries(
        read_table(spark, snapshot, "export_rows"), touched_months(spark, snapshot)
    )
    return union_tables(route_accounts(entries))


def month_versions(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return each month's version history: the source upload, its arrival delay and whether it is current."""
    return versions.month_versions(
        validate_staged_uploads(
            *read_tables(spark, snapshot, "upload_events", "export_rows")
        )
    )


def reload_preview(spark: SparkSession, snapshot: str) -> DataFrame:
    """Preview the effect of each pending upload on each table."""
    events, rows = read_tables(spark, snapshot, "upload_events", "export_rows")
    return changes.reload_preview(
        read_entry_tables(spark, snapshot), rows, versions.pending_months(events, rows)
    )


def reload_change_feed(spark: SparkSession, snapshot: str) -> DataFrame:
    """Return the transactions that the pending uploads would add to or remove from the ledger."""
    ledger, events, rows = read_tables(
        spark, snapshot, "historico", "upload_events", "export_rows"
    )
    return changes.reload_change_feed(
        ledger, rows, versions.pending_months(events, rows)
    )
