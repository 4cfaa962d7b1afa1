"""Validate uploads before loading them.

An upload overwrites whole months, so a partly invalid upload must be rejected in full: skipping
its bad rows would delete transactions. Each upload is validated independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.functions.comments import has_invalid_days
from cuadre.functions.dates import period_columns
from cuadre.functions.money import or_zero
from cuadre.operators.cleaning import parse_export_date
from cuadre.operators.joins import lookup_join, prefilter_by_keys

ACCEPTED = "accepted"
WORKBOOK_SUFFIX = ".xlsx"


def is_workbook_name() -> Column:
    """Check for the workbook extension. The match is case-sensitive, so ``.XLSX`` does not count."""
    return F.col("object_name").endswith(WORKBOOK_SUFFIX)


def is_accepted() -> Column:
    return F.col("status") == ACCEPTED


def _profile_uploads(rows: DataFrame, upload_keys: list[str]) -> DataFrame:
    """Compute each upload's row count, validation errors and per-month row counts (``months``).

    A single pass over a few columns serves both validation and month selection. Partial aggregation before
    the shuffle keeps a large upload from becoming a hot key, and ``months`` is bounded by the calendar.
    """
    checked = rows.select(
        *upload_keys,
        "row_no",
        parse_export_date().alias("fecha"),
        has_invalid_days(F.col("descripcion")).alias("bad_days"),
    )
    monthly_stats = checked.groupBy(*upload_keys, *period_columns()).agg(
        F.count("row_no").alias("n_rows"),
        F.min("row_no").alias("first_row"),
        F.count_if("bad_days").alias("n_bad_days"),
        F.min(F.when(F.col("bad_days"), F.col("row_no"))).alias("first_bad_days"),
    )
    has_bad_date = F.col("anio").isNull()
    return monthly_stats.groupBy(*upload_keys).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum(F.when(has_bad_date, F.col("n_rows")).otherwise(0)).alias("n_bad_dates"),
        F.sum("n_bad_days").alias("n_bad_days"),
        F.min(F.when(has_bad_date, F.col("first_row"))).alias("first_bad_date"),
        F.min("first_bad_days").alias("first_bad_days"),
        F.collect_list(F.struct("anio", "mes", "n_rows")).alias("months"),
    )


def _status_from_profile() -> Column:
    return (
        F.when(F.col("n_rows") == 0, "empty")
        .when(F.col("n_bad_dates") > 0, "bad_date")
        .when(F.col("n_bad_days") > 0, "bad_days")
        .otherwise(ACCEPTED)
    )


def validate_staged_uploads(events: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Return one validation result per upload that has an event or staged rows. Events are deduplicated.

    ``status`` is the first of ``no_event``, ``ignored`` (not a workbook), ``empty``, ``bad_date`` and
    ``bad_days`` that applies, otherwise ``accepted``.
    """
    distinct_events = events.select(*schemas.UPLOAD_EVENTS.names).distinct()
    count_cols = ["n_rows", "n_bad_dates", "n_bad_days"]
    uploads = distinct_events.join(
        _profile_uploads(export_rows, ["upload_id"]), "upload_id", "full"
    ).withColumns({name: or_zero(name) for name in count_cols})
    status = (
        F.when(F.col("object_name").isNull(), "no_event")
        .when(~is_workbook_name(), "ignored")
        .otherwise(_status_from_profile())
    )
    return uploads.select(
        *schemas.UPLOAD_EVENTS.names,
        status.alias("status"),
        *count_cols,
        F.least("first_bad_date", "first_bad_days").alias("first_bad_row"),
        "months",
    )


def validate_decoded_workbooks(decoded: DataFrame) -> DataFrame:
    """Return one validation result per decoded file.

    ``status`` is the decoding error if there is one, then the first of ``empty``, ``bad_date`` and ``bad_days``
    that applies, otherwise ``accepted``. ``first_bad_row`` locates the error reported in ``status``.
    """
    return _profile_uploads(decoded, [*schemas.FILE_METADATA.names, "fault"]).select(
        *schemas.FILE_METADATA.names,
        F.coalesce("fault", _status_from_profile()).alias("status"),
        "n_rows",
        F.coalesce("first_bad_date", "first_bad_days").alias("first_bad_row"),
        "months",
    )


def isolate_bad_files(verdicts: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Return all rows of rejected uploads with their book, upload time and rejection reason (``status``)."""
    rejected = verdicts.filter(~is_accepted()).select(
        "upload_id", "libro_id", "uploaded_at", "status"
    )
    candidates, _ = prefilter_by_keys(export_rows, rejected, ["upload_id"])
    return lookup_join(candidates, rejected, ["upload_id"])
