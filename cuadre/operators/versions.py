"""Resolve the source upload for each month of a book.

An accepted upload is a full snapshot of every month in which it has a row. Uploads are totally
ordered by their ``rank``, so the result does not depend on processing order.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import to_local_time, month_index, period_start, with_period
from cuadre.operators.cleaning import parse_export_date, to_entries
from cuadre.operators.joins import lookup_join, prefilter_by_keys
from cuadre.operators.validation import is_accepted, validate_staged_uploads
from cuadre.runtime import materialize
from cuadre.schemas import BOOK_MONTH_KEYS

RANK_COLUMNS = ["uploaded_at", "object_name", "upload_id"]


def rank() -> Column:
    """Return the upload sort key: upload time, then name by code point, then id. The greatest takes precedence."""
    return F.struct(*RANK_COLUMNS)


def touched_months(verdicts: DataFrame) -> DataFrame:
    """Return one row, with ``n_rows``, per accepted upload and month that it covers in any account."""
    return verdicts.filter(is_accepted()).select(
        "libro_id", *RANK_COLUMNS, F.inline("months")
    )


def latest_upload_per_month(upload_months: DataFrame) -> DataFrame:
    """Return the highest-ranking upload for each book and month, with its ``n_rows`` for that month."""
    latest = F.max(F.struct(*RANK_COLUMNS, "n_rows")).alias("best")
    return (
        upload_months.groupBy(*BOOK_MONTH_KEYS)
        .agg(latest)
        .select(*BOOK_MONTH_KEYS, "best.*")
    )


def pending_months(events: DataFrame, export_rows: DataFrame) -> DataFrame:
    """Return the latest accepted staged upload for each month, materialized for reuse in several joins."""
    return materialize(
        latest_upload_per_month(
            touched_months(validate_staged_uploads(events, export_rows))
        ),
        "months",
    )


def drop_superseded_uploads(incoming: DataFrame, loaded: DataFrame) -> DataFrame:
    """Keep the incoming uploads that rank at least as high as the upload already ``loaded`` for their month.

    An equal rank means the same upload, in which case ``is_due`` is true only if the month is not ``settled``.
    """
    existing = loaded.select(*BOOK_MONTH_KEYS, rank().alias("standing"), "settled")
    eligible = incoming.join(existing, BOOK_MONTH_KEYS, "left").filter(
        F.isnull("standing") | (rank() >= F.col("standing"))
    )
    is_loaded = (rank() == F.col("standing")) & F.col("settled")
    return eligible.select(
        *incoming.columns, (~is_loaded.eqNullSafe(True)).alias("is_due")
    )


def prefilter_latest_rows(
    export_rows: DataFrame, latest_uploads: DataFrame
) -> DataFrame:
    """Prefilter to the rows of each month's latest upload without a shuffle. A few superseded rows may remain."""
    candidates, _ = prefilter_by_keys(
        with_period(export_rows, parse_export_date()),
        latest_uploads,
        ["upload_id", "anio", "mes"],
    )
    return candidates.drop("anio", "mes")


def get_latest_entries(export_rows: DataFrame, latest_uploads: DataFrame) -> DataFrame:
    """Return each month's entries from its latest upload. Superseded rows are dropped before cleaning."""
    dated_rows = with_period(export_rows, parse_export_date())
    return to_entries(
        lookup_join(dated_rows, latest_uploads, ["upload_id", "anio", "mes"])
    )


def month_versions(verdicts: DataFrame) -> DataFrame:
    """Build each month's version history: its uploads in order, with validity intervals and arrival lag.

    A shared book can have any number of uploads for one month. To limit skew, versions are numbered within
    each upload day and then offset by a running count over the days, which are bounded by the calendar.
    """
    upload_months = touched_months(verdicts).withColumn("day", F.to_date("uploaded_at"))
    month_window = Window.partitionBy(*BOOK_MONTH_KEYS).orderBy("day")
    day_offsets = (
        upload_months.groupBy(*BOOK_MONTH_KEYS, "day")
        .agg(F.count("*").alias("n"), F.min("uploaded_at").alias("opened_at"))
        .select(
            *BOOK_MONTH_KEYS,
            "day",
            (F.sum("n").over(month_window) - F.col("n")).alias("earlier_versions"),
            F.lead("opened_at").over(month_window).alias("next_day_opens_at"),
        )
    )
    day_window = Window.partitionBy(*BOOK_MONTH_KEYS, "day").orderBy(*RANK_COLUMNS)
    valid_to = F.coalesce(
        F.lead("uploaded_at").over(day_window), F.col("next_day_opens_at")
    )
    months_late = month_index(to_local_time("uploaded_at")) - month_index(
        period_start()
    )
    return lookup_join(upload_months, day_offsets, [*BOOK_MONTH_KEYS, "day"]).select(
        *BOOK_MONTH_KEYS,
        (F.col("earlier_versions") + F.row_number().over(day_window)).alias("version"),
        "upload_id",
        "n_rows",
        F.col("uploaded_at").alias("valid_from"),
        valid_to.alias("valid_to"),
        valid_to.isNull().alias("is_current"),
        months_late.cast("bigint").alias("months_late"),
    )
