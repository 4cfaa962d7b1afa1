"""Recover export dates in ``a/b/yyyy`` format by inferring the day/month order.

Each file comes from one device, so a single unambiguous date such as 25/03 determines the order for every row.
An upload's ``date_order`` is ``day_first``, ``month_first``, ``ambiguous`` (both orders parse all its
slash-separated dates; month first is used) or ``invalid`` (neither order does; its dates resolve to null).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre.functions.dates import parse_iso_date
from cuadre.operators.joins import lookup_join

_DATE_TEXT_COLUMN = "segun_un_periodo"


def _is_slashed_date() -> Column:
    return F.col(_DATE_TEXT_COLUMN).contains("/") & F.col(_DATE_TEXT_COLUMN).rlike(
        r"\A[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}(?: |\z)"
    )


def _candidate_dates() -> tuple[Column, Column]:
    """Parse a slash-separated date as day first and as month first. Each result is null if it is invalid."""
    parts = F.split(F.substring_index(_DATE_TEXT_COLUMN, " ", 1), "/")
    first, second = (F.lpad(F.get(parts, position), 2, "0") for position in (0, 1))
    year = F.get(parts, 2)
    return parse_iso_date(F.concat_ws("-", year, second, first)), parse_iso_date(
        F.concat_ws("-", year, first, second)
    )


def _resolve_date() -> Column:
    day_first, month_first = _candidate_dates()
    return F.when(F.col("date_order") == "day_first", day_first).when(
        F.col("date_order") != "invalid", month_first
    )


def detect_date_orders(rows: DataFrame, upload_key: str = "upload_id") -> DataFrame:
    """Detect the ``date_order`` of each upload that has slash-separated dates."""
    day_first_valid, month_first_valid = (
        F.every(candidate.isNotNull()) for candidate in _candidate_dates()
    )
    order = (
        F.when(day_first_valid & month_first_valid, "ambiguous")
        .when(day_first_valid, "day_first")
        .when(month_first_valid, "month_first")
        .otherwise("invalid")
    )
    return (
        rows.filter(_is_slashed_date())
        .groupBy(upload_key)
        .agg(order.alias("date_order"))
    )


def infer_date_order(export_rows: DataFrame) -> DataFrame:
    """Return the upload's ``date_order`` and the parsed ``fecha`` for each row with a slash-separated date."""
    with_date_order = lookup_join(
        export_rows.filter(_is_slashed_date()),
        detect_date_orders(export_rows),
        ["upload_id"],
    )
    return with_date_order.select(
        "row_id", "upload_id", "date_order", _resolve_date().alias("fecha")
    )


def recover_dates(rows: DataFrame, upload_key: str = "upload_id") -> DataFrame:
    """Return all export rows, with slash-separated dates converted to ISO format so that they can be loaded.

    Ambiguous uploads are left unchanged, because a wrong guess would overwrite the wrong months.
    """
    known_orders = detect_date_orders(rows, upload_key).filter(
        F.col("date_order").isin("day_first", "month_first")
    )
    iso_date = F.when(
        F.col("date_order").isNotNull() & _is_slashed_date(),
        _resolve_date().cast("string"),
    )
    return (
        lookup_join(rows, known_orders, [upload_key], "left")
        .withColumn(_DATE_TEXT_COLUMN, F.coalesce(iso_date, _DATE_TEXT_COLUMN))
        .drop("date_order")
    )
