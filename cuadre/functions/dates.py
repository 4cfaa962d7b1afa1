"""Date and time expressions that are independent of the session time zone."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LOCAL_ZONE = "America/Lima"

ISO_DATE = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9](?::[0-5][0-9](?:\.[0-9]++)?)?"


def parse_iso_date(text: Column, allow_time: bool = False) -> Column:
    """Strictly parse ``text`` as a ``yyyy-MM-dd`` date, returning null if it is invalid.

    With ``allow_time``, a valid trailing time without a time zone is accepted and discarded.
    """
    pattern = rf"{ISO_DATE}(?:[ T]{_TIME})?\z" if allow_time else rf"{ISO_DATE}\z"
    return F.when(text.rlike(pattern), F.substring(text, 1, 10).try_cast("date"))


def month_start(day: Column | str = "fecha") -> Column:
    return F.trunc(day, "month")


def period_columns(day: Column | str = "fecha") -> list[Column]:
    """Derive the ``anio`` (year) and ``mes`` (month) columns from a date."""
    return [
        F.year(day).cast("bigint").alias("anio"),
        F.month(day).cast("bigint").alias("mes"),
    ]


def with_period(rows: DataFrame, day: Column | str = "fecha") -> DataFrame:
    """Add ``anio`` and ``mes`` from a date, overwriting any partition columns with those names."""
    return rows.withColumns(dict(zip(["anio", "mes"], period_columns(day))))


def period_start() -> Column:
    """Return the first day of the month given by the ``anio`` and ``mes`` columns."""
    return F.make_date(F.col("anio").cast("int"), F.col("mes").cast("int"), F.lit(1))


def month_index(day: Column | str = "fecha") -> Column:
    """Return a sequential month index. Consecutive months differ by 1, including across year boundaries."""
    return F.year(day) * 12 + F.month(day) - 1


def to_local_time(utc_timestamp: Column | str, zone: str = LOCAL_ZONE) -> Column:
    """Convert a UTC timestamp to local time in ``zone``. Both input and output are timezone-naive."""
    return F.convert_timezone(F.lit("UTC"), F.lit(zone), utc_timestamp)
