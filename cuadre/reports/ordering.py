"""Sort order for displaying reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def newest_first(report: DataFrame) -> DataFrame:
    """Sort by book, then by month or day descending, then by category or property.

    Sorting adds a shuffle, so it is applied only to final output, not to intermediate reports.
    The sort uses range partitioning, which spreads even a very large book over many tasks.
    """
    columns = set(report.columns)
    date_col = "fecha_trunc" if "fecha_trunc" in columns else "fecha"
    return report.orderBy(
        "libro_id",
        F.desc(date_col),
        *(name for name in ("categoria", "valor") if name in columns)
    )
