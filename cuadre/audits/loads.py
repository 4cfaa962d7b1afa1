"""Check upload completeness and reconcile stored entries against load metadata."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cuadre.functions.dates import to_local_time, period_columns
from cuadre.operators.joins import lookup_join
from cuadre.operators.routing import union_tables
from cuadre.schemas import BOOK_MONTH_KEYS


def reconcile_upload_notices(events: DataFrame) -> DataFrame:
    """Match each ``xlsx/<stem>.xlsx`` upload event to the ``csv/<stem>.csv`` event that immediately follows it.

    ``no_copy`` indicates an incomplete upload; ``no_original`` indicates a lost event that never triggered a load.
    File name reuse is unbounded, so events are sorted within each day and then linked across day boundaries.
    """
    object_name = F.col("object_name")
    is_original = object_name.like("xlsx/%.xlsx")
    is_copy = object_name.like("csv/%.csv")
    affix_length = F.when(is_copy, 4).otherwise(5)
    event_struct = F.struct("uploaded_at", is_copy.alias("is_copy"), "upload_id").alias(
        "notice"
    )
    stem = F.substr(
        object_name, affix_length + 1, F.length(object_name) - 2 * affix_length
    ).alias("stem")
    file_events = events.filter(is_original | is_copy).select(
        "libro_id", stem, F.to_date("uploaded_at").alias("day"), event_struct
    )

    day_keys = ["libro_id", "stem", "day"]
    cross_day_window = Window.partitionBy("libro_id", "stem").orderBy("day")
    intraday_window = Window.partitionBy(*day_keys).orderBy("notice")
    day_boundaries = file_events.groupBy(*day_keys).agg(
        F.lag(F.max("notice")).over(cross_day_window).alias("before"),
        F.lead(F.min("notice")).over(cross_day_window).alias("after"),
    )
    linked_events = lookup_join(
        file_events.distinct(), day_boundaries, day_keys, "left"
    ).withColumns(
        {
            "before": F.coalesce(F.lag("notice").over(intraday_window), "before"),
            "after": F.coalesce(F.lead("notice").over(intraday_window), "after"),
        }
    )
    event = F.col("notice")
    next_event = F.col("after")
    original = F.when(~event.is_copy, event)
    copy = F.when(event.is_copy, event).when(next_event.is_copy, next_event)
    return linked_events.filter(
        ~event.is_copy | F.coalesce("before.is_copy", F.lit(True))
    ).select(
        "libro_id",
        "stem",
        F.when(event.is_copy, "no_original")
        .when(next_event.is_copy, "paired")
        .otherwise("no_copy")
        .alias("status"),
        original.upload_id.alias("original_id"),
        original.uploaded_at.alias("original_at"),
        copy.upload_id.alias("copy_id"),
        copy.uploaded_at.alias("copy_at"),
    )


def unreconciled_months(
    tables: Mapping[str, DataFrame], sources: DataFrame
) -> DataFrame:
    """Return the loaded months whose stored rows do not match the upload recorded in ``sources``.

    The three tables are written sequentially, so a load that fails and is never rerun leaves them inconsistent.
    ``has_other_loads`` is true if any stored row has a load timestamp that differs from the upload's.
    """
    stored_stats = (
        union_tables(tables)
        .groupBy("libro_id", *period_columns())
        .agg(
            F.count("*").alias("n"),
            F.min("fecha_carga").alias("oldest"),
            F.max("fecha_carga").alias("newest"),
        )
    )
    loaded_at = to_local_time("uploaded_at")
    has_other_loads = (F.col("oldest") != loaded_at) | (F.col("newest") != loaded_at)
    comparison = sources.join(stored_stats, BOOK_MONTH_KEYS, "left").select(
        *BOOK_MONTH_KEYS,
        "upload_id",
        F.col("n_rows").alias("rows_uploaded"),
        F.coalesce("n", F.lit(0)).alias("rows_stored"),
        F.coalesce(has_other_loads, F.lit(False)).alias("has_other_loads"),
    )
    return comparison.filter(
        F.col("has_other_loads") | (F.col("rows_stored") != F.col("rows_uploaded"))
    )
