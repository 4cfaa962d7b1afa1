"""Daily activity metrics for the upload event stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.functions.dates import to_local_time
from cuadre.operators.validation import is_workbook_name
from cuadre.runtime import cached
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.batches import for_each_batch


def upload_activity(events: DataFrame) -> DataFrame:
    """Count events, distinct objects, redeliveries, workbooks and books per local day, for batch or streaming input.

    Streaming does not support distinct aggregations, so each event is exploded into an object key and a book
    key, which are deduplicated per day and then counted. The state store holds one small entry per distinct key.
    """
    dated_events = events.withColumn(
        "upload_day", F.to_date(to_local_time("uploaded_at"))
    )
    object_kind = F.when(is_workbook_name(), "workbook").otherwise("other object")
    ids_by_kind = F.create_map(object_kind, "upload_id", F.lit("book"), "libro_id")
    distinct_keys = dated_events.select(
        "upload_day", F.explode(ids_by_kind).alias("kind", "id")
    ).dropDuplicates()

    kind = F.col("kind")
    n_events = F.count_if(kind == "notice")
    n_objects = F.count_if(kind.isin("workbook", "other object"))
    return (
        dated_events.select("upload_day", F.lit("notice").alias("kind"))
        .union(distinct_keys.drop("id"))
        .groupBy("upload_day")
        .agg(
            n_events.alias("n_events"),
            n_objects.alias("n_objects"),
            (n_events - n_objects).alias("n_redelivered"),
            F.count_if(kind == "workbook").alias("n_workbooks"),
            F.count_if(kind == "book").alias("n_books"),
        )
    )


def stream_upload_activity(
    events: DataFrame,
    checkpoint: str,
    warehouse: Warehouse,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert daily metrics into the ``upload_activity`` table. Duplicates are detected however late they arrive."""
    table = warehouse.table("upload_activity")

    def upsert_batch(daily_metrics: DataFrame, _: int) -> None:
        with cached(daily_metrics):
            table.merge(daily_metrics, ["upload_day"])

    return for_each_batch(
        upload_activity(events),
        upsert_batch,
        checkpoint,
        interval,
        output_mode="update",
    )
