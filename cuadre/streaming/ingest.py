"""Ingest uploads as they arrive. Micro-batches reuse the batch load, so streams and backfills give the same tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cuadre.operators.joins import prefilter_by_keys
from cuadre.plans.ingest import ingest_export_rows, ingest_listed_files
from cuadre.plans.publishing import refresh_budget_report, store_budget_report
from cuadre.runtime import cached
from cuadre.sources.landing import stream_landing
from cuadre.sources.warehouse import Warehouse
from cuadre.streaming.batches import for_each_batch


def ingest_stream(
    spark: SparkSession,
    landing_dir: str,
    location: str,
    checkpoint: str,
    *,
    interval: str | None = None,
    max_bytes_per_batch: int | None = None,
    slashed_dates: bool = False,
) -> StreamingQuery:
    """Watch a landing directory and load each workbook into the warehouse at ``location``.

    Invalid files are recorded without failing the query. A storage error stops it, and a restart reprocesses
    only the unfinished batch. The stream contains only file names and skips files already processed by any
    load, so the checkpoint can safely be reset when it grows large.
    """
    warehouse = Warehouse.open(spark, location)

    def ingest_batch(file_listing: DataFrame, _: int) -> None:
        ingest_listed_files(warehouse, file_listing, landing_dir, slashed_dates)

    return for_each_batch(
        stream_landing(spark, landing_dir, max_bytes_per_batch),
        ingest_batch,
        checkpoint,
        interval,
    )


def ingest_event_stream(
    events: DataFrame,
    checkpoint: str,
    warehouse: Warehouse,
    export_rows: DataFrame,
    budgets: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Load the staged rows for each upload event and refresh the stored ``budget_vs_actual`` report.

    Events may be duplicated or arrive weeks out of order. The warehouse tracks the source upload of each
    month, so an older upload never overwrites a newer one. An upload's rows must be staged before its event
    is sent; pass ``export_rows`` as a catalog table if rows keep arriving while the stream runs.
    """
    if not warehouse.table("budget_vs_actual").version().folders:
        store_budget_report(warehouse, budgets)

    def ingest_batch(batch_events: DataFrame, _: int) -> None:
        # The range predicate is pushed down to the scan, skipping the staged files of older and newer uploads.
        min_upload_id, max_upload_id = batch_events.agg(
            F.min("upload_id"), F.max("upload_id")
        ).first()
        rows_in_range = export_rows.filter(
            F.col("upload_id").between(F.lit(min_upload_id), F.lit(max_upload_id))
        )
        # Late events widen the range to all staged rows, so prefilter to avoid shuffling them in every large batch.
        candidate_rows, _ = prefilter_by_keys(
            rows_in_range, batch_events, ["upload_id"]
        )
        with cached(
            candidate_rows.join(batch_events, "upload_id", "left_semi")
        ) as matched_rows:
            refresh_budget_report(
                warehouse,
                budgets,
                ingest_export_rows(warehouse, batch_events, matched_rows).months,
            )

    return for_each_batch(events, ingest_batch, checkpoint, interval)
