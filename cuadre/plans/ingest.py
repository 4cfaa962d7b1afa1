"""Load uploads into the ledger and its side tables.

A load validates every upload before writing, selects one upload per book and month, and overwrites those
months in all three tables. Only then does it mark the months as settled and the files as processed.
Loads are therefore idempotent: a rerun recovers from a failure at any point, and is a no-op after a success.
"""

import logging
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cuadre.functions.columns import all_not_null
from cuadre.functions.dates import period_columns
from cuadre.operators.date_order import recover_dates
from cuadre.operators.routing import (
    destination,
    select_ledger_columns,
    route_accounts,
    union_tables,
)
from cuadre.operators.validation import (
    is_accepted,
    isolate_bad_files,
    validate_staged_uploads,
    validate_decoded_workbooks,
)
from cuadre.operators.versions import (
    prefilter_latest_rows,
    latest_upload_per_month,
    drop_superseded_uploads,
    pending_months,
    touched_months,
    get_latest_entries,
)
from cuadre.runtime import cached, small_file_defaults, materialize, run_concurrently
from cuadre.schemas import BOOK_MONTH_KEYS, ENTRY_TABLES, EXPORT_CELLS, FILE_METADATA
from cuadre.sources.landing import list_landing, read_listed_uploads
from cuadre.sources.warehouse import Warehouse
from cuadre.sources.workbooks import decode_workbooks

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadResult:
    """The book ``months`` sourced from a load's uploads, in this run or earlier, and the rows written per table."""

    months: DataFrame
    rows_written: dict[str, int]


def ingest_landing(
    spark: SparkSession, landing_dir: str, location: str, slashed_dates: bool = False
) -> LoadResult | None:
    """Load new and overwritten files from a landing directory into the warehouse at ``location``.

    Other files are not opened. If there are no files to load, nothing is written and None is returned.
    """
    return ingest_listed_files(
        Warehouse.open(spark, location),
        list_landing(spark, landing_dir),
        landing_dir,
        slashed_dates,
    )


def ingest_listed_files(
    warehouse: Warehouse,
    files: DataFrame,
    landing_dir: str,
    slashed_dates: bool = False,
) -> LoadResult | None:
    """Load the given ``files`` from a landing directory, skipping those already fully processed."""
    pending = materialize(files, "landed")
    processed = warehouse.table("finished_uploads")
    if processed.version().folders:
        pending = materialize(
            pending.join(processed.read(near=pending), "file_id", "left_anti"),
            "waiting",
        )
    return (
        None
        if pending.isEmpty()
        else ingest_workbooks(
            warehouse, read_listed_uploads(pending, landing_dir), slashed_dates
        )
    )


def ingest_workbooks(
    warehouse: Warehouse, uploads: DataFrame, slashed_dates: bool = False
) -> LoadResult:
    """Load uploaded files, decoding each once. Rejected files are recorded but not loaded.

    With ``slashed_dates``, text such as 25/03/2025 is accepted in files whose day/month order is unambiguous.
    """
    with small_file_defaults(uploads.sparkSession), cached(
        decode_workbooks(uploads)
    ) as decoded:
        prepared = recover_dates(decoded, "file_id") if slashed_dates else decoded
        rows = prepared.filter(all_not_null("row_no")).select(
            F.col("file_id").alias("upload_id"), "row_no", *EXPORT_CELLS.names
        )
        file_verdicts = materialize(validate_decoded_workbooks(prepared), "verdicts")
        verdicts = file_verdicts.withColumnRenamed("file_id", "upload_id")
        processed = warehouse.table("finished_uploads")
        steps = {
            "load": partial(load_accepted, warehouse, verdicts, rows),
            "rejects": partial(record_rejects, warehouse, verdicts),
            "last": lambda: processed.read().agg(F.max("load_no")).first()[0] or 0,
        }
        results = run_concurrently(warehouse.spark, steps)
        processed.append(
            file_verdicts.select(
                *FILE_METADATA.names, F.lit(results["last"] + 1).alias("load_no")
            )
        )
        return results["load"]


def ingest_export_rows(
    warehouse: Warehouse, events: DataFrame, export_rows: DataFrame
) -> LoadResult:
    """Load staged uploads. Rejected uploads are recorded, and their rows are quarantined instead of loaded."""
    with small_file_defaults(events.sparkSession):
        verdicts = materialize(validate_staged_uploads(events, export_rows), "verdicts")
        steps = {
            "load": partial(load_accepted, warehouse, verdicts, export_rows),
            "rejects": partial(record_rejects, warehouse, verdicts),
            "quarantine": partial(quarantine_rows, warehouse, verdicts, export_rows),
        }
        return run_concurrently(warehouse.spark, steps)["load"]


def load_accepted(
    warehouse: Warehouse, verdicts: DataFrame, export_rows: DataFrame
) -> LoadResult:
    """Overwrite the months of accepted uploads, skipping those already loaded from the same or a later upload."""
    month_sources = warehouse.table("month_sources")
    latest_uploads = latest_upload_per_month(touched_months(verdicts))
    months = materialize(
        drop_superseded_uploads(
            latest_uploads, month_sources.read(near=latest_uploads)
        ),
        "months",
    )
    pending = months.filter("is_due")
    rows_written = dict.fromkeys(ENTRY_TABLES, 0)
    if not pending.isEmpty():
        with cached(
            select_ledger_columns(
                get_latest_entries(prefilter_latest_rows(export_rows, pending), pending)
            )
        ) as entries:
            rows_written = warehouse.replace_months(route_accounts(entries), pending)
        month_sources.merge(pending.withColumn("settled", F.lit(True)), BOOK_MONTH_KEYS)
    return LoadResult(months.drop("is_due"), rows_written)


def append_new_months(
    warehouse: Warehouse, events: DataFrame, export_rows: DataFrame
) -> LoadResult:
    """Append only the months that have no rows in any of the three tables, leaving existing data unchanged.

    The months are recorded in ``month_sources`` first. If the run then fails between table writes, a retry
    matches them by upload id and writes to the tables that are still missing them.
    """
    latest_uploads = pending_months(events, export_rows)
    month_sources = warehouse.table("month_sources")
    stored = union_tables(warehouse.entry_tables(near=latest_uploads))
    tables_by_month = stored.groupBy("libro_id", *period_columns()).agg(
        F.collect_set("tabla").alias("held_by")
    )
    source_ids = month_sources.read(near=latest_uploads).select(
        *BOOK_MONTH_KEYS, F.col("upload_id").alias("claimed_by")
    )
    is_new = F.col("held_by").isNull()
    candidates = latest_uploads.join(tables_by_month, BOOK_MONTH_KEYS, "left").join(
        source_ids, BOOK_MONTH_KEYS, "left"
    )
    months = materialize(
        candidates.filter(is_new | (F.col("claimed_by") == F.col("upload_id"))),
        "months",
    )

    month_sources.merge(
        months.filter(is_new).withColumn("settled", F.lit(False)), BOOK_MONTH_KEYS
    )
    is_missing = is_new | ~F.array_contains("held_by", destination())
    with cached(
        select_ledger_columns(
            get_latest_entries(export_rows, months).filter(is_missing)
        )
    ) as entries:
        return LoadResult(
            months.select(*latest_uploads.columns),
            warehouse.append_entries(route_accounts(entries)),
        )


def record_rejects(warehouse: Warehouse, verdicts: DataFrame) -> int:
    """Upsert each rejected upload into ``rejected_uploads`` with its rejection reason."""
    n_rejected = _upsert_validation_results(
        warehouse, "rejected_uploads", verdicts.filter(~is_accepted()), verdicts
    )
    log.info("turned away %d uploads; rejected_uploads has the reasons", n_rejected)
    return n_rejected


def quarantine_rows(
    warehouse: Warehouse, verdicts: DataFrame, export_rows: DataFrame
) -> int:
    """Upsert all rows of each rejected upload into ``quarantined_rows`` with the rejection reason."""
    return _upsert_validation_results(
        warehouse,
        "quarantined_rows",
        isolate_bad_files(verdicts, export_rows),
        verdicts,
    )


def _upsert_validation_results(
    warehouse: Warehouse, table_name: str, rows: DataFrame, verdicts: DataFrame
) -> int:
    """Replace an upload's stored rows when its validation result is new or changed, e.g. after a late event.

    An earlier result is stored under the upload's month, or under a null month if its event was missing.
    Only those partitions are read.
    """
    table = warehouse.table(table_name)
    verdict_cols = ["upload_id", "libro_id", "uploaded_at", "status"]
    partition_keys = verdicts.selectExpr(
        "stack(2, libro_id, uploaded_at, null, null) AS (libro_id, uploaded_at)"
    )
    previous = (
        table.read(near=partition_keys)
        .select(*verdict_cols)
        .distinct()
        .join(verdicts, "upload_id", "left_semi")
    )
    combined = verdicts.filter(~is_accepted()).select(*verdict_cols).union(previous)
    changed = materialize(
        combined.groupBy(*verdict_cols).count().filter("count = 1"), "changed-verdicts"
    )
    return table.merge(
        rows.join(changed, "upload_id", "left_semi"), ["upload_id"], changed
    )
