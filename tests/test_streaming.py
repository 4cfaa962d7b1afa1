"""Tests for streaming jobs across restarts, failures and micro-batch replays."""

from datetime import date, datetime
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.plans.drills import PartialOutageWarehouse
from cuadre.plans.ingest import ingest_landing
from cuadre.plans.publishing import store_budget_report
from cuadre.sources.landing import land_uploads
from cuadre.sources.snapshot import read_table
from cuadre.streaming.activity import stream_upload_activity
from cuadre.streaming.alerts import stream_budget_alerts
from cuadre.streaming.batches import split_into_ordered_batches
from cuadre.streaming.ingest import ingest_event_stream, ingest_stream
from tests.support.builders import (
    budget,
    make_budgets_df,
    entry,
    export_row,
    make_uploads_df,
    make_df,
    make_ledger_df,
    staged,
    upload,
    uploaded_file,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.tasks import count_shuffled_rows, stages_run
from tests.support.xlsx_writer import export_workbook, make_malformed_workbooks


@pytest.fixture
def deliver(spark, tmp_path):
    """Return a helper that appends rows to a Parquet source and runs a job from its checkpoint until caught up."""

    def append_and_run(df, job):
        source_path = str(tmp_path / "feed")
        df.write.mode("append").parquet(source_path)
        job(
            spark.readStream.schema(df.schema).parquet(source_path),
            str(tmp_path / "checkpoint"),
        ).awaitTermination()

    return append_and_run


def test_restart_loads_only_new_files_and_replay_is_idempotent(
    spark, warehouse, tmp_path
):
    landing_dir = str(tmp_path / "landing")

    def land_and_ingest(*files, checkpoint="checkpoint"):
        land_uploads(make_uploads_df(spark, *files), landing_dir)
        query = ingest_stream(
            spark, landing_dir, warehouse.location, str(tmp_path / checkpoint)
        )
        query.awaitTermination()
        return sum(progress.numInputRows for progress in query.recentProgress)

    def make_export_file(file_id, amount):
        return uploaded_file(
            file_id, export_workbook(export_row("2019-01-05", amount)), "_copia.xlsx"
        )

    assert land_and_ingest(make_export_file(1, 10), uploaded_file(2, b"")) == 2
    assert land_and_ingest(make_export_file(3, 30)) == 1
    assert land_and_ingest() == 0
    assert collect_rows(warehouse.read("historico"), "importe_soles") == [(30,)]
    assert land_and_ingest(checkpoint="lost") == 3
    assert collect_rows(warehouse.read("historico"), "importe_soles") == [(30,)]
    assert collect_rows(warehouse.read("rejected_uploads"), "upload_id", "status") == [
        (2, "unreadable")
    ]


def test_loads_workbook_with_plain_filename_and_rejects_unreadable_files(
    spark, warehouse, tmp_path
):
    landing_dir = tmp_path / "land ing"
    for book_id, content in enumerate(
        [export_workbook(export_row("2024-01-05", 5)), *make_malformed_workbooks()],
        start=7,
    ):
        (landing_dir / str(book_id)).mkdir(parents=True)
        (landing_dir / str(book_id) / "enero 100%.xlsx").write_bytes(content)
    query = ingest_stream(
        spark,
        str(landing_dir),
        warehouse.location,
        str(tmp_path / "checkpoint"),
        max_bytes_per_batch=4000,
    )
    query.awaitTermination()
    assert query.lastProgress.batchId > 0
    assert collect_rows(warehouse.read("historico"), "libro_id", "importe_soles") == [
        (7, 5)
    ]
    rejected = collect_rows(warehouse.read("rejected_uploads"), "libro_id", "status")
    assert sorted(rejected) == [(8, "unreadable"), (9, "unreadable")]
    assert ingest_landing(spark, str(landing_dir), warehouse.location) is None


def test_late_and_duplicate_events_do_not_restore_stale_uploads(
    spark, warehouse, deliver
):
    events_df, export_df = staged(
        spark,
        upload(1, export_row("2024-01-05", 1, categoria="Ocio")),
        upload(
            2,
            export_row("2024-01-05", 2, categoria="Luz"),
            export_row("2024-02-05", 20, categoria="Luz"),
        ),
        upload(3, export_row("2024-01-05", 3)),
        upload(4, export_row("ayer", 4)),
    )
    job = partial(
        ingest_event_stream,
        warehouse=warehouse,
        export_rows=export_df,
        budgets=make_budgets_df(spark),
    )
    deliver(events_df.filter("upload_id IN (1, 4)"), job)
    failing_job = partial(
        job, warehouse=PartialOutageWarehouse(warehouse, "budget_vs_actual")
    )
    with pytest.raises(StreamingQueryException):
        deliver(events_df.filter("upload_id = 3"), failing_job)
    deliver(events_df.filter("upload_id IN (1, 2, 4)"), job)
    report_df = warehouse.read("budget_vs_actual").select(
        "categoria", "gasto_acumulado_mes"
    )
    assert_same_rows(report_df, [("Comida", 3), ("Luz", 20)])
    assert collect_rows(warehouse.read("rejected_uploads"), "upload_id", "status") == [
        (4, "bad_date")
    ]


def test_replayed_batch_is_counted_once_and_late_data_updates_alerts(
    spark, warehouse, deliver
):
    budgets_df = make_budgets_df(spark, budget("2024-01-01", "OCIO", 100))
    job = partial(stream_budget_alerts, warehouse=warehouse, budgets=budgets_df)

    def read_alerts():
        return sorted(
            collect_rows(
                warehouse.read("budget_alerts"), "threshold", "crossed_on", "spent_then"
            )
        )

    expense_df = make_ledger_df(spark, entry("2024-01-20", "Ocio", 40))
    deliver(expense_df, job)
    assert read_alerts() == []
    with pytest.raises(StreamingQueryException):
        deliver(
            expense_df,
            partial(job, warehouse=PartialOutageWarehouse(warehouse, "budget_alerts")),
        )
    deliver(expense_df.limit(0), job)
    assert read_alerts() == [(80, date(2024, 1, 20), 80)]
    deliver(make_ledger_df(spark, entry("2024-01-03", "ocio", 85)), job)
    assert read_alerts() == [(80, date(2024, 1, 3), 85), (100, date(2024, 1, 20), 165)]

    with pytest.raises(StreamingQueryException, match="ahead of the checkpoint"):
        deliver(
            expense_df,
            lambda stream_df, checkpoint: job(stream_df, f"{checkpoint}-lost"),
        )


def test_duplicate_event_is_detected_after_failure_recovery(spark, warehouse, deliver):
    job = partial(stream_upload_activity, warehouse=warehouse)
    overrides = {"uploaded_at": datetime(2025, 7, 2, 4, 59)}
    events_df = make_df(
        spark,
        [upload(1, **overrides)[0], upload(2, object_name="a.csv", **overrides)[0]],
        schemas.UPLOAD_EVENTS,
    )
    with pytest.raises(StreamingQueryException):
        deliver(
            events_df,
            partial(
                job, warehouse=PartialOutageWarehouse(warehouse, "upload_activity")
            ),
        )
    deliver(events_df.filter("upload_id = 1"), job)
    assert collect_rows(warehouse.read("upload_activity")) == [
        (date(2025, 7, 1), 3, 2, 1, 1, 1)
    ]


def test_ordered_batches_contain_each_row_once_in_order(spark, snapshot):
    files_df = read_table(spark, snapshot, "workbooks").select(
        "uploaded_at", "object_name", "file_id"
    )
    batches = [
        sorted(collect_rows(batch_df))
        for batch_df in split_into_ordered_batches(files_df, files_df.columns)
    ]
    assert len(batches) == 3 and all(batches)
    assert sum(batches, []) == sorted(collect_rows(files_df))


LARGE_ROW_COUNT = 100_000


@pytest.fixture
def crowded(spark, warehouse):
    """Return a warehouse with many books in the same month, each with one expense equal to its book ID."""
    books_df = spark.range(LARGE_ROW_COUNT).crossJoin(
        make_ledger_df(spark, entry("2024-01-05", "Comida", 0))
    )
    overrides = {
        "libro_id": F.col("id"),
        "importe_soles": F.col("id") * 1.0,
        "nota": F.md5(F.col("id").cast("string")),
    }
    warehouse.append_entries({"historico": books_df.withColumns(overrides)})
    return warehouse


def test_upload_event_does_not_shuffle_other_books_in_same_month(
    spark, crowded, deliver
):
    events_df, export_df = staged(spark, upload(1, export_row("2024-01-09", 0.5)))
    budgets_df = make_budgets_df(spark, budget("2024-01-01", "Comida", 100))
    store_budget_report(crowded, budgets_df)
    with stages_run(spark) as stages:
        deliver(
            events_df,
            partial(
                ingest_event_stream,
                warehouse=crowded,
                export_rows=export_df,
                budgets=budgets_df,
            ),
        )
    expected = [
        (book_id, 0.5 if book_id == 1 else book_id)
        for book_id in range(LARGE_ROW_COUNT)
    ]
    assert (
        sorted(collect_rows(crowded.read("historico"), "libro_id", "importe_soles"))
        == expected
    )
    assert (
        sorted(
            collect_rows(
                crowded.read("budget_vs_actual"), "libro_id", "gasto_acumulado_mes"
            )
        )
        == expected
    )
    assert 0 < count_shuffled_rows(stages) < LARGE_ROW_COUNT / 100
