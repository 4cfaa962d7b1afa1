"""Tests for streaming workbook ingestion into a warehouse with a large existing history."""

from collections import Counter
from pathlib import Path

from pyspark.sql import functions as F

from cuadre.sources.landing import land_uploads
from cuadre.streaming.ingest import ingest_stream
from tests.support.builders import (
    entry,
    export_row,
    make_uploads_df,
    make_ledger_df,
    uploaded_file,
)
from tests.support.compare import collect_rows
from tests.support.tasks import count_shuffled_rows, stages_run
from tests.support.xlsx_writer import export_workbook


def test_streaming_ingest_does_not_shuffle_other_books_or_accumulate_small_files(
    spark, warehouse, tmp_path
):
    history_df = spark.range(100_000).crossJoin(
        make_ledger_df(spark, entry("2024-01-05", "Comida", 0))
    )
    per_book_columns = {
        "libro_id": F.col("id"),
        "nota": F.md5(F.col("id").cast("string")),
    }
    warehouse.append_entries({"historico": history_df.withColumns(per_book_columns)})
    landing = str(tmp_path / "landing")
    checkpoint = str(tmp_path / "checkpoint")
    with stages_run(spark) as stages:
        for amount in (1, 2, 3):
            content = export_workbook(export_row("2024-01-09", amount))
            land_uploads(
                make_uploads_df(spark, uploaded_file(amount, content)), landing
            )
            ingest_stream(
                spark, landing, warehouse.location, checkpoint
            ).awaitTermination()
    ledger_df = warehouse.read("historico")
    assert sorted(collect_rows(ledger_df, "libro_id", "importe_soles")) == [
        (n, 3 if n == 1 else 0) for n in range(100_000)
    ]
    assert 0 < count_shuffled_rows(stages) < 1_000
    assert (
        max(Counter(Path(file).parent for file in ledger_df.inputFiles()).values()) <= 2
    )
