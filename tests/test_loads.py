"""Tests for load overwrite scope, idempotency, order independence and failure recovery."""

import os
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark import TaskContext

from cuadre.audits.loads import unreconciled_months
from cuadre.operators.routing import union_tables
from cuadre.plans import maintenance
from cuadre.plans.drills import PartialOutageWarehouse, StorageOutage
from cuadre.plans.ingest import (
    append_new_months,
    ingest_export_rows,
    ingest_landing,
    ingest_workbooks,
)
from cuadre.schemas import ENTRY_TABLES
from cuadre.sources.snapshot import read_entry_tables, restore_warehouse
from tests.support.builders import (
    export_row,
    make_uploads_df,
    staged,
    upload,
    uploaded_file,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.xlsx_writer import export_workbook


def make_rows_for_all_tables(day, amount):
    return [
        export_row(day, amount, cuentas=account)
        for account in ("Banco", "Personal", "Kilometraje")
    ]


FIRST_UPLOAD = upload(
    1,
    *make_rows_for_all_tables("2024-01-05", 1),
    *make_rows_for_all_tables("2024-02-05", 2),
)
MALFORMED_ROW = export_row(
    "2024-02-07", 99, cuentas="Personal", descripcion="7,5 días trabajados"
)


def amounts(tables):
    rows = collect_rows(union_tables(tables), "tabla", "importe_soles")
    return [
        sorted(amount for table, amount in rows if table == name)
        for name in ENTRY_TABLES
    ]


def list_warehouse_files(warehouse):
    return set(Path(warehouse.location).rglob("*"))


@pytest.fixture
def load(spark, warehouse):
    """Seed all three entry tables with January and February, and return a function that ingests uploads."""

    def ingest(*uploads):
        return ingest_export_rows(warehouse, *staged(spark, *uploads))

    assert ingest(FIRST_UPLOAD).rows_written == dict.fromkeys(ENTRY_TABLES, 2)
    return ingest


def test_load_is_idempotent(warehouse, load):
    before_df = union_tables(warehouse.entry_tables())
    files_before = list_warehouse_files(warehouse)
    load(FIRST_UPLOAD)
    assert list_warehouse_files(warehouse) == files_before
    assert_same_rows(union_tables(warehouse.entry_tables()), before_df)


def test_overwrites_month_in_all_tables_including_those_without_new_rows(
    warehouse, load
):
    result = load(upload(2, export_row("2024-02-20", 7), export_row("2024-02-20", 7)))
    assert result.rows_written == {"historico": 2, "emocional": 0, "kilometraje": 0}
    assert amounts(warehouse.entry_tables()) == [[1, 7, 7], [1], [1]]


def test_load_preserves_other_years_and_books(warehouse, load):
    load(
        upload(2, export_row("2025-01-05", 7)),
        upload(3, export_row("2024-01-05", 8), libro_id=2),
    )
    assert amounts(warehouse.entry_tables()) == [[1, 2, 7, 8], [1, 2], [1, 2]]


@pytest.mark.parametrize("runs", [[(0, 1, 2)], [(0,), (1,), (2,)], [(2,), (0, 1)]])
def test_ranks_uploads_by_time_then_name_then_id_regardless_of_load_order(
    warehouse, load, runs
):
    same_time = {"uploaded_at": datetime(2025, 8, 1)}
    uploads = [
        upload(
            9,
            export_row("2024-02-01", 9),
            export_row("2024-03-01", 90),
            object_name="Z.xlsx",
            **same_time,
        ),
        upload(3, export_row("2024-02-01", 3), object_name="a.xlsx", **same_time),
        upload(4, export_row("2024-02-01", 4), object_name="a.xlsx", **same_time),
    ]
    for run in runs:
        load(*(uploads[index] for index in run))
    assert amounts(warehouse.entry_tables())[0] == [1, 4, 90]


def test_rejected_upload_overwrites_nothing_and_is_recorded_once(warehouse, load):
    for _ in range(2):
        load(
            upload(2, export_row("2024-02-06", 7)),
            upload(3, export_row("2024-01-07", 8), MALFORMED_ROW),
        )
    assert amounts(warehouse.entry_tables()) == [[1, 7], [1], [1]]
    assert collect_rows(
        warehouse.read("rejected_uploads"), "upload_id", "status", "first_bad_row"
    ) == [(3, "bad_days", 3)]
    assert_same_rows(
        warehouse.read("quarantined_rows").select("pen", "status"),
        [(8, "bad_days"), (99, "bad_days")],
    )


def test_quarantines_rows_until_upload_event_arrives(spark, warehouse):
    events_df, rows_df = staged(spark, FIRST_UPLOAD)
    ingest_export_rows(warehouse, events_df.limit(0), rows_df)
    assert (
        collect_rows(warehouse.read("quarantined_rows"), "status")
        == [("no_event",)] * 6
    )
    ingest_export_rows(warehouse, events_df, rows_df)
    assert (
        warehouse.read("quarantined_rows").isEmpty()
        and warehouse.read("rejected_uploads").isEmpty()
    )
    assert amounts(warehouse.entry_tables()) == [[1, 2]] * 3


@pytest.mark.parametrize("unreachable", [*ENTRY_TABLES, "month_sources"])
def test_rerun_completes_partially_failed_load(spark, warehouse, load, unreachable):
    second_upload = upload(2, *make_rows_for_all_tables("2024-02-09", 7))
    with pytest.raises(StorageOutage):
        ingest_export_rows(
            PartialOutageWarehouse(warehouse, unreachable),
            *staged(spark, second_upload),
        )
    assert amounts(warehouse.entry_tables()) == [
        [1, 2] if name == unreachable else [1, 7] for name in ENTRY_TABLES
    ]
    assert collect_rows(
        unreconciled_months(warehouse.entry_tables(), warehouse.read("month_sources")),
        "mes",
    ) == [(2,)]
    load(second_upload)
    assert amounts(warehouse.entry_tables()) == [[1, 7]] * 3
    assert unreconciled_months(
        warehouse.entry_tables(), warehouse.read("month_sources")
    ).isEmpty()


def test_task_retries_do_not_drop_or_duplicate_rows(spark, warehouse, load):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("executor lost")

    staged_dfs = staged(
        spark,
        upload(2, *make_rows_for_all_tables("2024-02-09", 7) * 2),
        upload(3, MALFORMED_ROW),
    )
    flaky_dfs = (
        df.coalesce(2).mapInArrow(fail_on_first_attempt, df.schema) for df in staged_dfs
    )
    assert ingest_export_rows(warehouse, *flaky_dfs).rows_written == dict.fromkeys(
        ENTRY_TABLES, 2
    )
    assert amounts(warehouse.entry_tables()) == [[1, 7, 7]] * 3
    assert warehouse.read("quarantined_rows").count() == 1


def test_loads_slashed_dates_only_when_enabled_and_unambiguous(spark, warehouse):
    unambiguous = export_workbook(
        export_row("25/3/2024 08:00", 1),
        export_row("2/3/2024", 2),
        export_row("2024-03-09", 3),
    )
    files_df = make_uploads_df(
        spark,
        uploaded_file(1, unambiguous),
        uploaded_file(2, export_workbook(export_row("4/5/2024", 4))),
    )
    assert ingest_workbooks(warehouse, files_df).months.isEmpty()
    assert warehouse.read("rejected_uploads").count() == 2
    ingest_workbooks(warehouse, files_df, slashed_dates=True)
    assert sorted(collect_rows(warehouse.read("historico"), "fecha")) == [
        (date(2024, 3, day),) for day in (2, 9, 25)
    ]
    assert collect_rows(warehouse.read("rejected_uploads"), "upload_id", "status") == [
        (2, "bad_date")
    ]


def test_append_skips_months_present_in_any_table(spark, warehouse, load):
    load(upload(2, export_row("2024-03-01", 3, cuentas="Personal")))
    backlog = staged(
        spark,
        upload(
            3, *(export_row(f"2024-0{month}-09", 10 * month) for month in (2, 3, 4))
        ),
    )
    assert append_new_months(warehouse, *backlog).rows_written["historico"] == 1
    assert append_new_months(warehouse, *backlog).rows_written == dict.fromkeys(
        ENTRY_TABLES, 0
    )
    assert amounts(warehouse.entry_tables()) == [[1, 2, 40], [1, 2, 3], [1, 2]]


def test_rerun_completes_partially_failed_append(spark, warehouse):
    backlog = staged(spark, FIRST_UPLOAD)
    with pytest.raises(StorageOutage):
        append_new_months(PartialOutageWarehouse(warehouse, "emocional"), *backlog)
    assert append_new_months(warehouse, *backlog).rows_written == {
        "historico": 0,
        "emocional": 2,
        "kilometraje": 0,
    }
    assert amounts(warehouse.entry_tables()) == [[1, 2]] * 3


def test_deleted_month_is_reloaded_only_by_newer_upload(spark, warehouse, load):
    warehouse.delete_months(
        spark.sql("SELECT 1L AS libro_id, 2024L AS anio, 2L AS mes")
    )
    load(FIRST_UPLOAD)
    assert amounts(warehouse.entry_tables()) == [[1]] * 3
    assert unreconciled_months(
        warehouse.entry_tables(), warehouse.read("month_sources")
    ).isEmpty()
    load(upload(2, *make_rows_for_all_tables("2024-02-09", 7)))
    assert amounts(warehouse.entry_tables()) == [[1, 7]] * 3


def test_reads_landing_files_with_plain_names_only_when_new_or_modified(
    spark, warehouse, tmp_path
):
    def write_landing_file(name, content, mtime):
        path = tmp_path / "landing" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
        os.utime(path, (mtime, mtime))

    def ingest():
        return ingest_landing(spark, str(tmp_path / "landing"), warehouse.location)

    january_bytes = export_workbook(export_row("2024-01-05", 1))
    write_landing_file("7/_enero ñ.xlsx", january_bytes, 1_750_000_000)
    write_landing_file("7/.vacío.xlsx", b"", 1_750_000_000)
    assert ingest().rows_written["historico"] == 1
    assert collect_rows(warehouse.read("historico"), "libro_id", "fecha_carga") == [
        (7, datetime(2025, 6, 15, 10, 6, 40))
    ]

    # Corrupt the file but keep its size and mtime, so the change is only detectable by reading it.
    write_landing_file("7/_enero ñ.xlsx", bytes(len(january_bytes)), 1_750_000_000)
    files_before = list_warehouse_files(warehouse)
    assert ingest() is None and list_warehouse_files(warehouse) == files_before

    write_landing_file(
        "7/_enero ñ.xlsx", export_workbook(export_row("2024-02-05", 2)), 1_750_000_001
    )
    ingest()
    assert amounts(warehouse.entry_tables())[0] == [1, 2]
    assert collect_rows(
        warehouse.read("rejected_uploads"), "object_name", "status"
    ) == [(".vacío.xlsx", "unreadable")]
    assert sorted(collect_rows(warehouse.read("finished_uploads"), "load_no")) == [
        (1,),
        (1,),
        (2,),
    ]


def test_repair_reports_removed_row_count_and_is_idempotent(spark, odd_snapshot):
    warehouse = restore_warehouse(spark, odd_snapshot, *ENTRY_TABLES)
    before_df = union_tables(warehouse.entry_tables())
    removed_count = sum(
        count
        for (count,) in collect_rows(
            maintenance.repair_double_loads(warehouse), "rows_removed"
        )
    )
    after_df = union_tables(warehouse.entry_tables())
    assert (
        after_df.exceptAll(before_df).isEmpty()
        and before_df.count() - after_df.count() == removed_count > 0
    )
    assert maintenance.repair_double_loads(warehouse).isEmpty()


def test_backfill_updates_only_tags_and_is_idempotent(spark, odd_snapshot):
    warehouse = restore_warehouse(spark, odd_snapshot, *ENTRY_TABLES)
    assert not maintenance.backfill_tags(warehouse).isEmpty()
    original_df = union_tables(read_entry_tables(spark, odd_snapshot))
    assert_same_rows(
        union_tables(warehouse.entry_tables()).drop("clave", "valor"),
        original_df.drop("clave", "valor"),
    )
    assert maintenance.backfill_tags(warehouse).isEmpty()
