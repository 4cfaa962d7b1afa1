"""End-to-end CLI tests, from file upload to report."""

import pyarrow.parquet as pq
import pytest

from cuadre.cli import main
from cuadre.operators.routing import union_tables
from cuadre.sources.warehouse import Warehouse
from tests.support.builders import export_row
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.xlsx_writer import export_workbook


@pytest.fixture
def run(spark):
    return lambda *args: main([str(arg) for arg in args])


@pytest.fixture
def result(run, tmp_path_factory):
    def run_and_read_output(*args):
        output = tmp_path_factory.mktemp("result") / "rows"
        run("--output", output, *args)
        return pq.read_table(output)

    return run_and_read_output


def test_upload_to_report_end_to_end(run, result, tmp_path, capsys):
    warehouse = tmp_path / "warehouse"
    landing = tmp_path / "landing"
    sheets = tmp_path / "sheets"
    export_path = tmp_path / "_enero.xlsx"
    sheets.mkdir()
    (sheets / "7.csv").write_text(
        "Fecha,Anio,Mes,Rubro,Monto\n2024-01-01,,,comida,400\n"
    )
    spending_query = "SELECT libro_id, gasto_acumulado_mes, presupuesto FROM agregado"

    run("create", warehouse, "--shards", 2)
    run("load-budgets", sheets, warehouse)
    for amount, command in [(30, ["load"]), (45, ["watch", tmp_path / "checkpoint"])]:
        export_path.write_bytes(export_workbook(export_row("2024-01-05", amount)))
        run("upload", landing, 7, export_path)
        run(command[0], landing, warehouse, *command[1:])
        assert collect_rows(result("sql", warehouse, spending_query)) == [
            (7, amount, 400)
        ]

    assert collect_rows(
        result("archive", landing, tmp_path / "raw"), "n_uploads", "csv_name"
    ) == [(2, "csv/_enero.csv")]
    assert (
        tmp_path / "raw/7/xlsx/_enero.xlsx"
    ).read_bytes() == export_path.read_bytes()
    assert collect_rows(
        result("close", landing, warehouse), "n_rows", "reloaded", "over_budget"
    ) == [(1, True, 0)]
    assert collect_rows(result("query", "budget_rollover", warehouse), "carry_out") == [
        (355,)
    ]
    assert collect_rows(
        result("sql", warehouse, "SELECT posicion FROM claves", "--tag-sheets", sheets)
    ) == [("comida",)]
    assert result("verify", warehouse).num_rows == 0
    assert (
        result("repair", warehouse).num_rows
        == result("backfill-tags", warehouse).num_rows
        == 0
    )
    assert collect_rows(
        result("delete-months", warehouse, 7, "2024-01", "2024-02"), "rows_deleted"
    ) == [(1,)]
    assert collect_rows(
        result("sql", warehouse, "SELECT count(*) AS n FROM historico")
    ) == [(0,)]

    run("superseded", warehouse)
    assert "/historico/write=" in capsys.readouterr().out


def test_staged_load_over_history_matches_reference_sql(
    spark, run, result, tmp_path, odd_snapshot
):
    run("create", tmp_path, "--history", odd_snapshot, "--shards", 4)
    with pytest.raises(SystemExit, match="--replace"):
        run("create", tmp_path)
    run("load-staged", odd_snapshot, tmp_path)
    run("reshard", tmp_path, 2)
    loaded_df = union_tables(Warehouse.open(spark, str(tmp_path)).entry_tables())
    assert_same_rows(loaded_df, run_reference_sql("ingest_export_rows", odd_snapshot))
    expected_statuses = collect_rows(
        run_reference_sql("validate_uploads", odd_snapshot), "upload_id", "status"
    )
    rejected_uploads = result(
        "sql", tmp_path, "SELECT upload_id, status FROM rejected_uploads"
    )
    assert_same_rows(
        rejected_uploads, [row for row in expected_statuses if row[1] != "accepted"]
    )
