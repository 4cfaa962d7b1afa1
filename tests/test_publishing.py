"""Test that views and materialized reports stay in sync with the ledger."""

from cuadre.plans import publishing, queries
from cuadre.plans.ingest import ingest_export_rows
from cuadre.reports.income import income_summary
from cuadre.sources.sheets import read_budget
from cuadre.sources.snapshot import read_table
from cuadre.sources.warehouse import Warehouse
from tests.support.builders import (
    budget,
    entry,
    export_row,
    make_ledger_df,
    staged,
    upload,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import write_snapshot


def salary_row(day, amount):
    return export_row(
        day,
        amount,
        categoria="Salario",
        ingreso_gasto="Ingreso",
        descripcion="20 días trabajados",
    )


def test_views_reflect_new_loads_without_republishing(spark, warehouse):
    for _ in range(2):
        publishing.publish_views(warehouse, "published")
    assert publishing.view_control_totals(spark, "published").isEmpty()
    for upload_id, salary, expected_hours in [(1, 1156.8, 5.0), (2, 2313.6, 2.5)]:
        january_upload = upload(
            upload_id, salary_row("2024-01-31", salary), export_row("2024-01-05", 50)
        )
        ingest_export_rows(warehouse, *staged(spark, january_upload))
        assert collect_rows(spark.sql("SELECT costo_en_horas FROM costo_en_vida")) == [
            (expected_hours,)
        ]


def test_published_views_reflect_new_loads_across_sessions(spark, tmp_path):
    snapshot = write_snapshot(
        tmp_path, {"presupuesto": [budget("2024-01-01", "Comida", 100)]}
    )
    existing_databases = spark.catalog.listDatabases()
    assert queries.publish_report_views(spark, snapshot).isEmpty()
    (database,) = (
        database
        for database in spark.catalog.listDatabases()
        if database not in existing_databases
    )

    january_upload = upload(
        1,
        salary_row("2024-01-31", 1000),
        export_row("2024-01-05", 50, descripcion="Inm/ Casa"),
    )
    ingest_export_rows(
        Warehouse.open(spark, database.locationUri), *staged(spark, january_upload)
    )
    assert [spark.table(view).count() for view in publishing.VIEW_MEASURES] == [1] * 7
    totals = publishing.view_control_totals(spark.newSession(), database.name)
    assert dict(collect_rows(totals, "view_name", "n_rows")) == dict.fromkeys(
        publishing.VIEW_MEASURES, 1
    )


def test_budget_reports_reflect_sheet_edits_without_reloading(spark, tmp_path):
    publishing.serve_budget_sheets(
        make_ledger_df(spark, entry("2024-01-05", "Ocio", 30)), str(tmp_path)
    )
    for record, limit in [
        ("2024-01-01,2024,1,ocio,100", 100),
        ("2024-01-01,2024,1,ocio,60", 60),
        ("", None),
    ]:
        (tmp_path / "1.csv").write_text(
            f"fecha,year,month,categoria,presupuesto\n{record}"
        )
        assert collect_rows(
            spark.sql("SELECT gasto_acumulado_mes, presupuesto FROM agregado")
        ) == [(30, limit)]
        assert collect_rows(spark.sql("SELECT porc_consumido FROM acumulado")) == (
            [(30 / limit,)] if limit else []
        )


def test_live_sheets_match_loaded_sheets(spark, snapshot, tmp_path):
    sheets = read_table(spark, snapshot, "budget_sheets")
    for book, csv_text in collect_rows(sheets):
        (tmp_path / f"{book}.csv").write_bytes(csv_text.encode())
    publishing.serve_budget_sheets(make_ledger_df(spark), str(tmp_path))
    assert_same_rows(
        spark.table("presupuesto"), read_budget(sheets).drop("row_no", "bad_cells")
    )


def test_refresh_overwrites_only_reloaded_year_partitions(spark, warehouse):
    initial_upload = upload(
        1,
        salary_row("2023-05-31", 50),
        salary_row("2024-01-31", 100),
        salary_row("2024-02-29", 300),
    )
    ingest_export_rows(warehouse, *staged(spark, initial_upload))
    publishing.store_income_summary(warehouse)
    files_before = set(warehouse.read("income_summary").inputFiles())

    load = ingest_export_rows(
        warehouse,
        *staged(spark, upload(2, export_row("2024-02-01", 5, cuentas="Personal"))),
    )
    assert collect_rows(publishing.refresh_income_summary(warehouse, load.months)) == [
        (1, 2024)
    ]
    report = warehouse.read("income_summary")
    assert_same_rows(report, income_summary(warehouse.read("historico")))
    assert_same_rows(
        report.select("anio", "mes", "ingreso_neto_promedio"),
        [(2023, 5, 50), (2024, 1, 100)],
    )
    assert [
        "anio=2023" in path for path in files_before & set(report.inputFiles())
    ] == [True]
