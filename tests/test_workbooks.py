"""Tests for workbook parsing, validation and ingestion."""

from collections import Counter, defaultdict
from datetime import datetime

import pyarrow.compute as pc
import pytest

from cuadre.operators.validation import validate_decoded_workbooks
from cuadre.plans import queries as plans
from cuadre.plans.ingest import ingest_workbooks
from cuadre.sources import queries as sources
from cuadre.sources.landing import land_uploads, read_landing
from cuadre.sources.raw_zone import archive_uploads, read_upload_log
from cuadre.sources.snapshot import read_table
from cuadre.sources.workbooks import decode_workbooks, read_workbooks
from cuadre.sources.xlsx import Workbook
from cuadre.streaming import queries as streaming
from tests.support import naive_workbooks as naive
from tests.support.builders import export_row, make_uploads_df, uploaded_file
from tests.support.compare import assert_same_rows, run_reference_sql, collect_rows
from tests.support.snapshots import read_rows
from tests.support.xlsx_writer import (
    HEADERS,
    RawXmlCell,
    export_sheet,
    export_workbook,
    make_malformed_workbooks,
    workbook,
)


@pytest.mark.parametrize(
    ("xml", "expected"),
    [
        ('s="1"><v>45306</v>', "2024-01-15 00:00:00"),
        ('s="2"><v>45306.9999999</v>', "2024-01-16 00:00:00"),
        ('s="1"><v>59</v>', "1900-02-28 00:00:00"),
        ('s="1"><v>1e12</v>', None),
        ('t="d"><v>2024-01-15T08:30:00.6</v>', "2024-01-15 08:30:01"),
        ('s="3"><f>A1*2</f><v>12.5</v>', 12.5),
        ('t="str"><f>A1</f><v> texto </v>', " texto "),
        ("><f>A1</f>", None),
        ('t="b"><v>1</v>', "True"),
        ('t="e"><v>#DIV/0!</v>', None),
        ("><v>NaN</v>", None),
        ("><v>0</v>", 0.0),
        (
            't="inlineStr"><is><r><t>Gas</t></r><r><rPr><b/></rPr><t>tos</t></r><rPh><t>x</t></rPh></is>',
            "Gastos",
        ),
        ('t="inlineStr"><is><t>a_x000D_b_x005F_x000D_</t></is>', "a\rb_x000D_"),
    ],
)
def test_parses_cell_values(xml, expected):
    ((_, cells),) = Workbook(workbook({"Sheet1": [["x", RawXmlCell(xml)]]})).rows(
        "Sheet1"
    )
    assert cells.get(1) == expected


@pytest.mark.parametrize("from_1904", [False, True])
def test_dates_use_workbook_epoch(from_1904):
    content = workbook(
        {"Sheet1": [[datetime(2024, 2, 29, 23, 59, 59)]]}, from_1904=from_1904
    )
    assert list(Workbook(content).rows("Sheet1")) == [(1, {0: "2024-02-29 23:59:59"})]


def test_single_byte_corruption_does_not_fail_scan(spark):
    # Intentionally corrupt a synthetic workbook, one byte position at a time.
    content = export_workbook(export_row("2024-01-05", 1.0))
    corrupted = (
        content[:i] + bytes([byte ^ 0x5B]) + content[i + 1 :]
        for i, byte in enumerate(content)
    )
    errors = collect_rows(
        decode_workbooks(
            make_uploads_df(spark, *(uploaded_file(1, file) for file in corrupted))
        ),
        "fault",
    )
    assert (
        len(errors) == len(content) and errors.count(("unreadable",)) > len(content) / 2
    )


def test_all_jobs_treat_malformed_files_as_unreadable_and_process_valid_file(
    spark, warehouse, tmp_path
):
    contents = [
        export_workbook(export_row("2024-01-05", 5)),
        *make_malformed_workbooks(),
    ]
    files_df = make_uploads_df(
        spark,
        *(
            uploaded_file(n, content, libro_id=n)
            for n, content in enumerate(contents, start=1)
        )
    )
    rejected = [(2, "unreadable"), (3, "unreadable")]
    assert collect_rows(read_workbooks(files_df), "file_id", "pen") == [(1, 5)]
    assert_same_rows(
        validate_decoded_workbooks(decode_workbooks(files_df)).select(
            "file_id", "status"
        ),
        [(1, "accepted"), *rejected],
    )
    assert ingest_workbooks(warehouse, files_df).rows_written["historico"] == 1
    assert_same_rows(
        warehouse.read("rejected_uploads").select("upload_id", "status"), rejected
    )
    assert_same_rows(
        archive_uploads(files_df, str(tmp_path)).select("csv_rows"),
        [(1,), (None,), (None,)],
    )
    assert_same_rows(
        read_upload_log(spark, str(tmp_path))
        .filter("error IS NOT NULL")
        .select("file_id"),
        [(2,), (3,)],
    )


def test_columns_are_matched_by_header(spark):
    header, row = export_sheet(
        export_row(
            "2024-01-05", 37.5, importe=10, cuentas_1=9, nota=1450, descripcion="n/a"
        )
    )
    order = [9, 8, 1, 0, 5, 10, 2, 3, 4, 6, 7]
    sheet = [
        ["Lugar", *(header[i] for i in order)],
        [],
        ["centro"],
        ["centro", *(row[i] for i in order)],
    ]
    result_df = read_workbooks(
        make_uploads_df(
            spark, uploaded_file(1, workbook({"Apuntes": [["x"]], "Sheet1": sheet}))
        )
    )
    assert collect_rows(result_df) == [
        (
            1,
            1,
            4,
            "2024-01-05",
            "Banco",
            "Comida",
            None,
            "1450",
            37.5,
            "Gastos",
            None,
            10,
            "PEN",
            9,
        )
    ]


def test_decode_reports_each_error_without_affecting_other_files(spark):
    # Synthetic files; all but the first are intentionally invalid or empty.
    valid_content = export_workbook(export_row("2024-01-05", 1.0))
    files_df = make_uploads_df(
        spark,
        uploaded_file(1, valid_content),
        uploaded_file(2, valid_content, "a.XLSX"),
        uploaded_file(3, valid_content[:200]),
        uploaded_file(4, workbook({"sheet1": [HEADERS]})),
        uploaded_file(5, workbook({"Sheet1": [HEADERS[:-1]]})),
        uploaded_file(
            6,
            export_workbook(
                export_row("2024-01-05", 1.0), export_row("2024-01-05", "12,50")
            ),
        ),
        uploaded_file(7, export_workbook()),
    )
    errors = ["ignored", "unreadable", "no_sheet", "no_header", "bad_amount", None]
    expected = [
        (1, None, 2),
        *((file_id, error, None) for file_id, error in enumerate(errors, start=2)),
    ]
    assert_same_rows(
        decode_workbooks(files_df).select("file_id", "fault", "row_no"), expected
    )


def test_uploads_round_trip_through_landing_zone(spark, snapshot, tmp_path):
    uploads_df = read_table(spark, snapshot, "workbooks")
    landing_dir = str(tmp_path / "with space")
    for _ in range(2):
        assert land_uploads(uploads_df, landing_dir) == uploads_df.count()
    assert_same_rows(read_landing(spark, landing_dir), uploads_df)


def test_landing_file_outside_book_directory_is_ignored(spark, tmp_path):
    (tmp_path / "dropped by hand.xlsx").write_bytes(
        export_workbook(export_row("2024-01-05", 1.0))
    )
    assert collect_rows(
        decode_workbooks(read_landing(spark, str(tmp_path))), "libro_id", "fault"
    ) == [(None, "ignored")]


def test_read_workbooks_matches_reference_implementation(spark, snapshot):
    expected = [
        (file["file_id"], file["libro_id"], row_no, *row.values())
        for file in read_rows(snapshot, "workbooks")
        for row_no, row in naive.read_file(file)[1].items()
    ]
    assert_same_rows(sources.read_workbooks(spark, snapshot), expected)


def test_validate_workbooks_matches_reference_implementation(spark, snapshot):
    staging_tables = naive.build_staging_tables(snapshot)
    row_keys = collect_rows(staging_tables["export_rows"], "upload_id", "row_no")
    parsed_dates = collect_rows(
        run_reference_sql("clean_export_rows", snapshot, **staging_tables),
        "row_id",
        "fecha",
    )
    days_checks = collect_rows(
        run_reference_sql("days_worked", snapshot, **staging_tables),
        "row_id",
        "is_valid",
    )
    errors = defaultdict(list)
    for status, checks in [("bad_date", parsed_dates), ("bad_days", days_checks)]:
        for file_id, row_no in (
            row_keys[row_id] for row_id, is_valid in checks if not is_valid
        ):
            errors[file_id].append((status, row_no))

    expected = []
    for file in read_rows(snapshot, "workbooks"):
        read_error, rows = naive.read_file(file)
        status, row_no = min(
            errors[file["file_id"]],
            default=(read_error or ("accepted" if rows else "empty"), None),
        )
        expected.append(
            (
                file["file_id"],
                file["libro_id"],
                file["object_name"],
                status,
                len(rows),
                row_no,
            )
        )
    assert_same_rows(plans.validate_workbooks(spark, snapshot), expected)


@pytest.mark.parametrize(
    "load", [plans.ingest_workbooks, streaming.ingest_workbook_stream]
)
def test_workbook_ingestion_matches_staged_row_ingestion(spark, snapshot, load):
    assert_same_rows(
        load(spark, snapshot),
        run_reference_sql(
            "ingest_export_rows", snapshot, **naive.build_staging_tables(snapshot)
        ),
    )


def test_monthly_close_matches_component_reports(spark, snapshot):
    staging_tables = naive.build_staging_tables(snapshot)
    ledger = run_reference_sql("loaded_ledger", snapshot, **staging_tables)
    reloaded = set(
        collect_rows(
            run_reference_sql("month_versions", snapshot, **staging_tables),
            "libro_id",
            "anio",
            "mes",
        )
    )

    def group_by_book_month(table, *columns):
        groups = defaultdict(list)
        for book_id, day, *values in collect_rows(
            table.filter(pc.is_valid(table["fecha"])), "libro_id", "fecha", *columns
        ):
            groups[book_id, day.year, day.month].append(values)
        return groups

    def run_report(name, *columns):
        return group_by_book_month(
            run_reference_sql(name, snapshot, historico=ledger), *columns
        )

    incomes = run_report("income_summary", "ingreso_neto", "ingreso_neto_promedio")
    rates = run_report("hourly_pay", "pago_por_hora")
    costs = run_report("cost_in_hours", "costo_en_horas")
    overruns = Counter(
        month
        for month, rows in run_report(
            "budget_vs_actual", "gasto_acumulado_mes", "presupuesto"
        ).items()
        for spent, limit in rows
        if None not in (spent, limit) and spent > limit
    )
    expected = []
    for month, rows in group_by_book_month(ledger).items():
        hours = [cost for (cost,) in costs[month] if cost is not None]
        metrics = (
            *incomes[month][0],
            *rates.get(month, [[None]])[0],
            sum(hours) if hours else None,
            overruns[month],
        )
        expected.append((*month, len(rows), month in reloaded, *metrics))
    assert_same_rows(plans.workbooks_to_monthly_close(spark, snapshot), expected)
