"""Tests for parsing CSV exports of manually maintained spreadsheets."""

import csv
import io
from datetime import date
from decimal import Decimal

from cuadre import schemas
from cuadre.sources import queries
from cuadre.sources.sheets import (
    read_budget,
    read_goal_budget,
    read_tag_dictionary,
    scan_sheet_files,
)
from tests.support.builders import make_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.snapshots import read_rows


def sheet(spark, csv_text):
    return make_df(spark, [{"libro_id": 1, "csv_text": csv_text}], schemas.SHEET_TEXT)


def test_parsed_records_match_python_csv_reader(spark, snapshot):
    expected = [
        (row["libro_id"], row_no, *(cell or None for cell in (record + [""] * 7)[:7]))
        for row in read_rows(snapshot, "tag_sheets")
        for row_no, record in enumerate(
            csv.reader(io.StringIO(row["csv_text"], newline="")), start=1
        )
        if row_no > 1 and any(record[:7])
    ]
    assert_same_rows(queries.read_tag_sheets(spark, snapshot), expected)


def test_read_budget_parses_values_and_counts_invalid_cells(spark):
    text = '"Fecha\ndel mes",Año\r\n 2026-01-01 ,2026,01, Ocio , 1e2 ,más\r\n\r\n,,,,,más\r\n2026-02-30,,,,"1,200"'
    assert collect_rows(read_budget(sheet(spark, text))) == [
        (1, 2, date(2026, 1, 1), "2026", "01", " Ocio ", 100.0, 0),
        (1, 5, None, None, None, None, None, 2),
    ]


def test_read_goal_budget_parses_values_and_counts_invalid_cells(spark):
    lines = [
        ",,,-0.0000000005, 1e28 ,, True ,12,FALSE,sí",
        ",,,1e29,0e99",
        ",,,1e-99,1e99999999999",
        ",,,0.01e30,+5.",
    ]
    columns = [
        "row_no",
        "importe",
        "importe_real",
        "recurrente",
        "indispensable",
        "necesario_alquiler",
        "bad_cells",
    ]
    assert collect_rows(
        read_goal_budget(sheet(spark, "Plan\n\n\nRubro\n" + "\n".join(lines))), *columns
    ) == [
        (5, Decimal("-1e-9"), Decimal("1e28"), True, False, None, 1),
        (6, None, Decimal(0), None, None, None, 1),
        (7, Decimal(0), None, None, None, None, 1),
        (8, Decimal("1e28"), Decimal(5), None, None, None, 0),
    ]


def test_long_cells_and_records_are_not_truncated(spark):
    cell = 'dijo "sí",\n' * 50_000
    text = 'h\n"' + cell.replace('"', '""') + '",TV 32"' + "," * 50_000
    assert collect_rows(
        read_tag_dictionary(sheet(spark, text)), "numero", "nombre"
    ) == [(cell, 'TV 32"')]


def test_scan_sheet_files_derives_book_id_from_csv_filename(spark, tmp_path):
    (tmp_path / "42.csv").write_bytes(b'h\r\n01,"a\r\nb"\r\n')
    (tmp_path / "notes.txt").write_text("not a sheet")
    tags_df = read_tag_dictionary(scan_sheet_files(spark, str(tmp_path)))
    assert collect_rows(tags_df, "libro_id", "numero", "nombre") == [
        (42, "01", "a\r\nb")
    ]
