"""Tests that block-based sheet I/O yields the same rows and errors as a standard XML parser."""

import io
import sys
from collections import Counter
from xml.etree.ElementTree import ParseError
from zipfile import ZipFile

import pytest

from cuadre.sources import xlsx
from cuadre.sources.history_export import export_history
from cuadre.sources.landing import read_landing
from cuadre.sources.workbooks import _read_export, read_workbooks
from tests.support.builders import entry, export_row, make_ledger_df
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.xlsx_writer import export_workbook, workbook


def parse_sheet_rows(sheet_xml):
    """Build a workbook with the given XML inside <sheetData> and return its parsed rows."""
    template = ZipFile(io.BytesIO(workbook({"Sheet1": []})))
    buffer = io.BytesIO()
    with ZipFile(buffer, "w") as archive:
        for name in template.namelist():
            archive.writestr(
                name,
                template.read(name).replace(
                    b"<sheetData>", f"<sheetData>{sheet_xml}".encode()
                ),
            )
    return list(xlsx.Workbook(buffer.getvalue()).rows("Sheet1"))


def plain(row_numbers):
    return "".join(
        f'<row r="{n}" spans="1:3"><c/><c r="C{n}"><v>{n % 2}</v></c></row>'
        for n in row_numbers
    )


def test_repeated_cells_are_decoded_once(monkeypatch):
    decoded, decode = [], xlsx.Workbook._value
    monkeypatch.setattr(
        xlsx.Workbook,
        "_value",
        lambda book, cell: decoded.append(cell) or decode(book, cell),
    )
    assert parse_sheet_rows(plain(range(1, 1001))) == [
        (n, {2: n % 2}) for n in range(1, 1001)
    ]
    assert len(decoded) <= 4


@pytest.mark.parametrize("block_bytes", [50, 300, 1 << 20])
@pytest.mark.parametrize(
    ("row", "cells"),
    [
        ("<row><!-- </c></row> --><c><v>5</v></c></row>", {0: 5}),
        (
            '<row><c t="str"><v><![CDATA[<c r="A1"></c></row>]]></v></c></row>',
            {0: '<c r="A1"></c></row>'},
        ),
        ("<row ht='9' r='41'><c r='B41'><v>5</v></c ></row >", {1: 5}),
        (
            '\n<row>\n<c t="inlineStr"><is><r><t>a&amp;</t></r><r><t>b</t></r></is></c>\n</row>\n',
            {0: "a&b"},
        ),
        (f'<row><c t="str"><v>{"é" * 900}</v></c></row>', {0: "é" * 900}),
        ('<row r="41"/>', {}),
        ('<row xmlns="other"><c><v>5</v></c></row>', {}),
    ],
    ids=[
        "comment",
        "character data",
        "quotes",
        "rich text",
        "long",
        "empty",
        "foreign",
    ],
)
def test_parses_row_xml_variants_across_block_boundaries(
    monkeypatch, block_bytes, row, cells
):
    monkeypatch.setattr(xlsx, "_BLOCK_BYTES", block_bytes)
    expected = [
        (n, cells if n == 41 else {2: n % 2}) for n in range(1, 80) if cells or n != 41
    ]
    assert (
        parse_sheet_rows(plain(range(1, 41)) + row + plain(range(42, 80))) == expected
    )


# Synthetic, intentionally malformed XML.
@pytest.mark.parametrize(
    "damage",
    [
        "<row><c><v>1</c></row>",
        '<row s="1" s="2"></row>',
        "<row>\0</row>",
        "<row>",
        "&",
    ],
)
def test_malformed_xml_after_valid_rows_raises_parse_error(damage):
    with pytest.raises(ParseError):
        parse_sheet_rows(plain(range(1, 9)) + damage)


def test_exports_all_rows_of_month_spanning_multiple_batches(spark, tmp_path):
    notes = ["plain", " a&b <c>\r\n", "_x0041_", "</c></row>"]
    entries = [
        entry("2024-01-05", "Ocio", n, nota=notes[n % 4], libro_id=n // 12_000)
        for n in range(12_010)
    ]
    manifest = export_history(
        {"historico": make_ledger_df(spark, *entries)}, str(tmp_path)
    )
    assert_same_rows(manifest, [("0/2024-01.xlsx", 12_000), ("1/2024-01.xlsx", 10)])
    actual = collect_rows(
        read_workbooks(read_landing(spark, str(tmp_path))), "pen", "nota", "libro_id"
    )
    assert sorted(actual) == [
        (row["importe_soles"], row["nota"], row["libro_id"]) for row in entries
    ]


def test_export_sets_xml_space_only_for_significant_whitespace(spark, tmp_path):
    notes = ["plain words", " before", "after ", "two  spaces", "a\tb", "a\nb"]
    entries = [entry("2024-01-05", "Ocio", 1, nota=note) for note in notes]
    export_history({"historico": make_ledger_df(spark, *entries)}, str(tmp_path))
    assert (
        ZipFile(tmp_path / "1/2024-01.xlsx").read("xl/sheet1.xml").count(b"xml:space")
        == 5
    )
    assert_same_rows(
        read_workbooks(read_landing(spark, str(tmp_path))).select("nota"),
        [(note,) for note in notes],
    )


def test_sheet_reader_avoids_per_row_python_calls():
    content = export_workbook(*[export_row("2024-01-09", 5)] * 3_000, shared=False)
    event_counts = Counter()
    _read_export(content, "Sheet1")
    sys.setprofile(lambda frame, event, arg: event_counts.update([event]))
    try:
        error, chunks = _read_export(content, "Sheet1")
    finally:
        sys.setprofile(None)
    assert (
        error is None
        and [amount for chunk in chunks for amount in chunk["pen"].to_pylist()]
        == [5] * 3_000
    )
    assert event_counts["call"] < 3_000
