"""Reference workbook parser that builds expected results one file at a time, using a DOM parser and SQL."""

import io
import re
from datetime import datetime, timedelta
from functools import cache
from xml.dom import minidom
from zipfile import BadZipFile, ZipFile

from cuadre import schemas
from tests.support.builders import make_arrow_table
from tests.support.snapshots import read_rows
from tests.support.xlsx_writer import HEADERS

NULL_VALUES = {
    None,
    "",
    "NA",
    "N/A",
    "n/a",
    "#N/A",
    "NULL",
    "null",
    "NaN",
    "nan",
    "None",
}
AMOUNT_COLUMNS = {"pen", "importe", "cuentas_1"}
DATE_STYLES = {"1", "2"}


def _text(node, tag):
    return "".join(
        part.data
        for child in node.getElementsByTagName(tag)
        for part in child.childNodes
    )


@cache
def sheets_of(content):
    """Parse a workbook into ``{sheet name: {row number: {column letter: value}}}``, or None if it is not a valid ZIP."""
    try:
        archive = ZipFile(io.BytesIO(content))
    except BadZipFile:
        return None

    def find_elements(part, tag):
        exists = f"xl/{part}" in archive.namelist()
        return (
            minidom.parseString(archive.read(f"xl/{part}")).getElementsByTagName(tag)
            if exists
            else []
        )

    shared_strings = [
        _text(item, "t") for item in find_elements("sharedStrings.xml", "si")
    ]
    epoch = (
        datetime(1904, 1, 1)
        if b'date1904="1"' in archive.read("xl/workbook.xml")
        else datetime(1899, 12, 30)
    )

    def parse_cell(cell):
        cell_type = cell.getAttribute("t")
        raw_value = _text(cell, "v")
        if cell_type == "inlineStr":
            return _text(cell, "t")
        if cell_type == "e" or not raw_value:
            return None
        if cell_type == "s":
            return shared_strings[int(raw_value)]
        if cell.getAttribute("s") in DATE_STYLES:
            return str(epoch + timedelta(seconds=round(float(raw_value) * 86400)))
        return float(raw_value)

    def parse_row(row):
        return {
            re.sub(r"\d", "", cell.getAttribute("r")): parse_cell(cell)
            for cell in row.childNodes
        }

    relationships = find_elements("_rels/workbook.xml.rels", "Relationship")
    parts = {
        rel.getAttribute("Id"): rel.getAttribute("Target") for rel in relationships
    }
    return {
        sheet.getAttribute("name"): {
            int(row.getAttribute("r")): parse_row(row)
            for row in find_elements(parts[sheet.getAttribute("r:id")], "row")
        }
        for sheet in find_elements("workbook.xml", "sheet")
    }


def parse_export_sheet(sheet):
    """Return the sheet's error code (None if valid) and its export rows keyed by row number."""
    headers = dict(sheet.get(1, {}))
    col_letters = {}
    for name, header in zip(schemas.EXPORT_CELLS.names, HEADERS):
        col_letters[name] = next(
            (letter for letter, text in headers.items() if text == header), None
        )
        if headers.pop(col_letters[name], None) is None:
            return "no_header", {}
    rows = {}
    for row_no, cells in sheet.items():
        row = {
            name: None if cells.get(letter) in NULL_VALUES else cells[letter]
            for name, letter in col_letters.items()
        }
        if row_no == 1 or set(row.values()) == {None}:
            continue
        if any(isinstance(row[name], str) for name in AMOUNT_COLUMNS):
            return "bad_amount", {}
        cols_to_cast = [
            name for name in row.keys() - AMOUNT_COLUMNS if isinstance(row[name], float)
        ]
        rows[row_no] = row | {
            name: str(row[name]).removesuffix(".0") for name in cols_to_cast
        }
    return None, rows


def read_file(file):
    if not file["object_name"].endswith(".xlsx"):
        return "ignored", {}
    if (sheets := sheets_of(file["file_bytes"])) is None:
        return "unreadable", {}
    return (
        parse_export_sheet(sheets["Sheet1"]) if "Sheet1" in sheets else ("no_sheet", {})
    )


def build_staging_tables(snapshot):
    """Convert a snapshot's workbooks into upload event and export row tables for the reference SQL."""
    files = [
        file | {"upload_id": file["file_id"]}
        for file in read_rows(snapshot, "workbooks")
    ]
    rows = [
        file | row | {"row_no": row_no}
        for file in files
        for row_no, row in read_file(file)[1].items()
    ]
    return {
        "upload_events": make_arrow_table(files, schemas.UPLOAD_EVENTS),
        "export_rows": make_arrow_table(
            (row | {"row_id": n} for n, row in enumerate(rows)), schemas.EXPORT_ROWS
        ),
    }
