"""Write small XLSX files."""

import io
from datetime import datetime
from xml.sax.saxutils import escape
from zipfile import ZIP_DEFLATED, ZIP_LZMA, ZipFile

from cuadre import schemas
from tests.support.builders import export_row

HEADERS = [
    "Según un período",
    "Cuentas",
    "Categoría",
    "Subcategorías",
    "Nota",
    "PEN",
    "Ingreso/Gasto",
    "Descripción",
]
HEADERS += ["Importe", "Moneda", "Cuentas"]

_MAIN_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)

# Style 1 is a built-in date format, 2 a custom date format, and 3 a currency format whose quoted text contains date codes.
_STYLES = (
    f'<styleSheet {_MAIN_XMLNS}><numFmts><numFmt numFmtId="164" formatCode="dd/mm/yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0.00&quot; soles&quot;"/></numFmts><cellXfs><xf numFmtId="0"/>'
    '<xf numFmtId="22"/><xf numFmtId="164"/><xf numFmtId="165"/></cellXfs></styleSheet>'
)


class RawXmlCell(str):
    """A cell given as the XML that follows its address, such as ``t="e"><v>#REF!</v>``."""


def workbook(sheets, shared=True, from_1904=False):
    """Build XLSX bytes from a mapping of sheet name to rows. Cells set to None are omitted."""
    shared_strings = []
    epoch = datetime(1904, 1, 1) if from_1904 else datetime(1899, 12, 30)

    def render_cell(value):
        if isinstance(value, RawXmlCell):
            return value
        if isinstance(value, datetime):
            return f's="1"><v>{(value - epoch).total_seconds() / 86400:.10f}</v>'
        if not isinstance(value, str):
            return f"><v>{value}</v>"
        text = f'<t xml:space="preserve">{escape(value, {"\r": "&#13;"})}</t>'
        shared_strings.append(f"<si>{text}</si>")
        return (
            f't="s"><v>{len(shared_strings) - 1}</v>'
            if shared
            else f't="inlineStr"><is>{text}</is>'
        )

    def render_row(row_no, row):
        cells = (
            f'<c r="{chr(65 + i)}{row_no}" {render_cell(cell)}</c>'
            for i, cell in enumerate(row)
            if cell is not None
        )
        return f'<row r="{row_no}">{"".join(cells)}</row>'

    parts = {"styles.xml": _STYLES}
    sheet_elements = []
    rels = [("styles", "styles.xml")]
    for index, (name, rows) in enumerate(sheets.items()):
        part = f"worksheets/sheet{len(sheets) - index}.xml"
        sheet_data = "".join(
            render_row(row_no, row) for row_no, row in enumerate(rows, start=1)
        )
        parts[part] = (
            f"<worksheet {_MAIN_XMLNS}><sheetData>{sheet_data}</sheetData></worksheet>"
        )
        sheet_elements.append(f'<sheet name="{name}" r:id="rId{len(rels)}"/>')
        rels.append(("worksheet", part))
    if shared:
        parts["sharedStrings.xml"] = (
            f"<sst {_MAIN_XMLNS}>{''.join(shared_strings)}</sst>"
        )
        rels.append(("sharedStrings", "sharedStrings.xml"))
    parts["workbook.xml"] = (
        f'<workbook {_MAIN_XMLNS} xmlns:r="{_RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
        f"<sheets>{''.join(sheet_elements)}</sheets></workbook>"
    )
    rel_elements = (
        f'<Relationship Id="rId{n}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{part}"/>'
        for n, (rel_type, part) in enumerate(rels)
    )
    parts["_rels/workbook.xml.rels"] = (
        f"<Relationships>{''.join(rel_elements)}</Relationships>"
    )

    buffer = io.BytesIO()
    with ZipFile(buffer, "w", ZIP_DEFLATED) as archive:
        for name, xml in parts.items():
            archive.writestr(f"xl/{name}", xml)
    return buffer.getvalue()


def export_sheet(*rows):
    return [
        HEADERS,
        *([row.get(name) for name in schemas.EXPORT_CELLS.names] for row in rows),
    ]


def export_workbook(*rows, **options):
    return workbook({"Sheet1": export_sheet(*rows)}, **options)


def make_malformed_workbooks():
    """Return two malformed workbooks: one with a corrupt LZMA member and one with an out-of-range row number."""
    valid_archive = ZipFile(io.BytesIO(export_workbook(export_row("2024-01-05", 1))))

    def repack(compression, last_row_no):
        buffer = io.BytesIO()
        with ZipFile(buffer, "w", compression) as archive:
            for name in sorted(valid_archive.namelist(), reverse=True):
                archive.writestr(
                    name,
                    valid_archive.read(name).replace(
                        b'<row r="2"', b'<row r="%d"' % last_row_no
                    ),
                )
        return buffer.getvalue()

    lzma_bytes = repack(ZIP_LZMA, 2)
    return [
        lzma_bytes[:70] + b"\xff" * 30 + lzma_bytes[100:],
        repack(ZIP_DEFLATED, 3_000_000_000),
    ]
