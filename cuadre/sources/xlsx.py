"""Parse cell values from an XLSX file (a ZIP archive of XML parts). Runs inside Spark tasks."""

import io
import math
import posixpath
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta
from itertools import batched, chain, groupby, islice
from operator import itemgetter
from xml.etree import ElementTree
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from cuadre.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

Cell = str | float
# A cell's column index (None if unspecified) and value (None if empty).
_PositionedCell = tuple[int | None, Cell | None]
# A row's unparsed row number attribute, or None if absent.
_RawAttribute = str | bytes | None

MAX_ROWS = 1_048_576

# Built-in date and time number formats (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = {*range(14, 23), *range(27, 37), *range(45, 48), *range(50, 59)}
_FORMAT_LITERALS = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER = re.compile(r"_x(?![Dd][89A-Fa-f])([0-9A-Fa-f]{4})_")

_BLOCK_BYTES = 1 << 20
_BLOCK_ROWS = 2_000
_ROW_START = re.compile(
    rb'\s*<row(?: r="([0-9]+)")?((?: (?!r=|xmlns)[\w:]+="[^"<]*")*)>'
)
_CELL_ADDRESS = re.compile(rb'(<c r="[A-Z]+)[0-9]+"')
# Optional empty cells, then a plain number or inline string that needs no unescaping, normalisation or validation.
_SIMPLE_CELL_FRAGMENT = re.compile(
    rb'((?:<c/>)*)<c(?: r="([A-Z]+)")?(?:><v>(-?[0-9]{1,20}(?:\.[0-9]+)?)</v>'
    rb'| t="inlineStr"><is><t(?: xml:space="preserve")?>([^<>&_\x00-\x1f\xef]+)</t></is>)</c>'
)
_NON_UTF8_ENCODING = re.compile(rb"encoding\s*=\s*.(?!utf-8)", re.IGNORECASE)


class _IrregularXmlError(Exception):
    """Raised when a sheet's XML cannot be split into rows and cells on tag boundaries alone."""


@dataclass(frozen=True)
class CellBlock:
    """Non-empty cells of a block of rows, in document order. Each has a row, a column and an index into ``values``."""

    rows: np.ndarray
    columns: np.ndarray
    codes: np.ndarray
    values: list[Cell | None]


def cell_text(cell: Cell) -> str:
    """Format a cell value as a string, omitting the decimal part of whole numbers."""
    if isinstance(cell, str):
        return cell
    return str(int(cell)) if cell.is_integer() else repr(cell)


class Workbook:
    """An in-memory XLSX reader. ``sheets`` holds the sheet names in tab order.

    Corrupt input can make the ZIP reader, its codecs or the XML parser raise almost any exception. This class
    does no storage I/O, so every exception can be attributed to the file's content.
    """

    def __init__(self, content: bytes):
        self._archive = ZipFile(io.BytesIO(content))
        root = self._parse("xl/workbook.xml")
        self._ns = ns = root.tag[: root.tag.find("}") + 1]

        parts_by_id, parts_by_type = {}, {}
        for rel in self._parse("xl/_rels/workbook.xml.rels"):
            part = posixpath.normpath(
                posixpath.join("/xl", rel.attrib["Target"])
            ).lstrip("/")
            parts_by_id[rel.attrib["Id"]] = parts_by_type[
                posixpath.basename(rel.attrib["Type"])
            ] = part
        self.sheets = {
            sheet.attrib["name"]: parts_by_id[rel_id]
            for sheet in root.iter(f"{ns}sheet")
            for attribute, rel_id in sheet.items()
            if attribute.endswith("}id")
        }
        if not self.sheets:
            raise ValueError("the workbook has no sheet")

        self._from_1904 = any(
            node.get("date1904") in ("1", "true")
            for node in root.iter(f"{ns}workbookPr")
        )
        shared_strings = (
            self._parse(parts_by_type["sharedStrings"])
            if "sharedStrings" in parts_by_type
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._date_styles = (
            self._find_date_styles(self._parse(parts_by_type["styles"]))
            if "styles" in parts_by_type
            else set()
        )

    def rows(self, sheet: str) -> Iterator[tuple[int, dict[int, Cell]]]:
        """Yield each non-empty row's number and its cells, keyed by zero-based column index.

        Dates are formatted as ``yyyy-MM-dd HH:mm:ss`` and formulas return their cached value. Empty cells and
        error cells are omitted.
        """
        for row_numbers, cells in self.blocks(sheet):
            encoded_cells = zip(
                row_numbers[cells.rows].tolist(),
                cells.columns.tolist(),
                cells.codes.tolist(),
            )
            for row_number, row in groupby(encoded_cells, itemgetter(0)):
                yield row_number, {
                    column: cells.values[code] for _, column, code in row
                }

    def blocks(self, sheet: str) -> Iterator[tuple[np.ndarray, CellBlock]]:
        """Yield the data of :meth:`rows` in batches: sheet row numbers and a cell block with zero-based row indices."""
        prev_row_number = 0
        for raw_row_numbers, cells in self._all_blocks(self.sheets[sheet]):
            row_numbers = []
            for raw_row_number in raw_row_numbers:
                row_number = (
                    prev_row_number + 1
                    if raw_row_number is None
                    else int(raw_row_number)
                )
                if not prev_row_number < row_number <= MAX_ROWS:
                    raise ValueError(
                        f"row {row_number} is outside the sheet or out of order"
                    )
                row_numbers.append(prev_row_number := row_number)
            yield np.array(row_numbers, np.int32), cells

    def _all_blocks(
        self, part: str
    ) -> Iterator[tuple[Sequence[_RawAttribute], CellBlock]]:
        """Yield blocks from the tag-splitting fast path, resuming with the streaming parser on irregular XML."""
        rows_read = 0
        try:
            for raw_row_numbers, cells in self._regular_blocks(part):
                yield raw_row_numbers, cells
                rows_read += len(raw_row_numbers)
        except (_IrregularXmlError, ElementTree.ParseError, UnicodeDecodeError):
            for rows in batched(
                islice(self._streamed_rows(part), rows_read, None), _BLOCK_ROWS
            ):
                raw_row_numbers, row_cells = zip(*rows)
                yield raw_row_numbers, _build_cell_block(
                    row_cells, np.arange(len(rows)), np.arange(len(rows))
                )

    def _streamed_rows(
        self, part: str
    ) -> Iterator[tuple[_RawAttribute, list[_PositionedCell]]]:
        row_tag = f"{self._ns}row"
        with self._archive.open(part) as stream:
            for _, row in ElementTree.iterparse(stream):
                if row.tag == row_tag:
                    yield row.get("r"), self._placed(row)
                    row.clear()

    def _regular_blocks(
        self, part: str
    ) -> Iterator[tuple[list[_RawAttribute], CellBlock]]:
        with self._archive.open(part) as stream:
            header, tag, remainder = stream.read(_BLOCK_BYTES).partition(b"<sheetData>")
            if (
                not tag
                or b"<!" in header
                or b"<?" in header[4:]
                or _NON_UTF8_ENCODING.search(header)
            ):
                raise _IrregularXmlError
            while True:
                block, end_tag, remainder = (
                    remainder + stream.read(_BLOCK_BYTES)
                ).rpartition(b"</row>")
                if not end_tag:
                    break
                yield self._block_rows(header + tag, block)
            if stream.read(1) or list(
                ElementTree.fromstring(header + tag + remainder).iter(f"{self._ns}row")
            ):
                raise _IrregularXmlError

    def _block_rows(
        self, xml_header: bytes, block: bytes
    ) -> tuple[list[_RawAttribute], CellBlock]:
        """Split a block at cell boundaries and decode only the distinct fragments, since most cells are duplicates.

        Each complex fragment is parsed as a separate row under ``xml_header``, which declares the sheet's namespaces.
        """
        if b"\0" in block or any(
            marker in block and b"<" + marker in block for marker in (b"!", b"?")
        ):
            raise _IrregularXmlError
        normalised_block = _CELL_ADDRESS.sub(rb'\1"', block)
        raw_rows = normalised_block.replace(b"</c>", b"</c>\0").split(b"</row>")
        row_matches = list(map(_ROW_START.match, raw_rows))
        if None in row_matches:
            raise _IrregularXmlError
        row_bodies = pa.array(
            [raw_row[match.end() :] for raw_row, match in zip(raw_rows, row_matches)],
            pa.binary(),
        )
        row_fragments = pc.split_pattern(row_bodies, b"\0")
        encoded = row_fragments.values.dictionary_encode()
        row_attrs = {match[2] for match in row_matches}
        fragments = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        cells_by_xml = self._simple_cells(fragments)
        complex_fragments = [xml for xml in fragments if xml not in cells_by_xml]

        wrapped_rows = [
            *(b"<row>%b</row>" % xml for xml in complex_fragments),
            *(b"<row%b/>" % attrs for attrs in row_attrs),
        ]
        root = ElementTree.fromstring(
            b"".join([xml_header, *wrapped_rows, b"</sheetData></worksheet>"])
        )
        parsed_rows = list(root.iter(f"{self._ns}row"))
        if len(parsed_rows) != len(wrapped_rows) or parsed_rows != list(root[-1]):
            raise _IrregularXmlError
        cells_by_xml.update(zip(complex_fragments, map(self._placed, parsed_rows)))
        codes = encoded.indices.to_numpy()
        row_indices = row_fragments.value_parent_indices().to_numpy()
        return [match[1] for match in row_matches], _build_cell_block(
            [cells_by_xml[xml] for xml in fragments], codes, row_indices
        )

    def _simple_cells(
        self, fragments: Iterable[bytes]
    ) -> dict[bytes, list[_PositionedCell]]:
        cells_by_xml = {}
        default_style_is_date = "0" in self._date_styles
        for match in filter(None, map(_SIMPLE_CELL_FRAGMENT.fullmatch, fragments)):
            empty_tags, column_letters, number, text = match.groups()
            if text or not default_style_is_date:
                cell = column_letters and _column_index(column_letters.decode()), (
                    text.decode() if text else float(number)
                )
                cells_by_xml[match.string] = (
                    [(None, None)] * empty_tags.count(b"<") + [cell]
                    if empty_tags
                    else [cell]
                )
        return cells_by_xml

    def _placed(self, row: ElementTree.Element) -> list[_PositionedCell]:
        cells = []
        for cell in row:
            address, value = cell.get("r"), self._value(cell)
            cells.append(
                (
                    None if address is None else _column_index(address),
                    None if value == "" else value,
                )
            )
        return cells

    def _parse(self, part: str) -> ElementTree.Element:
        return ElementTree.fromstring(self._archive.read(part))

    def _text(self, element: ElementTree.Element) -> str:
        """Extract plain text or concatenated rich text runs, excluding phonetic guides."""
        text = element.findtext(f"{self._ns}t", "")
        for run in element.findall(f"{self._ns}r"):
            text += run.findtext(f"{self._ns}t", "")
        return (
            _ESCAPED_CHARACTER.sub(lambda match: chr(int(match[1], 16)), text)
            if "_x" in text
            else text
        )

    def _find_date_styles(self, styles: ElementTree.Element) -> set[str]:
        is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
        for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
            code = _FORMAT_LITERALS.sub("", custom_format.get("formatCode", ""))
            is_date_format[int(custom_format.attrib["numFmtId"])] = bool(
                re.search("[dmyhs]", code, re.IGNORECASE)
            )
        format_ids = (
            int(style.get("numFmtId", 0))
            for style in styles.iterfind("{*}cellXfs/{*}xf")
        )
        return {
            str(index)
            for index, format_id in enumerate(format_ids)
            if is_date_format.get(format_id)
        }

    def _value(self, cell: ElementTree.Element) -> Cell | None:
        cell_type = cell.get("t", "n")
        if cell_type == "inlineStr":
            return "".join(map(self._text, cell.findall(f"{self._ns}is")))
        raw_value = cell.findtext(f"{self._ns}v")
        if not raw_value or cell_type == "e":
            return None
        if cell_type == "s":
            return self._strings[int(raw_value)]
        if cell_type == "b":
            return str(raw_value in ("1", "true"))
        if cell_type == "d":
            timestamp = datetime.fromisoformat(raw_value).replace(tzinfo=None)
            return _format_datetime(
                timestamp.replace(microsecond=0), timestamp.microsecond / 1e6
            )
        if cell_type != "n":
            return raw_value
        if not math.isfinite(number := float(raw_value)):
            return None
        if cell.get("s", "0") not in self._date_styles:
            return number
        # The 1900 date system counts a nonexistent 29 February 1900, which shifts the epoch for all later dates.
        origin = (
            datetime(1904, 1, 1)
            if self._from_1904
            else datetime(1899, 12, 31 if 0 < number < 60 else 30)
        )
        return _format_datetime(origin, number * 86_400)


def _build_cell_block(
    fragments: Sequence[list[_PositionedCell]],
    fragment_codes: np.ndarray,
    row_indices: np.ndarray,
) -> CellBlock:
    """Build a cell block whose n-th fragment is ``fragments[fragment_codes[n]]``, in row ``row_indices[n]``.

    A cell with no explicit column follows the previous cell, or takes column 0 if it is first in its row.
    """
    cells = list(chain.from_iterable(fragments))
    values = [value for _, value in cells]
    fragment_sizes = np.fromiter(map(len, fragments), np.int64)
    cell_counts = fragment_sizes[fragment_codes]
    rows = np.repeat(row_indices, cell_counts)
    positions = np.arange(cell_counts.sum())
    codes = (
        np.repeat(
            fragment_sizes.cumsum()[fragment_codes] - cell_counts.cumsum(), cell_counts
        )
        + positions
    )
    explicit_columns = np.array(
        [-1 if column is None else column for column, _ in cells], np.int64
    )[codes]
    anchor_positions = np.maximum.accumulate(
        positions * ((explicit_columns >= 0) | (np.diff(rows, prepend=-1) > 0))
    )
    columns = (
        np.maximum(explicit_columns[anchor_positions], 0) + positions - anchor_positions
    )
    has_value = np.array([value is not None for value in values], bool)[codes]
    return CellBlock(rows[has_value], columns[has_value], codes[has_value], values)


def _format_datetime(origin: datetime, seconds: float) -> str | None:
    try:
        return (origin + timedelta(seconds=math.floor(seconds + 0.5))).isoformat(" ")
    except OverflowError:
        return None


def _column_index(address: str) -> int:
    index = 0
    for letter in address.rstrip("0123456789"):
        index = index * 26 + ord(letter) - ord("A") + 1
    if not 0 < index <= 16_384:
        raise ValueError(f"{address} is outside the sheet")
    return index - 1
