"""Distributed reader for uploaded workbooks.

Compressed sheets are not splittable, so the scan is parallelised across files. XLSX limits a sheet to
about a million rows, which bounds memory use per task. Python only extracts the cell values; date
parsing, validation and cleaning run downstream in Spark.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cuadre import schemas
from cuadre.functions.text import NULL_MARKERS
from cuadre.operators.validation import is_workbook_name
from cuadre.runtime import register_pickle_by_value
from cuadre.schemas import EXPORT_HEADERS
from cuadre.sources.xlsx import Cell, CellBlock, Workbook, cell_text

register_pickle_by_value(__name__)

EXPORT_SHEET = "Sheet1"

DECODED_SCHEMA = schemas.concat_schemas(
    schemas.FILE_METADATA,
    schemas.schema(fault=schemas.STRING, row_no=schemas.INT),
    schemas.EXPORT_CELLS,
)

_IS_AMOUNT = np.array(
    [data_type == schemas.DOUBLE for *_, data_type in schemas.EXPORT_COLUMNS]
)
_NULL_VALUES = frozenset(NULL_MARKERS)
_ARROW_ROW_SCHEMA = to_arrow_schema(
    schemas.concat_schemas(schemas.schema(row_no=schemas.INT), schemas.EXPORT_CELLS)
)


def decode_workbooks(uploads: DataFrame, sheet: str = EXPORT_SHEET) -> DataFrame:
    """Decode each uploaded file into export rows tagged with the file's metadata.

    A file with no rows emits one placeholder row with a null ``row_no``, so every file appears in the output.
    Its ``fault`` is ``ignored`` (not a book's .xlsx), ``unreadable``, ``no_sheet``, ``no_header`` or
    ``bad_amount``, or null if the sheet just has no data rows. A corrupt file never fails the task.
    """
    arrow_schema = to_arrow_schema(DECODED_SCHEMA)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        placeholder_batch = pa.RecordBatch.from_pylist([{}], _ARROW_ROW_SCHEMA)
        for batch in batches:
            for *metadata, content in zip(*batch.columns):
                error, row_batches = _read_export(content.as_py(), sheet)
                for rows in row_batches or [placeholder_batch]:
                    file_columns = [
                        pa.repeat(value, len(rows))
                        for value in (*metadata, pa.scalar(error, pa.string()))
                    ]
                    yield pa.record_batch(
                        file_columns + rows.columns, schema=arrow_schema
                    )

    content = F.when(
        is_workbook_name() & F.col("libro_id").isNotNull(), F.col("file_bytes")
    ).alias("content")
    return uploads.select(*schemas.FILE_METADATA.names, content).mapInArrow(
        decode_batches, DECODED_SCHEMA
    )


def read_workbooks(uploads: DataFrame, sheet: str = EXPORT_SHEET) -> DataFrame:
    """Return typed, uncleaned rows from the readable workbooks; ``row_no`` is the row number in the sheet."""
    rows = decode_workbooks(uploads, sheet).where(F.col("row_no").isNotNull())
    return rows.select("file_id", "libro_id", "row_no", *schemas.EXPORT_CELLS.names)


def _read_export(
    content: bytes | None, sheet: str
) -> tuple[str | None, list[pa.RecordBatch]]:
    """Parse one file, returning ``(None, batches)`` on success or ``(error, [])`` otherwise."""
    if content is None:
        return "ignored", []
    try:
        workbook = Workbook(content)
        return (
            _parse_export_rows(workbook.blocks(sheet))
            if sheet in workbook.sheets
            else ("no_sheet", [])
        )
    except Exception:
        return "unreadable", []


def _parse_export_rows(
    blocks: Iterable[tuple[np.ndarray, CellBlock]],
) -> tuple[str | None, list[pa.RecordBatch]]:
    """Parse a sheet's blocks, buffering the rows as Arrow batches to save memory.

    The sheet is always read to the end, because corruption anywhere takes precedence over other errors.
    """
    error = "no_header"
    column_indices = []
    batches = []
    for row_numbers, cells in blocks:
        if row_numbers[0] == 1:
            headers = zip(cells.columns[cells.rows == 0].tolist(), cells.codes)
            column_indices = _locate_headers(
                {column: cells.values[code] for column, code in headers}
            )
            error = "no_header" if None in column_indices else None
        if error:
            continue
        if (batch := _to_record_batch(row_numbers, cells, column_indices)) is None:
            error = "bad_amount"
        elif batch.num_rows:
            batches.append(batch)
    return error, [] if error else batches


def _locate_headers(header_row: dict[int, Cell]) -> list[int | None]:
    """Return the column index of each export header. Duplicate headers are matched in order of occurrence."""
    columns_by_header = defaultdict(list)
    for column, header in sorted(header_row.items()):
        columns_by_header[header].append(column)
    return [
        columns_by_header[header].pop(0) if columns_by_header[header] else None
        for header in EXPORT_HEADERS
    ]


def _to_record_batch(
    row_numbers: np.ndarray, cells: CellBlock, column_indices: list[int]
) -> pa.RecordBatch | None:
    """Convert a block's non-blank data rows to a record batch, or return None if an amount is text.

    Non-amount columns become strings. Each distinct value is converted once, then gathered into columns by index.
    """
    values = np.array([*cells.values, None], object)
    codes = np.full((len(column_indices), len(row_numbers)), len(cells.values))
    field_indices, cell_indices = np.nonzero(
        np.equal.outer(column_indices, cells.columns)
    )
    codes[field_indices, cells.rows[cell_indices]] = cells.codes[cell_indices]
    is_number = np.array([type(value) is float for value in values])
    is_text = np.array(
        [type(value) is str and value not in _NULL_VALUES for value in values]
    )
    is_data_row = (is_text | is_number)[codes].any(axis=0) & (row_numbers > 1)
    codes = codes[:, is_data_row]
    amount_codes = codes[_IS_AMOUNT].ravel()
    text_codes = codes[~_IS_AMOUNT].ravel()
    num_rows = codes.shape[1]
    if is_text[amount_codes].any():
        return None
    amounts = pa.array(
        np.where(is_number, values, 0.0).astype(float)[amount_codes],
        mask=~is_number[amount_codes],
    )
    texts = np.where(is_text, values, None).tolist()
    for code in set(text_codes[is_number[text_codes]].tolist()):
        texts[code] = cell_text(values[code])
    flat_arrays = pa.array(texts, pa.string()).take(text_codes), amounts
    offsets = count(0, num_rows), count(0, num_rows)
    columns = [
        flat_arrays[is_amount].slice(next(offsets[is_amount]), num_rows)
        for is_amount in _IS_AMOUNT.tolist()
    ]
    return pa.RecordBatch.from_arrays(
        [pa.array(row_numbers[is_data_row]), *columns], schema=_ARROW_ROW_SCHEMA
    )
