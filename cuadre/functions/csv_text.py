"""Parse CSV text stored in a string column.

Spark's CSV reader cannot number records, drops empty lines and alters line breaks inside cells. All three
matter for manually maintained sheets. The patterns use possessive quantifiers, so they run in linear time.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_CELL = r'(?:"(?:[^"]++|"")*+")?+[^,\r\n]*+'
CELL_AND_COMMA = rf"\G({_CELL}),"
RECORD = rf"\G(?!\z)({_CELL}(?:,{_CELL})*+)(?:\r\n|\n|\r|\z)"


def records(text: Column) -> Column:
    """Split CSV text into records, preserving order. Quoted cells may span lines; empty lines count as records."""
    return F.regexp_extract_all(text, F.lit(RECORD), 1)


def cells(record: Column) -> Column:
    """Split a record into unquoted cell values. Empty cells become null."""
    raw_cells = F.regexp_extract_all(
        F.concat(record, F.lit(",")), F.lit(CELL_AND_COMMA), 1
    )
    return F.transform(raw_cells, _unquote_cell)


def _unquote_cell(cell: Column) -> Column:
    unquoted = F.replace(
        F.substring(cell, 2, F.length(cell) - 2), F.lit('""'), F.lit('"')
    )
    is_quoted = cell.startswith('"') & cell.endswith('"')
    return F.when(cell.isin("", '""'), None).when(is_quoted, unquoted).otherwise(cell)
