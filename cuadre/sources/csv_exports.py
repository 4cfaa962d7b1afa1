"""Parse CSV exports using the same rules as workbooks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cuadre import schemas
from cuadre.functions import csv_text
from cuadre.functions.columns import evaluate_once
from cuadre.functions.text import NULL_MARKERS, finite_number

_AMOUNT_POSITIONS = [
    pos
    for pos, field in enumerate(schemas.EXPORT_CELLS)
    if field.dataType == schemas.DOUBLE
]


def read_csv_exports(files: DataFrame) -> DataFrame:
    """Parse each ``csv_text`` into typed rows, keeping the file's other columns first.

    ``record_no`` numbers a file's non-blank rows from 1. A file with a missing header or a non-numeric amount
    produces no rows. These checks apply to whole files, so they run before each file is exploded into
    rows, which avoids a shuffle.
    """
    metadata_cols = [name for name in files.columns if name != "csv_text"]
    rows = (
        files.select(
            *metadata_cols,
            evaluate_once(csv_text.records(F.col("csv_text")), "records"),
        )
        .select("*", evaluate_once(csv_text.cells(F.get("records", 0)), "headers"))
        .select(
            "*", evaluate_once(_find_export_positions(F.col("headers")), "positions")
        )
        .filter(F.forall("positions", F.isnotnull))
        .select(
            *metadata_cols,
            evaluate_once(
                _extract_non_blank_rows(F.col("records"), F.col("positions")), "rows"
            ),
        )
        .filter(~F.exists("rows", _has_bad_amount))
        .select(*metadata_cols, F.posexplode("rows").alias("index", "cells"))
    )
    cells = F.col("cells")
    typed_cols = (
        (finite_number(cells[pos]) if pos in _AMOUNT_POSITIONS else cells[pos]).alias(
            name
        )
        for pos, name in enumerate(schemas.EXPORT_CELLS.names)
    )
    return rows.select(
        *metadata_cols, (F.col("index") + 1).alias("record_no"), *typed_cols
    )


def _find_export_positions(headers: Column) -> Column:
    """Return each export column's position, or null if missing. A duplicate header may have a suffix like ``.1``."""
    indexed_headers = F.transform(
        headers, lambda text, pos: F.struct(text.alias("text"), pos.alias("at"))
    )

    def find_position(header: str, occurrence: int) -> Column:
        position = F.get(
            F.filter(indexed_headers, lambda cell: cell["text"] == header), occurrence
        )["at"]
        return (
            F.coalesce(position, find_position(f"{header}.{occurrence}", 0))
            if occurrence
            else position
        )

    expected = schemas.EXPORT_HEADERS
    return F.array(
        *(
            find_position(header, expected[:index].count(header))
            for index, header in enumerate(expected)
        )
    )


def _extract_non_blank_rows(records: Column, positions: Column) -> Column:
    """Extract the export cells of each record after the header, dropping records where all of them are blank."""

    def select_export_cells(cells: Column) -> Column:
        selected = F.transform(positions, lambda pos: F.get(cells, pos))
        return F.transform(
            selected, lambda cell: F.when(~cell.isin(*NULL_MARKERS), cell)
        )

    data_rows = F.transform(F.slice(records, 2, F.size(records)), csv_text.cells)
    return F.filter(
        F.transform(data_rows, select_export_cells),
        lambda cells: F.exists(cells, F.isnotnull),
    )


def _has_bad_amount(cells: Column) -> Column:
    amounts = F.array(*(cells[pos] for pos in _AMOUNT_POSITIONS))
    return F.exists(
        amounts, lambda cell: cell.isNotNull() & finite_number(cell).isNull()
    )
