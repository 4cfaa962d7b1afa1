"""Compare results as multisets of rows."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from cuadre.queries import sql_definitions
from cuadre.sources.snapshot import SNAPSHOT_TABLES


def collect_rows(result, *columns):
    """Convert a DataFrame, Arrow table or iterable of rows to a list of tuples, preserving order."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(
            zip(*(result[name].to_pylist() for name in columns or result.column_names))
        )
    return [
        tuple(row.values()) if isinstance(row, dict) else tuple(row) for row in result
    ]


def assert_same_rows(actual, expected):
    actual, expected = (
        sorted(collect_rows(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} is not {expected_row}"
    assert len(actual) == len(expected)


def _sort_key(row):
    return [
        (
            (0, 0)
            if value is None
            else (1, round(value, 7) if isinstance(value, float) else value)
        )
        for value in row
    ]


def _values_equal(actual, expected):
    if isinstance(actual, float) and expected is not None:
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def run_reference_sql(name, snapshot, **table_overrides):
    """Run the SQL definition ``name`` on a snapshot in DuckDB, optionally overriding some of its tables."""
    with duckdb.connect() as connection:
        for table in SNAPSHOT_TABLES:
            if table in table_overrides:
                connection.register(table, table_overrides[table])
            else:
                connection.read_parquet(
                    str(Path(snapshot) / f"{table}.parquet")
                ).create_view(table)
        return connection.sql(sql_definitions()[name]).to_arrow_table()
