"""Tests that every query with a reference SQL definition returns exactly the same rows as that SQL."""

import pytest

from cuadre.queries import all_queries, sql_definitions
from tests.support.compare import assert_same_rows, run_reference_sql

QUERIES = all_queries()


@pytest.mark.parametrize("name", sorted(QUERIES.keys() & sql_definitions().keys()))
def test_query_matches_reference_sql(spark, snapshot, name):
    expected = run_reference_sql(name, snapshot)
    actual = QUERIES[name](spark, snapshot).toArrow()
    assert expected.num_rows > 0
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_returns_no_rows_for_empty_tables(spark, empty_snapshot, name):
    assert QUERIES[name](spark, empty_snapshot).collect() == []
