"""Test that each query with a SQL definition returns the same rows as that SQL run in DuckDB."""

import pytest

from ledgerloom import catalog
from tests.support import assert_same_rows, run_duckdb_query

DEFINITIONS = catalog.load_sql_definitions()


@pytest.mark.parametrize("name", DEFINITIONS)
def test_query_matches_sql_definition(query_result, any_dir, name):
    columns, rows = query_result(name, any_dir)
    expected_columns, expected_rows = run_duckdb_query(any_dir, DEFINITIONS[name])
    assert expected_rows, "an empty result proves nothing"
    assert columns == expected_columns
    assert_same_rows(rows, expected_rows)
