"""Check that every query runs on empty inputs, as in a new installation, and matches its SQL definition if any."""

import pytest

from ledgerloom import catalog
from tests.support import assert_same_rows, run_duckdb_query, write_inputs

DEFINITIONS = catalog.load_sql_definitions()


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    return write_inputs(tmp_path_factory.mktemp("empty"), {})


@pytest.mark.parametrize("name", catalog.queries())
def test_query_on_empty_tables(query_result, empty_dir, name):
    _, rows = query_result(name, empty_dir)
    if name in DEFINITIONS:
        assert_same_rows(rows, run_duckdb_query(empty_dir, DEFINITIONS[name])[1])
    elif name == "warehouse_refresh":
        assert {(row.row_count, row.control_total) for row in rows} == {(0, 0)}
    else:
        assert rows == []
