"""Shared fixtures for the Spark session and test data."""

import os
from concurrent.futures import Future, ThreadPoolExecutor
from functools import cache
from pathlib import Path

import pytest

from ledgerloom import Inputs, Warehouse, build_session, catalog
from tests.odd_tables import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    scratch_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(scratch_dir / "checkpoints"),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    """Return a directory of small edge-case tables with nulls, duplicates and boundary values."""
    return write_inputs(
        tmp_path_factory.mktemp("odd"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session", params=["sample", "odd"])
def any_dir(request, samples, odd_dir) -> str:
    """Parametrize a test over the sample tables and the edge-case tables."""
    return odd_dir if request.param == "odd" else str(samples / "sf0.01")


@pytest.fixture(scope="module")
def query_result(request, spark):
    """Return a function that gets the columns and rows of query `name` for an input directory.

    Scheduling overhead dominates small queries, so the first call for a directory runs all the queries
    of the module's selected tests concurrently and caches the results.
    """
    queries = catalog.queries()
    query_names = {
        test.callspec.params["name"]
        for test in request.session.items
        if test.module is request.module
    }

    def run_query(name: str, input_dir: str) -> tuple[list[str], list]:
        df = queries[name](spark, input_dir)
        return df.columns, df.collect()

    @cache
    def run_all_queries(input_dir: str) -> dict[str, Future]:
        with ThreadPoolExecutor(6) as pool:
            return {
                name: pool.submit(run_query, name, input_dir)
                for name in sorted(query_names)
            }

    return lambda name, input_dir: run_all_queries(input_dir)[name].result()


@pytest.fixture
def data_dir(tmp_path):
    """Return a factory that writes the given input tables, leaves the rest empty, and returns their directory."""
    return lambda **tables: write_inputs(tmp_path / "inputs", tables)


@pytest.fixture
def warehouse_of(spark, data_dir, tmp_path):
    """Return a factory that creates a warehouse from the given input rows."""
    return lambda **tables: Warehouse(
        Inputs(spark, data_dir(**tables)), str(tmp_path / "warehouse")
    )
