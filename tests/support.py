"""Helpers for building small test inputs and comparing results."""

import json
import math
from collections import Counter
from collections.abc import Iterable, Mapping
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    StructType,
    TimestampNTZType,
)
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom.sinks.table import Table
from ledgerloom.sources.inputs import SCHEMAS

day = date.fromisoformat
parse_timestamp = datetime.fromisoformat


def _coerce_value(value, data_type: DataType):
    """Coerce a value to `data_type`, so tests can write dates, timestamps and decimals as strings or plain numbers."""
    if value is None:
        return None
    if isinstance(data_type, ArrayType):
        return [_coerce_value(element, data_type.elementType) for element in value]
    parsers = {DateType: day, TimestampNTZType: parse_timestamp, DecimalType: Decimal}
    return parsers[type(data_type)](str(value)) if type(data_type) in parsers else value


def make_arrow_table(schema: StructType, rows: Iterable[Mapping]) -> pa.Table:
    rows = [
        {
            name: _coerce_value(value, schema[name].dataType)
            for name, value in row.items()
        }
        for row in rows
    ]
    return pa.Table.from_pylist(rows, to_arrow_schema(schema))


def make_df(spark: SparkSession, schema: StructType, *rows: Mapping) -> DataFrame:
    """Create a DataFrame with the given schema. Columns missing from a row are null."""
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def add_input_file(input_dir: Path | str, table: str, rows: Iterable[Mapping]) -> None:
    """Append the rows to an input table as a new Parquet file."""
    table_dir = Path(input_dir) / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        make_arrow_table(SCHEMAS[table], rows),
        table_dir / f"{len(list(table_dir.iterdir())):04d}.parquet",
    )


def write_inputs(input_dir: Path, tables: Mapping[str, Iterable[Mapping]]) -> str:
    for table in SCHEMAS:
        add_input_file(input_dir, table, tables.get(table, ()))
    return str(input_dir)


def read_input(input_dir: Path | str, table: str) -> list[dict]:
    return pq.read_table(Path(input_dir) / f"{table}.parquet").to_pylist()


def make_page(
    page_id: int,
    feed: str,
    request_date: str,
    content: list[dict] | str,
    fetched_at: str = "2024-02-10",
    **overrides,
) -> dict:
    """Build an `erp_pages` row. `content` is a list of records, or a raw payload string that is stored verbatim."""
    if not isinstance(content, str):
        content = json.dumps(
            {"ERP_DATA": {"DATA": content}} if feed == "gl" else {"DATA": content}
        )
    request = {
        "feed": feed,
        "date_from": request_date,
        "date_to": request_date,
        "fetched_at": fetched_at,
    }
    return {"page_id": page_id, "payload": content, **request, **overrides}


def to_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect the rows into a multiset of tuples, or of values if a single column is given."""
    rows = (df.select(*columns) if columns else df).collect()
    return Counter(row[0] if len(columns) == 1 else tuple(row) for row in rows)


def run_duckdb_query(input_dir: Path | str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the input tables and return its column names and rows."""
    with duckdb.connect() as connection:
        for table in SCHEMAS:
            path = Path(input_dir) / f"{table}.parquet"
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
        result = connection.sql(sql)
        return result.columns, result.fetchall()


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal as multisets. Doubles use a tolerance; all other types, including decimals, must match exactly."""

    def sort_key(row: tuple) -> tuple:
        exact_values = [
            (1, value)
            for value in row
            if value is not None and not isinstance(value, float)
        ]
        return (
            [value is None for value in row],
            exact_values,
            [value for value in row if isinstance(value, float)],
        )

    def values_match(actual_value, expected_value) -> bool:
        if isinstance(actual_value, float) and isinstance(expected_value, float):
            return math.isclose(
                actual_value, expected_value, rel_tol=1e-9, abs_tol=1e-6
            )
        return actual_value == expected_value

    actual = sorted(map(tuple, actual), key=sort_key)
    expected = sorted(map(tuple, expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


@contextmanager
def configured(spark: SparkSession, conf: Mapping[str, str]):
    """Temporarily set Spark session configs, restoring the previous values on exit."""
    previous_conf = {key: spark.conf.get(key, None) for key in conf}
    for key, value in conf.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


class SimulatedCrash(Exception):
    """Raised to simulate a killed job."""


@contextmanager
def crash_on_commit(table: str, committed: bool = False):
    """Raise `SimulatedCrash` just before any commit to the named table, or just after it if `committed` is true."""
    original_commit = Table._commit

    def commit_or_crash(self, *args, **kwargs):
        should_crash = self.location.endswith(f"/{table}")
        if committed or not should_crash:
            original_commit(self, *args, **kwargs)
        if should_crash:
            raise SimulatedCrash(table)

    with mock.patch.object(Table, "_commit", commit_or_crash):
        yield
