"""Test that corpus queries with a SQL definition return the same rows as that SQL does in DuckDB."""

import duckdb
import pytest

from ledgerloom.llm import queries
from tests.support import assert_same_rows


@pytest.mark.parametrize("name", ["nearest_embeddings", "url_verdicts"])
def test_query_matches_sql_definition(spark, samples, name):
    input_dir = samples / "sf0.01"
    with duckdb.connect() as connection:
        for table in ("embeddings", "pages"):
            connection.read_parquet(str(input_dir / f"{table}.parquet")).create_view(
                table
            )
        expected = connection.sql(queries.sql_definition(name))
        actual_df = getattr(queries, name)(spark, str(input_dir))
        assert actual_df.columns == expected.columns
        assert_same_rows(actual_df.collect(), expected.fetchall())
