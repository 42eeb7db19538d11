"""Helpers for conforming DataFrames to a declared schema."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, isnan, lit, when
from pyspark.sql.types import DoubleType, FloatType, StringType, StructType

from ledgerloom.functions.codes import blank_to_null
from ledgerloom.functions.parsing import parse_as_type


def align_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select, order and cast columns to match `schema`, filling missing columns with null."""
    existing_cols = set(df.columns)
    missing_cols = {
        name: lit(None) for name in schema.names if name not in existing_cols
    }
    return (df.withColumns(missing_cols) if missing_cols else df).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimiser can prune from unions and joins."""
    null_exprs = (
        f"CAST(NULL AS {field.dataType.simpleString()}) AS `{field.name}`"
        for field in schema
    )
    return spark.sql(f"SELECT {', '.join(null_exprs)} WHERE false")


def map_cells_to_columns(
    array_col: str, column_names: Sequence[str]
) -> dict[str, Column]:
    """Map array elements to named columns by position. Extra elements are dropped and missing ones are null."""
    return {
        name: expr(f"get(`{array_col}`, {position})")
        for position, name in enumerate(column_names)
    }


def parse_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Parse string columns to the types declared in `schema`. Unparseable values become null."""
    non_string_fields = [
        field for field in schema if not isinstance(field.dataType, StringType)
    ]
    return df.withColumns(
        {
            field.name: parse_as_type(field.name, field.dataType)
            for field in non_string_fields
        }
    )


def missing_to_null(df: DataFrame) -> DataFrame:
    """Normalise missing values by converting empty strings and NaN to null in every column."""
    cleaned_cols = {}
    for field in df.schema:
        if isinstance(field.dataType, StringType):
            cleaned_cols[field.name] = blank_to_null(field.name)
        elif isinstance(field.dataType, (FloatType, DoubleType)):
            cleaned_cols[field.name] = when(~isnan(field.name), col(field.name))
    return df.withColumns(cleaned_cols)


def union_batches(*batches: DataFrame) -> DataFrame:
    """Union the batches by column name, keeping duplicates and filling missing columns with null."""
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), batches
    )
