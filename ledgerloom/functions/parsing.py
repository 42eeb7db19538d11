"""Strict parsing of strings into dates and decimals. Invalid values become null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    lit,
    octet_length,
    schema_of_variant,
    substr,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, StringType

from ledgerloom.functions import ColumnOrName, as_column
from ledgerloom.functions.codes import blank_to_null

# Spark's casts also accept `2024-1`, padded strings and exponents, so the format is validated first.
DATE_PATTERN = r"\A(?!0000)\d{4}(-?)\d\d\1\d\d\z"
DECIMAL_PATTERN = r"\A-?\d+(\.\d+)?\z"

# Sentinel values that the source uses for a missing date.
ZERO_DATES = ("0000-00-00", "00000000")

# Prefix for a JSON string that arrived as a number and was quoted only to preserve its precision.
NUMBER_MARKER = "\x01"


def parse_date(col: ColumnOrName) -> Column:
    """Parse a date in `yyyy-MM-dd` or `yyyyMMdd` format, returning null if it is invalid."""
    col = as_column(col)
    hyphenated = concat_ws("-", col.substr(1, 4), col.substr(5, 2), col.substr(7, 2))
    iso_date = when(octet_length(col) == 8, hyphenated).otherwise(col)
    return when(col.rlike(DATE_PATTERN), iso_date.try_cast("date"))


def parse_decimal(col: ColumnOrName, data_type: DecimalType) -> Column:
    """Parse a plain decimal string such as `-1250.5`, rounding half up; null if it overflows `data_type`."""
    col = as_column(col)
    return when(col.rlike(DECIMAL_PATTERN), col.try_cast(data_type.simpleString()))


def parse_json_decimal(value: Column, data_type: DecimalType) -> Column:
    """Parse a JSON value like `parse_decimal`, except that JSON numbers (but not strings) may have an exponent."""
    text = value.cast("string")
    is_number = text.rlike(DECIMAL_PATTERN) | (schema_of_variant(value) == "DOUBLE")
    numeric_text = when(is_number, text).when(
        text.startswith(NUMBER_MARKER), substr(text, lit(2))
    )
    return numeric_text.try_cast(data_type.simpleString())


def parse_as_type(col: ColumnOrName, data_type: DataType) -> Column:
    """Parse a string column as `data_type`. Empty strings become null for every type."""
    if isinstance(data_type, StringType):
        return blank_to_null(col)
    if isinstance(data_type, DateType):
        return parse_date(col)
    if isinstance(data_type, DecimalType):
        return parse_decimal(col, data_type)
    return as_column(col).try_cast(data_type.simpleString())
