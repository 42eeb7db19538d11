"""Column expressions for codes and labels."""

import json
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    concat,
    create_map,
    lit,
    ltrim,
    nullif,
    substring_index,
    try_element_at,
)

from ledgerloom.functions import ColumnOrName


def blank_to_null(col: ColumnOrName) -> Column:
    """Replace empty strings with null. Whitespace-only strings are preserved."""
    return nullif(col, lit(""))


def strip_leading_zeros(code: ColumnOrName) -> Column:
    """Strip leading zeros from a code, returning null if the result is empty."""
    return blank_to_null(ltrim(code, lit("0")))


def join_strings(
    separator: str, first_col: ColumnOrName, *other_cols: ColumnOrName
) -> Column:
    """Build a composite key. Unlike `concat_ws`, it is null if any part is null, so parts cannot shift position."""
    separator_col = lit(separator)
    return concat(
        first_col, *(part for col in other_cols for part in (separator_col, col))
    )


def path_basename(path: ColumnOrName) -> Column:
    """Return the substring after the last slash, or the whole path if it has no slash."""
    return substring_index(path, "/", -1)


def map_lookup(
    mapping: Mapping[str, object], key: ColumnOrName, default: object
) -> Column:
    """Look up `key` in a small literal map, falling back to `default`."""
    if not mapping:
        return lit(default)
    map_col = create_map(*(lit(part) for entry in mapping.items() for part in entry))
    return coalesce(try_element_at(map_col, key), lit(default))


def sql_literal(value: str | None) -> str:
    """Format `value` as a SQL literal. Strings with special characters are hex-encoded to avoid escaping issues."""
    if value is None:
        return "CAST(NULL AS STRING)"
    if re.fullmatch(r"[\w .:|=+-]*", value):
        return f"'{value}'"
    return f"CAST(X'{value.encode().hex()}' AS STRING)"


def sql_constant(value: object, data_type: str) -> str:
    """Build SQL for a nested constant. A single JSON string is much faster to plan than a tree of literals."""
    return f"from_json({sql_literal(json.dumps(value, sort_keys=True))}, '{data_type}')"


def sql_in(expression: str, values: Iterable[str | None]) -> str:
    """Build a SQL IN predicate for a string expression. Nulls in `values` are ignored."""
    in_list = ", ".join(sql_literal(value) for value in values if value is not None)
    return f"{expression} IN ({in_list})" if in_list else "false"
