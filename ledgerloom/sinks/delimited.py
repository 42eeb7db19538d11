r"""Delimited text files for database bulk loaders, which map fields to columns by position.

The format is the default of common bulk loaders: one line per row, tab-separated fields, `\N` for
null, and backslash escapes for backslashes, tabs and line breaks. Unlike quoted CSV, it distinguishes
null from the empty string, and large files are splittable at any line.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, lit, split
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.functions.codes import sql_literal

DELIMITER = "\t"
NULL_MARKER = r"\N"
ESCAPES = {"\\": r"\\", "\t": r"\t", "\n": r"\n", "\r": r"\r"}


def slot_schema(num_slots: int) -> StructType:
    """Build a schema of `num_slots` string columns named `slot_01`, `slot_02`, ..."""
    return schemas.columns(
        **{f"slot_{number:02d}": schemas.TEXT for number in range(1, num_slots + 1)}
    )


def write_slots(df: DataFrame, layout: Sequence[str | None], path: str) -> None:
    """Write `df` to a new directory, without a header. `layout` lists each position's column; None writes null."""
    fields = [_escape_column(name) if name else lit(NULL_MARKER) for name in layout]
    df.select(concat_ws(DELIMITER, *fields)).write.text(path)


def read_slots(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by `write_slots`, mapping fields by position to the string columns of `schema`."""
    lines = spark.read.text(path, lineSep="\n").select(
        split("value", DELIMITER).alias("fields")
    )
    return lines.select(
        *(
            _unescape_field(f"fields[{index}]").alias(name)
            for index, name in enumerate(schema.names)
        )
    )


def _escape_column(name: str) -> Column:
    expr = f"CAST(`{name}` AS STRING)"
    for character, escape in ESCAPES.items():
        expr = f"replace({expr}, {sql_literal(character)}, {sql_literal(escape)})"
    return F.expr(f"coalesce({expr}, {sql_literal(NULL_MARKER)})")


def _unescape_field(field: str) -> Column:
    # Split on escaped backslashes first so that `\\n` is not unescaped to a line break.
    backslash, piece_expr = sql_literal("\\"), "piece"
    for character in "\t\n\r":
        piece_expr = f"replace({piece_expr}, {sql_literal(ESCAPES[character])}, {sql_literal(character)})"
    unescaped = rf"array_join(transform(split({field}, r'\\{{2}}'), piece -> {piece_expr}), {backslash})"
    return F.expr(
        f"CASE WHEN NOT contains({field}, {backslash}) THEN {field} "
        f"WHEN {field} != {sql_literal(NULL_MARKER)} THEN {unescaped} END"
    )
