"""Export of ledger lines in the positional layout of the downstream warehouse."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.sinks import delimited

# The layout has 31 positional fields (slots). Reserved slots stay empty; ledger columns fill the rest in order.
SLOT_COUNT = 31
RESERVED_SLOTS = (5, 7, 11, 12, 14, 15, 17, 22, 23, 24, 25)


def slot_layout() -> list[str | None]:
    """Return the ledger column name for each slot, or None for reserved slots."""
    col_names = iter(schemas.GL_LINES.names)
    return [
        None if slot in RESERVED_SLOTS else next(col_names)
        for slot in range(1, SLOT_COUNT + 1)
    ]


def write_export(lines: DataFrame, output_dir: str) -> None:
    """Write `lines` to a new directory, ready for bulk loading."""
    delimited.write_slots(lines, slot_layout(), output_dir)


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read an export as a bulk loader would, with one column per slot."""
    return delimited.read_slots(spark, export_dir, delimited.slot_schema(SLOT_COUNT))
