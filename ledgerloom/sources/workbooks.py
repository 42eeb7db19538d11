"""Read workbooks in parallel. Each file is decoded once, by a single task."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, posexplode
from pyspark.sql.types import StructType
from pyspark.sql.pandas.types import to_arrow_schema

from ledgerloom import schemas
from ledgerloom.folders import escape_glob
from ledgerloom.operators.conform import align_to_schema, union_batches
from ledgerloom.settings import FeedFolder
from ledgerloom.sources import xlsx

# Serialize the decoder with the task so that executors do not need this package installed.
cloudpickle.register_pickle_by_value(xlsx)

# Positional tab selectors. Tab names cannot contain brackets, so these never collide with a real name.
FIRST_TAB = "[first]"
LAST_TAB = "[last]"
EVERY_TAB = "[every]"

SHEET_ROWS = schemas.columns(
    sheet_number=schemas.INT,
    sheet_name=schemas.TEXT,
    sheet_row=schemas.INT,
    cells=schemas.CODES,
    damage=schemas.TEXT,
)


def scan_workbook_files(
    spark: SparkSession, folders: Sequence[FeedFolder]
) -> DataFrame:
    """Scan `folders` recursively for xlsx files and return a `workbook_files` table. Contents are read lazily."""
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="[!~]*.xlsx", recursiveFileLookup=True
    )
    listings = [
        reader.load(escape_glob(folder.path)).select(
            col("path").alias("file_path"),
            *(
                lit(getattr(folder, name)).alias(name)
                for name in schemas.WORKBOOK_FILES.names[1:5]
            ),
            expr(
                "convert_timezone('UTC', CAST(modificationTime AS TIMESTAMP_NTZ)) AS modified_at"
            ),
            col("content").alias("file_bytes"),
        )
        for folder in folders
    ]
    return align_to_schema(union_batches(*listings), schemas.WORKBOOK_FILES)


def read_sheets(files: DataFrame) -> DataFrame:
    """Decode the selected `tab` from each file's `file_bytes`, passing the other columns through.

    A readable file produces one row per non-empty sheet row, including the header, with its `cells`
    indexed by position. A file that is not a valid workbook or lacks the tab produces a single row with
    the error message in `damage` and no sheet data.
    """
    passthrough_fields = [
        field for field in files.schema if field.name not in ("tab", "file_bytes")
    ]
    passthrough_names = [field.name for field in passthrough_fields]
    row_type = pa.struct(to_arrow_schema(SHEET_ROWS))

    def parse_workbook(content: bytes, tab_selector: str) -> list[tuple]:
        try:
            workbook = xlsx.Workbook(content)
            tabs = [
                (number, name, part)
                for number, (name, part) in enumerate(workbook.tabs, start=1)
            ]
            tabs_by_selector = {
                FIRST_TAB: tabs[:1],
                LAST_TAB: tabs[-1:],
                EVERY_TAB: tabs,
            }
            selected_tabs = tabs_by_selector.get(tab_selector) or [
                tab for tab in tabs if tab[1] == tab_selector
            ]
            if not selected_tabs:
                raise LookupError(f"no tab {tab_selector}")
            return [
                (number, name, *row, None)
                for number, name, part in selected_tabs
                for row in workbook.rows(part)
            ]
        except xlsx.CORRUPT_FILE_ERRORS as error:
            return [(None, None, None, None, f"{type(error).__name__}: {error}")]

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, tab_selector in enumerate(batch["tab"].to_pylist()):
                rows = pa.array(
                    parse_workbook(batch["file_bytes"][index].as_py(), tab_selector),
                    row_type,
                )
                if len(rows):
                    passthrough = batch.select(passthrough_names).take(
                        pa.repeat(index, len(rows))
                    )
                    yield pa.record_batch(
                        passthrough.columns + rows.flatten(),
                        passthrough_names + row_type.names,
                    )

    return files.mapInArrow(
        decode_batches, schemas.columns(StructType(passthrough_fields), SHEET_ROWS)
    )


def filter_data_rows(sheet_rows: DataFrame) -> DataFrame:
    """Keep the rows below the header whose first cell is not empty. The others are notes and subtotals."""
    return sheet_rows.where("sheet_row > 1 AND get(cells, 0) IS NOT NULL")


def unreadable_files(sheet_rows: DataFrame) -> DataFrame:
    """Return the files that could not be read, with the failure reason."""
    return sheet_rows.where("damage IS NOT NULL").selectExpr(
        "file_path", "feed_kind", "damage AS reason"
    )


def explode_cells(sheet_rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell below the header, with its coordinates and column header."""
    sheet_keys = ["file_path", "sheet_number"]
    headers = sheet_rows.where("sheet_row = 1").selectExpr(
        *sheet_keys, "cells AS header"
    )
    return (
        sheet_rows.where("sheet_row > 1")
        .join(headers, sheet_keys, "left")
        .select("*", posexplode("cells").alias("position", "cell_text"))
        .where("cell_text IS NOT NULL")
        .selectExpr(
            *sheet_keys,
            "sheet_name",
            "sheet_row",
            "position + 1 AS sheet_column",
            "get(header, position) AS header_text",
            "cell_text",
        )
    )
