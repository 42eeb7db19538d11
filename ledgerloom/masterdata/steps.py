"""Individual steps of the master data job, each run on its full input in `data_dir`.

They expose the job's intermediate results, which helps when debugging an incorrect figure.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions import codes
from ledgerloom.functions.predicates import in_years
from ledgerloom.masterdata import feeds
from ledgerloom.masterdata.layouts import (
    ALL_LAYOUTS,
    CUSTOMERS,
    TARGETS,
    WorkbookLayout,
)
from ledgerloom.operators import conform
from ledgerloom.operators.execution import materialize
from ledgerloom.plans import master_data as plan
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.workbooks import filter_data_rows, unreadable_files
from ledgerloom.warehouse import Warehouse

ROW_KEY = ("file_path", "sheet_row")


def _files(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["workbook_files"]


def _rows(spark: SparkSession, data_dir: str, layout: WorkbookLayout) -> DataFrame:
    """Return the parsed data rows of all readable files of one kind, regardless of watermark."""
    return layout.read(feeds.read_feeds(_files(spark, data_dir), [layout]))


def path_basename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's file name. Names repeat across folders, so watermarks are keyed by full path."""
    return _files(spark, data_dir).select(
        "file_path", codes.path_basename("file_path").alias("file_name")
    )


def union_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's distinct watermarks, including the default for files never loaded."""
    watermarks = f"explode(array_union(coalesce(array_compact(load_marks), array()), array({feeds.DEFAULT_WATERMARK}))) AS mark"
    return _files(spark, data_dir).selectExpr("file_path", watermarks)


def latest_mark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each workbook's latest watermark and whether the file has changed since."""
    watermarked = feeds.with_last_watermark(_files(spark, data_dir))
    return watermarked.select(
        "file_path", "last_mark", feeds.is_changed().alias("is_changed")
    )


def advance_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run a refresh and return the load state: the new watermark of each file whose feed was loaded."""
    warehouse = Warehouse.scratch(spark, data_dir)
    plan.refresh(warehouse, DEFAULT_SETTINGS)
    return warehouse["load_state"].read()


def drop_blank_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of all readable workbooks, with the non-blank first cell that identifies them as data."""
    sheet_rows = feeds.read_feeds(_files(spark, data_dir), ALL_LAYOUTS)
    return filter_data_rows(sheet_rows).selectExpr(
        *ROW_KEY, "feed_kind", "cells[0] AS first_cell"
    )


def bind_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of all readable customer workbooks, with columns mapped by position and in schema order."""
    return _rows(spark, data_dir, CUSTOMERS).select(*ROW_KEY, *CUSTOMERS.schema.names)


def missing_to_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing customer records with empty strings converted to null, as in a workbook load."""
    return conform.missing_to_null(Inputs(spark, data_dir)["customer_master"])


def filter_scope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the existing targets that are in scope of a workbook feed and would be replaced by its load."""
    inputs = Inputs(spark, data_dir)
    scopes = (
        feeds.select_feed_files(inputs["workbook_files"], [TARGETS])
        .select(*feeds.FEED_COLUMNS)
        .distinct()
    )
    return inputs["sales_targets"].join(
        materialize(scopes), TARGETS.in_scope(DEFAULT_SETTINGS.target_years), "semi"
    )


def union_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the existing targets with those of all readable workbooks. Existing rows have a null `file_path`."""
    uploaded = _rows(spark, data_dir, TARGETS).select(*TARGETS.schema.names, *ROW_KEY)
    return conform.union_batches(Inputs(spark, data_dir)["sales_targets"], uploaded)


def _build_replacement_rows(warehouse: Warehouse, layout: WorkbookLayout) -> DataFrame:
    """Return the rows of all feeds of one kind. Unreadable files are reported and their feeds keep existing rows."""
    sheet_rows = materialize(
        feeds.read_feeds(warehouse.inputs["workbook_files"], [layout])
    )
    warehouse["unreadable_files"].overwrite(unreadable_files(sheet_rows))
    failed_feeds = materialize(
        sheet_rows.filter("damage IS NOT NULL")
        .select("feed", *feeds.FEED_COLUMNS)
        .distinct()
    )
    retained = (
        warehouse[layout.table]
        .read()
        .join(failed_feeds, layout.in_scope(DEFAULT_SETTINGS.target_years), "semi")
    )
    return conform.union_batches(
        retained, layout.read(sheet_rows).join(failed_feeds, "feed", "anti")
    )


def replace_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite the current year's targets from the workbooks and return the table. Failed feeds keep their rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    in_current_year = in_years("period_date", [DEFAULT_SETTINGS.run_date.year])
    warehouse[TARGETS.table].replace_where(
        _build_replacement_rows(warehouse, TARGETS).filter(in_current_year),
        in_current_year,
    )
    return warehouse[TARGETS.table].read().drop("loaded_by")


def truncate_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully reload the customer master from the workbooks and return the table. Failed feeds keep their rows."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse[CUSTOMERS.table].overwrite(_build_replacement_rows(warehouse, CUSTOMERS))
    return warehouse[CUSTOMERS.table].read().drop("loaded_by")
