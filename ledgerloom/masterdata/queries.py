"""Predefined master data queries. Each reads the tables in `data_dir`; loads write to a scratch warehouse."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerloom.billing.mart import CUSTOMER_MASTER_KEY
from ledgerloom.masterdata import feeds
from ledgerloom.masterdata.layouts import (
    ALL_LAYOUTS,
    CUSTOMERS,
    MATERIALS,
    TARGETS,
    WorkbookLayout,
)
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.execution import materialize, spread
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources import workbooks
from ledgerloom.sources.inputs import Inputs
from ledgerloom.warehouse import Warehouse


def changed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the workbooks modified after their watermark."""
    return feeds.changed_files(Inputs(spark, data_dir)["workbook_files"])


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every non-empty workbook cell with its coordinates, and quarantine corrupt files."""
    warehouse = Warehouse.scratch(spark, data_dir)
    files = spread(
        warehouse.inputs["workbook_files"].select(
            "file_path", "feed_kind", "file_bytes"
        ),
        "file_path",
    )
    sheet_rows = materialize(
        workbooks.read_sheets(files.withColumn("tab", lit(workbooks.EVERY_TAB)))
    )
    warehouse["unreadable_files"].overwrite(workbooks.unreadable_files(sheet_rows))
    return workbooks.explode_cells(sheet_rows)


def workbook_scope_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the target and customer workbook rows that fall outside their feed's scope."""
    layouts = (TARGETS, CUSTOMERS)
    sheet_rows = materialize(
        feeds.read_feeds(Inputs(spark, data_dir)["workbook_files"], layouts)
    )
    return union_batches(
        *(
            layout.scope_violations(sheet_rows, DEFAULT_SETTINGS.target_years)
            for layout in layouts
        )
    )


def customer_master_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer records that loading the changed workbooks would add, remove or change."""
    inputs = Inputs(spark, data_dir)
    customers = inputs["customer_master"]
    poll = feeds.Poll.take(inputs["workbook_files"], [CUSTOMERS])
    retained = customers.join(
        poll.loading(CUSTOMERS),
        CUSTOMERS.in_scope(DEFAULT_SETTINGS.target_years),
        "anti",
    )
    return feeds.diff_snapshots(
        customers,
        retained.unionByName(poll.new_rows(CUSTOMERS).drop("loaded_by")),
        CUSTOMER_MASTER_KEY,
    )
