"""Individual steps of the extract loads, each run on its full input in `data_dir`.

They expose the intermediate results of a load, which helps when debugging an incorrect figure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, size
from pyspark.sql.types import DateType, DecimalType, StructField

from ledgerloom.extracts.reload import fresh_lines, reload_days
from ledgerloom.operators.balances import debit_credit_aggregates
from ledgerloom.operators.execution import spread
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources import payloads
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.payloads import BILLING, BILLING_RANGE, GL, STATEMENT, Feed
from ledgerloom.warehouse import Warehouse

RECORD_KEY = ("page_id", "record_number")


def _pages(spark: SparkSession, data_dir: str, *feeds: Feed) -> DataFrame:
    return spread(
        payloads.filter_feed_pages(Inputs(spark, data_dir)["erp_pages"], *feeds),
        "page_id",
    )


def _select_raw_and_typed(
    spark: SparkSession, data_dir: str, feed: Feed, fields: list[StructField]
) -> DataFrame:
    """Return one row per record, with each field's raw text in `<name>_sent` and typed value in `<name>`."""
    records = payloads.extract_raw_records(_pages(spark, data_dir, feed), feed, fields)
    raw_cols = (
        payloads.get_raw_value(field).cast("string").alias(f"{field.name}_sent")
        for field in fields
    )
    return records.select(
        *RECORD_KEY,
        *raw_cols,
        *(payloads.get_typed_value(feed, field).alias(field.name) for field in fields),
    )


def unwrap_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode the JSON envelope of each well-formed page into one row per record, with its field count."""
    feeds = (GL, BILLING, BILLING_RANGE, STATEMENT)
    records = payloads.explode_records(
        _pages(spark, data_dir, *feeds), feeds, "map<string,string>"
    )
    return records.select(*RECORD_KEY, "feed", size("record").alias("field_count"))


def align_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align ledger records to the ledger schema, dropping unknown fields and filling missing ones with null."""
    return payloads.extract_typed_records(
        _pages(spark, data_dir, GL), GL, keep=RECORD_KEY
    )


def strip_leading_zeros(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer and profit centre of each ledger record, both raw and without leading zeros."""
    return _select_raw_and_typed(
        spark, data_dir, GL, [GL.schema[name] for name in GL.padded_codes]
    )


def clean_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw and parsed dates of each ledger record. Zero and invalid dates become null."""
    date_fields = [field for field in GL.schema if isinstance(field.dataType, DateType)]
    return _select_raw_and_typed(spark, data_dir, GL, date_fields)


def cast_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast billing amounts, quantities and rates to exact decimals. Unparseable values become null."""
    fields = [
        field for field in BILLING.schema if isinstance(field.dataType, DecimalType)
    ]
    feeds = (BILLING, BILLING_RANGE)
    daily_records, range_records = (
        payloads.extract_raw_records(_pages(spark, data_dir, feed), feed, fields)
        for feed in feeds
    )
    records = daily_records.unionByName(range_records)
    return records.select(
        *RECORD_KEY,
        *(
            payloads.get_typed_value(BILLING, field).alias(field.name)
            for field in fields
        ),
    )


def replace_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after overwriting every day with a valid extract, including days before the lookback."""
    warehouse = Warehouse.scratch(spark, data_dir)
    warehouse["gl_lines"].replace_partitions(
        *fresh_lines(warehouse.inputs["erp_pages"], GL)
    )
    return warehouse["gl_lines"].read()


def replace_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger after overwriting it from the open month onwards. Days without an extract are cleared."""
    warehouse = Warehouse.scratch(spark, data_dir)
    start_date = DEFAULT_SETTINGS.open_month
    lines, _ = fresh_lines(
        warehouse.inputs["erp_pages"].filter(col("date_from") >= start_date), GL
    )
    warehouse["gl_lines"].replace_between(lines, start_date)
    return warehouse["gl_lines"].read()


def restate_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload only the open months, then return the ledger's daily line count and debit and credit totals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    table = warehouse["gl_lines"]
    reload_days(
        warehouse, GL, table, DEFAULT_SETTINGS.open_month, DEFAULT_SETTINGS.run_date
    )
    return (
        table.read()
        .groupBy("posting_date")
        .agg(count("*").alias("line_count"), *debit_credit_aggregates())
    )
