"""Predefined streaming queries. Each processes all available files in `data_dir` and returns its output table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.settings import DEFAULT_SETTINGS, Settings
from ledgerloom.streaming import billing, ledger, matching, workbooks
from ledgerloom.warehouse import Warehouse


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    start_stream: Callable[[Warehouse, Settings], StreamingQuery],
    table_name: str,
) -> DataFrame:
    warehouse = Warehouse.scratch(spark, data_dir)
    start_stream(warehouse, DEFAULT_SETTINGS).awaitTermination()
    return warehouse[table_name].read()


def stream_gl_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ledger with each day restated from its latest valid pull, regardless of the day's age."""
    return _run_stream_and_read(spark, data_dir, ledger.restate_ledger, "gl_lines")


def stream_account_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly debit, credit and line count per company and account."""
    return _run_stream_and_read(
        spark, data_dir, ledger.track_account_movements, "account_movements"
    )


def stream_receivable_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's current balance, with the dates of the last debit and credit."""
    return _run_stream_and_read(
        spark, data_dir, ledger.track_receivable_positions, "receivable_positions"
    )


def stream_billing_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the revenue mart, built incrementally by appending lines as they arrive."""
    return _run_stream_and_read(spark, data_dir, billing.append_to_mart, "billing_mart")


def stream_reject_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per customer and code combination that the rules reject."""
    return _run_stream_and_read(
        spark, data_dir, billing.raise_reject_alerts, "reject_alerts"
    )


def stream_rolling_billing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's rolling seven-day billed amount for every day."""
    return _run_stream_and_read(
        spark, data_dir, billing.track_rolling_billing, "rolling_billing"
    )


def stream_invoice_posting_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invoices whose receivable was posted to the ledger within a week."""
    return _run_stream_and_read(
        spark, data_dir, matching.match_invoices, "invoice_matches"
    )


def stream_target_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows of each changed and readable targets workbook."""
    return _run_stream_and_read(
        spark, data_dir, workbooks.ingest_targets, "landed_targets"
    )
