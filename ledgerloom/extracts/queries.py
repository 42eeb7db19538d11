"""Predefined queries on source extracts. Each reads the tables in `data_dir`; any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom import schemas
from ledgerloom.extracts import quality
from ledgerloom.ledger.statement import number_records
from ledgerloom.operators.conform import union_batches
from ledgerloom.plans import extraction as extraction_plan
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.extraction import (
    ArchiveSource,
    SlicingSource,
    build_monthly_requests,
)
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.payloads import BILLING, BILLING_RANGE, GL, STATEMENT
from ledgerloom.warehouse import Warehouse


def extract_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract ledger and billing lines by day, land the responses, and return the outcome of each request."""
    warehouse = Warehouse.scratch(spark, data_dir)
    outcomes = extraction_plan.extract_days(
        warehouse, DEFAULT_SETTINGS, ArchiveSource(warehouse.inputs["erp_pages"])
    )
    return outcomes.selectExpr(
        "feed", "date_from AS request_day", "outcome", "page_count", "record_count"
    )


def extract_by_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each ledger day in company and account slices, and return each slice's outcome and control totals."""
    warehouse = Warehouse.scratch(spark, data_dir)
    source = SlicingSource(ArchiveSource(warehouse.inputs["erp_pages"]), GL)
    return extraction_plan.extract_slices(
        warehouse, DEFAULT_SETTINGS, source
    ).selectExpr(
        "date_from AS request_day",
        *schemas.REQUEST_BOUNDS.names,
        "outcome",
        "record_count",
        "debit",
        "credit"
    )


def extract_pull_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each landed pull's state (broken, empty or usable), its counts, and whether a load would use it."""
    return quality.audit_pulls(
        Inputs(spark, data_dir)["erp_pages"], (GL, BILLING, BILLING_RANGE, STATEMENT)
    )


def extract_by_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the billing lookback window in one request, land the response, and return the outcome."""
    warehouse = Warehouse.scratch(spark, data_dir)
    source = ArchiveSource(warehouse.inputs["erp_pages"])
    return extraction_plan.extract_range(warehouse, DEFAULT_SETTINGS, source).drop(
        "company"
    )


def extract_by_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract profit-and-loss records for every company and month, each tagged with its request parameters."""
    requests = build_monthly_requests(
        spark,
        STATEMENT,
        DEFAULT_SETTINGS.statement_companies,
        DEFAULT_SETTINGS.history_start,
        DEFAULT_SETTINGS.current_month,
    )
    source = ArchiveSource(Inputs(spark, data_dir)["erp_pages"], skip_broken=True)
    return number_records(source.answer(STATEMENT, requests, headers={}))


def extract_field_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine and return the dates and amounts that a load would silently convert to null."""
    warehouse = Warehouse.scratch(spark, data_dir)
    pages = warehouse.inputs["erp_pages"]
    quarantine = warehouse["field_rejects"]
    quarantine.overwrite(
        union_batches(
            *(
                quality.field_rejects(pages, feed)
                for feed in (GL, BILLING, BILLING_RANGE)
            )
        )
    )
    return quarantine.read()


def extract_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the fields observed in the extracts with their declared schemas."""
    return quality.detect_schema_drift(
        Inputs(spark, data_dir)["erp_pages"], (GL, BILLING, BILLING_RANGE, STATEMENT)
    )
