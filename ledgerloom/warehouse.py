"""Definitions of the published tables: their schemas, partitioning and initial data."""

import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.operators.aggregates import aggregate_by_key
from ledgerloom.operators.conform import union_batches
from ledgerloom.schemas import DATE, LONG, TEXT, columns
from ledgerloom.session import new_scratch_path
from ledgerloom.sinks.database import Database, DatabaseTable
from ledgerloom.sinks.table import (
    UNPARTITIONED,
    Partitioning,
    Table,
    by_day,
    by_hash,
    by_month,
)
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.payloads import Feed


@dataclass(frozen=True)
class TableSpec:
    schema: StructType
    partitioning: Partitioning = UNPARTITIONED
    history: Callable[[Inputs], DataFrame] | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None


TABLES = {
    # Extracts
    "gl_pages": TableSpec(schemas.LANDED_PAGES, by_day("date_from")),
    "gl_slice_pages": TableSpec(
        columns(schemas.LANDED_PAGES, schemas.REQUEST_BOUNDS), by_day("date_from")
    ),
    "billing_pages": TableSpec(schemas.LANDED_PAGES, by_day("date_from")),
    "billing_range_pages": TableSpec(schemas.LANDED_PAGES, by_day("date_from")),
    "pnl_pages": TableSpec(schemas.LANDED_PAGES, by_day("date_from")),
    "gl_page_status": TableSpec(schemas.PAGE_STATUS, by_month("date_from")),
    "billing_page_status": TableSpec(schemas.PAGE_STATUS, by_month("date_from")),
    "billing_range_page_status": TableSpec(schemas.PAGE_STATUS, by_month("date_from")),
    "gl_quarantine": TableSpec(schemas.EXTRACT_QUARANTINE, by_month("date_from")),
    "billing_quarantine": TableSpec(schemas.EXTRACT_QUARANTINE, by_month("date_from")),
    "billing_range_quarantine": TableSpec(
        schemas.EXTRACT_QUARANTINE, by_month("date_from")
    ),
    "pnl_quarantine": TableSpec(schemas.EXTRACT_QUARANTINE, by_month("date_from")),
    "field_rejects": TableSpec(schemas.FIELD_REJECTS),
    # Ledger
    "gl_lines": TableSpec(
        schemas.GL_LINES, by_day("posting_date"), lambda inputs: inputs["gl_lines"]
    ),
    "pnl_statement": TableSpec(schemas.PNL_STATEMENT, by_month("month_start")),
    "trial_balance": TableSpec(
        columns(schemas.TRIAL_BALANCE, balance_id=LONG),
        by_month("month_start"),
        lambda inputs: inputs.balances("trial"),
    ),
    "receivable_balances": TableSpec(
        columns(schemas.RECEIVABLE_BALANCES, balance_id=LONG),
        by_month("month_start"),
        lambda inputs: inputs.balances("receivable"),
    ),
    "ledger_progress": TableSpec(schemas.LEDGER_PROGRESS),
    "personnel_cost": TableSpec(
        columns(schemas.PERSONNEL_COST, report_month=DATE), by_month("report_month")
    ),
    # Billing
    "billing_lines": TableSpec(
        schemas.BILLING_LINES,
        by_day("billing_date"),
        lambda inputs: inputs["billing_lines"],
    ),
    "billing_staging": TableSpec(
        columns(schemas.BILLING_STAGING, reject_reason=TEXT, segment=TEXT),
        by_month("billing_date"),
    ),
    "billing_rejects": TableSpec(schemas.BILLING_REJECTS),
    "billing_mart": TableSpec(schemas.BILLING_MART, by_month("billing_date")),
    # Master data
    "sales_targets": TableSpec(
        columns(schemas.SALES_TARGETS, loaded_by=TEXT),
        by_hash("company", "channel", "year(period_date)"),
        lambda inputs: inputs["sales_targets"],
    ),
    "customer_master": TableSpec(
        columns(schemas.CUSTOMER_MASTER, loaded_by=TEXT),
        by_hash("bu", "channel"),
        lambda inputs: inputs["customer_master"],
    ),
    "materials": TableSpec(
        schemas.MATERIALS, history=lambda inputs: inputs["materials"]
    ),
    "material_groups": TableSpec(schemas.MATERIAL_GROUPS),
    "load_state": TableSpec(schemas.LOAD_STATE),
    "unreadable_files": TableSpec(schemas.UNREADABLE_FILES),
    "scope_violations": TableSpec(schemas.SCOPE_VIOLATIONS),
    # Streams
    "streamed_gl_pages": TableSpec(schemas.ERP_PAGES, by_day("date_from")),
    "streamed_gl_page_status": TableSpec(schemas.PAGE_STATUS, by_month("date_from")),
    "account_movements": TableSpec(schemas.ACCOUNT_MOVEMENTS),
    "receivable_positions": TableSpec(
        schemas.RECEIVABLE_POSITIONS,
        fold=partial(
            aggregate_by_key,
            balance="sum",
            line_count="sum",
            last_debit_date="max",
            last_credit_date="max",
        ),
    ),
    "reject_alerts": TableSpec(
        schemas.REJECT_ALERTS,
        fold=partial(
            aggregate_by_key, line_count="sum", first_billed="min", last_billed="max"
        ),
    ),
    "rolling_billing": TableSpec(schemas.ROLLING_BILLING),
    "seen_documents": TableSpec(schemas.SEEN_DOCUMENTS, by_month("day")),
    "invoice_matches": TableSpec(schemas.INVOICE_MATCHES),
    "landed_targets": TableSpec(schemas.LANDED_TARGETS),
}

# Tables that batch jobs can store in a database. Those without a date column map to the column that splits parallel reads.
DATABASE_TABLES = {
    **dict.fromkeys(["gl_lines", "billing_lines", "billing_staging", "billing_mart"]),
    **dict.fromkeys(["sales_targets", "customer_master"], "customer"),
    **dict.fromkeys(["materials", "material_groups"], "material"),
}


@dataclass(frozen=True)
class Warehouse:
    """Access to the input tables and the published tables, each stored in a subdirectory of `location`.

    Tables listed in `in_database` are read from and written to `database` instead, under their mapped names.
    """

    inputs: Inputs
    location: str
    database: Database | None = None
    in_database: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.in_database and not (
            self.database and self.in_database.keys() <= DATABASE_TABLES.keys()
        ):
            raise ValueError(
                f"in_database needs a database, and takes only {', '.join(DATABASE_TABLES)}"
            )

    @classmethod
    def scratch(cls, spark: SparkSession, data_dir: str) -> "Warehouse":
        """Create a warehouse that reads inputs from `data_dir` and writes to a new shared scratch directory."""
        return cls(Inputs(spark, data_dir), new_scratch_path(spark, "warehouse"))

    @property
    def spark(self) -> SparkSession:
        return self.inputs.spark

    def copied_to_database(self, *names: str) -> "Warehouse":
        """Copy the named tables to new database tables and return a warehouse that uses the copies.

        The database is set by `spark.ledgerloom.jdbc.url`; a local session falls back to an embedded one.
        """
        database = Database.configured(self.spark) or Database.embedded(self.spark)
        suffix = uuid.uuid4().hex[:8]
        db_warehouse = replace(
            self,
            database=database,
            in_database={name: f"{name}_{suffix}" for name in names},
        )
        for name in names:
            if not self[name].is_new():
                db_warehouse[name].fill(self[name].read())
        return db_warehouse

    def __getitem__(self, name: str) -> Table | DatabaseTable:
        spec = TABLES[name]
        if name in self.in_database:
            split_columns = spec.partitioning.date_column, DATABASE_TABLES[name]
            return DatabaseTable(
                self.spark,
                self.database,
                self.in_database[name],
                spec.schema,
                *split_columns,
            )
        history_df = spec.history(self.inputs) if spec.history else None
        return Table(
            self.spark,
            f"{self.location}/{name}",
            spec.schema,
            spec.partitioning,
            history_df,
            spec.fold,
        )

    def pages(self, feed: Feed, start_date: date, end_date: date) -> DataFrame:
        """Return the union of the input pages and extracted pages of `feed` for the inclusive date range."""
        predicate = (col("feed") == feed.name) & col("date_from").between(
            start_date, end_date
        )
        landed_df = self[f"{feed.name}_pages"].read_between(start_date, end_date)
        return union_batches(self.inputs["erp_pages"].filter(predicate), landed_df)
