"""Predefined ledger queries. Each reads the tables in `data_dir`; those that write output use a scratch path."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.ledger import (
    audit,
    consolidation,
    credit,
    export,
    statement,
    subledgers,
    trial,
)
from ledgerloom.periods import month_end
from ledgerloom.session import new_scratch_path
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.extraction import ArchiveSource, build_monthly_requests
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.payloads import STATEMENT
from ledgerloom.warehouse import Warehouse

# Two runs in the same month, then one after a skipped month.
CATCH_UP_DATES = (date(2024, 2, 10), date(2024, 2, 25), date(2024, 4, 25))


def gl_positional_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the ledger in the 31-field positional layout for bulk loading and read it back."""
    export_dir = new_scratch_path(spark, "ledger-export")
    export.write_export(Inputs(spark, data_dir)["gl_lines"], export_dir)
    return export.read_export(spark, export_dir)


def account_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly debits and credits per company and account, sorted by period, with unlisted ones flagged."""
    inputs = Inputs(spark, data_dir)
    return trial.build_movement_report(
        inputs["gl_lines"],
        inputs["gl_accounts"],
        DEFAULT_SETTINGS.companies,
        DEFAULT_SETTINGS.history_start,
    )


def account_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly movements to every ancestor in the chart of accounts."""
    inputs = Inputs(spark, data_dir)
    return trial.roll_up_hierarchy(inputs["gl_lines"], inputs["gl_accounts"])


def payable_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's monthly balance through the current month."""
    gl_lines = Inputs(spark, data_dir)["gl_lines"]
    return subledgers.payable_balances(
        gl_lines, DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    )


def receivable_balance_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers whose stored balance for the open month does not match the ledger."""
    inputs = Inputs(spark, data_dir)
    stored_balances = inputs.balances("receivable")
    return subledgers.detect_balance_drift(
        inputs["gl_lines"],
        stored_balances,
        DEFAULT_SETTINGS.seed_month,
        DEFAULT_SETTINGS.open_month,
    )


def receivables_rollup_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the movements and credit balances omitted by a rollup that includes only debit balances."""
    inputs = Inputs(spark, data_dir)
    balances = subledgers.receivable_balances(
        inputs["gl_lines"],
        inputs.balances("receivable"),
        DEFAULT_SETTINGS.seed_month,
        DEFAULT_SETTINGS.next_month,
    )
    return subledgers.compute_rollup_gap(balances)


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's open items by age as of the end of the previous month."""
    postings = subledgers.filter_receivable_postings(
        Inputs(spark, data_dir)["gl_lines"]
    )
    return credit.compute_aging(
        postings, "customer", month_end(DEFAULT_SETTINGS.previous_month)
    )


def payables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vendor's open items by age as of the end of the previous month. Amounts owed are negative."""
    postings = subledgers.filter_payable_postings(Inputs(spark, data_dir)["gl_lines"])
    return credit.compute_aging(
        postings, "vendor", month_end(DEFAULT_SETTINGS.previous_month)
    )


def receivables_fifo_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle each customer's daily debits against their credits in FIFO order."""
    return credit.settle_fifo(Inputs(spark, data_dir)["gl_lines"])


def days_sales_outstanding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute days sales outstanding (DSO) per company for every complete month."""
    gl_lines = Inputs(spark, data_dir)["gl_lines"]
    return credit.days_sales_outstanding(
        gl_lines, DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.previous_month
    )


def credit_limit_breaches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a customer's balance exceeded the credit limit in effect at the time."""
    inputs = Inputs(spark, data_dir)
    return credit.find_credit_limit_breaches(
        inputs["gl_lines"], inputs["billing_lines"]
    )


def related_customer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group customers into related parties and total each party's receivables."""
    inputs = Inputs(spark, data_dir)
    return credit.find_related_parties(
        inputs["gl_lines"], inputs["billing_lines"], inputs["customer_master"]
    )


def _load_all_statements(inputs: Inputs) -> DataFrame:
    month_range = DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    requests = build_monthly_requests(
        inputs.spark, STATEMENT, DEFAULT_SETTINGS.statement_companies, *month_range
    )
    responses = ArchiveSource(inputs["erp_pages"], skip_broken=True).answer(
        STATEMENT, requests, {}
    )
    return statement.statements(requests, responses)


def statement_subtotal_breaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find subtotals that do not match their components across all historical profit-and-loss statements."""
    return statement.find_subtotal_mismatches(
        _load_all_statements(Inputs(spark, data_dir))
    )


def statement_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lines of all historical profit-and-loss statements with the underlying postings."""
    inputs = Inputs(spark, data_dir)
    month_range = (DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month)
    return statement.reconcile_with_ledger(
        _load_all_statements(inputs), inputs["gl_lines"], *month_range
    )


def profit_center_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date results per profit centre, along with its billed sales."""
    inputs = Inputs(spark, data_dir)
    return statement.profit_center_results(inputs["gl_lines"], inputs["billing_lines"])


def group_consolidation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the group's monthly trial balance after eliminating intercompany balances, sales and margins."""
    inputs = Inputs(spark, data_dir)
    return consolidation.consolidate(
        inputs["gl_lines"],
        inputs["billing_lines"],
        inputs["gl_accounts"],
        inputs.balances("trial"),
        inputs.balances("receivable"),
        consolidation.ConsolidationGroup(DEFAULT_SETTINGS.companies),
        DEFAULT_SETTINGS.history_start,
        DEFAULT_SETTINGS.current_month,
    )


def unrealised_stock_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the unrealised intercompany profit on goods still held in the group at each monthly stock count."""
    inputs = Inputs(spark, data_dir)
    group = consolidation.ConsolidationGroup(DEFAULT_SETTINGS.companies)
    month_range = DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    return consolidation.compute_inventory_margins(
        inputs["gl_lines"], inputs["stock_lines"], group, *month_range
    )


def unbalanced_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ledger documents whose debits and credits differ."""
    return audit.unbalanced_documents(Inputs(spark, data_dir)["gl_lines"])


def document_number_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of document numbers missing from the ledger, for example after a lost extract."""
    return audit.find_document_number_gaps(
        Inputs(spark, data_dir)["gl_lines"], DEFAULT_SETTINGS.number_range_starts
    )


def billing_ledger_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile billed revenue with posted revenue for each document."""
    inputs = Inputs(spark, data_dir)
    return audit.reconcile_billing(inputs["gl_lines"], inputs["billing_lines"])


def intercompany_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile intercompany receivables with the counterparty's payables."""
    return audit.reconcile_intercompany(Inputs(spark, data_dir)["gl_lines"])


def duplicate_vendor_invoices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find likely duplicate vendor invoices posted within a week of each other."""
    return audit.find_duplicate_vendor_invoices(Inputs(spark, data_dir)["gl_lines"])


def reversal_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link documents to their reversals and flag whether each chain nets to zero."""
    return audit.find_reversal_chains(Inputs(spark, data_dir)["gl_lines"])
