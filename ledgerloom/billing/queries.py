"""Predefined billing queries. Each reads the tables in `data_dir`; any writes go to scratch space."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom import schemas
from ledgerloom.billing import checks, classification, mart
from ledgerloom.operators.conform import align_to_schema
from ledgerloom.operators.execution import run_concurrently
from ledgerloom.operators.rules import RuleBook
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.warehouse import Warehouse


def load_classified_lines(inputs: Inputs) -> DataFrame:
    """Load and classify all billing lines."""
    rules = RuleBook.load(inputs["billing_rules"])
    return classification.classify(
        inputs["billing_lines"], rules, inputs["customer_master"]
    )


def load_revenue_lines(inputs: Inputs) -> DataFrame:
    """Load the billing lines that count as revenue, before master data enrichment."""
    return mart.get_revenue_lines(
        load_classified_lines(inputs),
        DEFAULT_SETTINGS.history_start,
        DEFAULT_SETTINGS.currency_factors,
    )


def rule_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines each classification rule matches, and those for which it is the first match."""
    inputs = Inputs(spark, data_dir)
    return classification.rule_coverage(
        inputs["billing_lines"], inputs["billing_rules"], inputs["customer_master"]
    )


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billed amounts per company and month, split by the condition that excludes them from the mart."""
    classified = load_classified_lines(Inputs(spark, data_dir))
    return checks.revenue_bridge(classified, DEFAULT_SETTINGS.history_start)


def master_key_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate customer and material keys, which inflate mart revenue through join fan-out."""
    inputs = Inputs(spark, data_dir)
    return checks.find_duplicate_keys(inputs["customer_master"], inputs["materials"])


def unmatched_master_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers and materials that have revenue but no master data."""
    inputs = Inputs(spark, data_dir)
    return checks.find_unmatched_keys(
        load_revenue_lines(inputs), inputs["customer_master"], inputs["materials"]
    )


def master_key_near_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customer keys that fail to match the customer master only because of case, spaces or leading zeros."""
    inputs = Inputs(spark, data_dir)
    return checks.find_near_miss_keys(
        load_revenue_lines(inputs), inputs["customer_master"]
    )


def exchange_rate_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find invoice lines with a non-positive, missing or implausible exchange rate."""
    return checks.find_exchange_rate_outliers(
        Inputs(spark, data_dir)["billing_lines"], DEFAULT_SETTINGS.local_currency
    )


def undeclared_key_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key accounts that are not assigned to a region in the customer master."""
    inputs = Inputs(spark, data_dir)
    return checks.find_undeclared_key_accounts(
        inputs["billing_lines"],
        inputs["customer_master"],
        DEFAULT_SETTINGS.billing_start,
    )
