"""Predefined sales reports over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from ledgerloom.billing.queries import load_revenue_lines
from ledgerloom.masterdata.feeds import read_feeds
from ledgerloom.masterdata.layouts import MATERIALS
from ledgerloom.operators.aggregates import get_last_per_key
from ledgerloom.sales import breakdowns, customers, targets
from ledgerloom.sales.facts import build_facts_from_lines
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs


def build_sales_facts(inputs: Inputs, *customer_columns: str) -> DataFrame:
    """Build sales facts from the input revenue lines, adding the given customer master columns."""
    return build_facts_from_lines(
        load_revenue_lines(inputs),
        inputs["customer_master"],
        inputs["materials"],
        customer_columns,
    )


def target_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly and year-to-date revenue against target per company, channel and division."""
    inputs = Inputs(spark, data_dir)
    return targets.compute_monthly_attainment(
        build_sales_facts(inputs),
        inputs["sales_targets"],
        DEFAULT_SETTINGS.target_years,
        DEFAULT_SETTINGS.coming_months,
    )


def area_manager_attainment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each company's area managers by last year's target attainment."""
    inputs = Inputs(spark, data_dir)
    facts = build_sales_facts(inputs, "area_manager")
    return targets.compute_manager_attainment(
        facts, inputs["sales_targets"], DEFAULT_SETTINGS.previous_year
    )


def segment_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly revenue per segment with a year-over-year comparison."""
    facts = build_sales_facts(Inputs(spark, data_dir))
    return breakdowns.compute_segment_growth(
        facts, DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    )


def sales_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue and customer counts at group, business unit, region and area level."""
    return breakdowns.compute_hierarchy_totals(
        build_sales_facts(Inputs(spark, data_dir), "region", "area")
    )


def product_hierarchy_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly revenue by material hierarchy, using the last workbook row for each material."""
    inputs = Inputs(spark, data_dir)
    groups = MATERIALS.read(read_feeds(inputs["workbook_files"], [MATERIALS]))
    levels = get_last_per_key(
        groups,
        ["material"],
        breakdowns.PRODUCT_LEVELS,
        order=struct("file_path", "sheet_row"),
    )
    return breakdowns.compute_product_revenue(build_sales_facts(inputs), levels)


def price_volume_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split last year's revenue change per material into volume and price variance."""
    return breakdowns.price_volume_variance(
        build_sales_facts(Inputs(spark, data_dir)), DEFAULT_SETTINGS.previous_year
    )


def top_customers_by_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten customers by revenue per business unit and month."""
    return customers.get_top_customers(build_sales_facts(Inputs(spark, data_dir)))


def customer_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify customers as A, B or C by their cumulative share of last year's revenue."""
    return customers.assign_abc_classes(
        build_sales_facts(Inputs(spark, data_dir)), DEFAULT_SETTINGS.previous_year
    )


def customer_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers per business unit and complete month."""
    facts = build_sales_facts(Inputs(spark, data_dir))
    return customers.compute_retention(
        facts, DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.previous_month
    )
