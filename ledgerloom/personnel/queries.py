"""Predefined personnel cost queries over the tables in `data_dir`."""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.personnel import cost
from ledgerloom.plans import personnel as plan
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.warehouse import Warehouse


def personnel_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one month's planned cost, headcount, actual cost and cost per head, as published."""
    warehouse = Warehouse.scratch(spark, data_dir)
    plan.refresh(warehouse, DEFAULT_SETTINGS)
    return warehouse["personnel_cost"].read().drop("report_month")


def personnel_cost_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return plan, headcount, actual cost and variance per cost centre and month."""
    inputs = Inputs(spark, data_dir)
    return cost.compute_monthly_variances(
        inputs["staff_lines"], inputs["gl_lines"], inputs["cost_accounts"]
    )
