"""Individual steps of the personnel cost job, each run on its full input in `data_dir`.

They expose the job's intermediate results, which helps when debugging an incorrect figure.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.functions.amounts import cost_per_head
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.personnel import cost
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.warehouse import Warehouse


def sum_by_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum planned cost per entity, block, cost centre, department and month."""
    return cost.aggregate_planned_costs(Inputs(spark, data_dir)["staff_lines"])


def join_inner_filtered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum monthly postings on the accounts that a cost centre's budget lists as personnel cost."""
    inputs = Inputs(spark, data_dir)
    return cost.aggregate_personnel_postings(
        inputs["gl_lines"], inputs["cost_accounts"]
    )


def sum_scaled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each cost centre's actual personnel cost over the whole ledger, in millions."""
    inputs = Inputs(spark, data_dir)
    return cost.aggregate_actual_costs(inputs["gl_lines"], inputs["cost_accounts"])


def join_full_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full outer join the previous month's plan to its actuals and then its headcount, keeping unmatched rows."""
    inputs = Inputs(spark, data_dir)
    tables = inputs["staff_lines"], inputs["gl_lines"], inputs["cost_accounts"]
    return cost.build_monthly_report(*tables, DEFAULT_SETTINGS.previous_month).drop(
        "cost_per_head"
    )


def per_head_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute planned and actual cost per head for each cost centre and month; 0 if the headcount is zero."""
    inputs = Inputs(spark, data_dir)
    monthly = cost.compute_monthly_variances(
        inputs["staff_lines"], inputs["gl_lines"], inputs["cost_accounts"]
    )
    plan_per_head = cost_per_head("planned_cost", "heads").alias("plan_per_head")
    return monthly.select(
        "cost_center", "month_start", "heads", plan_per_head, "cost_per_head"
    )


def append_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write past months' planned costs to the report table, append the remaining rows, and read it back."""
    warehouse = Warehouse.scratch(spark, data_dir)
    table = warehouse["personnel_cost"]
    planned = cost.aggregate_planned_costs(warehouse.inputs["staff_lines"])
    report = planned.withColumn("report_month", truncate_to_month("month_start"))
    is_past = (report.report_month < DEFAULT_SETTINGS.current_month).eqNullSafe(True)
    table.overwrite(report.filter(is_past))
    table.append(report.filter(~is_past))
    return table.read().select(*planned.columns, "report_month")
