"""Planned versus actual personnel cost. Plans are in millions, so actuals are reported in the same unit."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from ledgerloom import schemas
from ledgerloom.functions.amounts import (
    cast_to_total_type,
    null_to_zero,
    cost_per_head,
    total,
)
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import has_prefix, in_months, all_not_null
from ledgerloom.operators.conform import align_to_schema, union_batches
from ledgerloom.operators.joins import full_join_on_left_key

# Prefix of the budget items that count as personnel cost.
PERSONNEL_COMMITMENTS = "10"

COST_ACCOUNT_KEY = ["company", "cost_center", "gl_account"]
PLAN_KEY = ["entity", "org_block", "cost_center", "department", "month_start"]


def to_millions(amount: Column) -> Column:
    """Convert to millions, exact to the cent. A wider decimal would make Spark round the product to six places."""
    return amount.cast("decimal(31,2)") * expr("0.000001BD")


def aggregate_personnel_postings(
    gl_lines: DataFrame, cost_accounts: DataFrame
) -> DataFrame:
    """Sum `amount` per personnel cost account and month.

    `listings` is the number of personnel rows that the account has in `cost_accounts`.
    """
    personnel_accounts = cost_accounts.filter(
        has_prefix("commitment", PERSONNEL_COMMITMENTS)
    )
    return (
        gl_lines.groupBy(
            *COST_ACCOUNT_KEY, truncate_to_month("posting_date").alias("month_start")
        )
        .agg(cast_to_total_type(F.sum("amount")).alias("amount"))
        .join(
            personnel_accounts.groupBy(*COST_ACCOUNT_KEY).agg(
                count("*").alias("listings")
            ),
            COST_ACCOUNT_KEY,
        )
    )


def aggregate_planned_costs(staff: DataFrame) -> DataFrame:
    """Sum `planned_cost` per entity, block, cost centre, department and month."""
    plan_lines = staff.filter("line_kind = 'plan'")
    return plan_lines.groupBy(*PLAN_KEY).agg(
        cast_to_total_type(F.sum("planned_cost")).alias("planned_cost")
    )


def aggregate_actual_costs(gl_lines: DataFrame, cost_accounts: DataFrame) -> DataFrame:
    """Compute `actual_cost` per cost centre. A posting is counted once for each time its account is listed."""
    amount = to_millions(expr("sum(amount * listings)"))
    return (
        aggregate_personnel_postings(gl_lines, cost_accounts)
        .groupBy("cost_center")
        .agg(amount.alias("actual_cost"))
    )


def build_monthly_report(
    staff: DataFrame,
    gl_lines: DataFrame,
    cost_accounts: DataFrame,
    month: date,
    merge_unplanned: bool = False,
) -> DataFrame:
    """Return one month's plan rows, each with its cost centre's total actual cost and headcount.

    A cost centre without a plan adds two rows with a null `cost_center`, one for cost and one for headcount,
    so that the totals stay complete. With `merge_unplanned` it gets a single row with its own key instead.
    """
    staff = staff.filter(col("month_start") == month)
    actuals = aggregate_actual_costs(
        gl_lines.filter(in_months("posting_date", month, month)), cost_accounts
    )
    headcount = (
        staff.filter("line_kind = 'heads'")
        .groupBy("cost_center")
        .agg(F.sum("heads").alias("heads"))
    )
    report = aggregate_planned_costs(staff)
    for totals in (actuals, headcount):
        if merge_unplanned:
            report = report.join(totals, "cost_center", "full")
        else:
            report = full_join_on_left_key(report, totals, "cost_center")
    return align_to_schema(
        report.withColumn("cost_per_head", cost_per_head("actual_cost", "heads")),
        schemas.PERSONNEL_COST,
    )


def compute_monthly_variances(
    staff: DataFrame, gl_lines: DataFrame, cost_accounts: DataFrame
) -> DataFrame:
    """Compute plan, headcount, actual cost and variance per cost centre and month. Each posting is counted once."""
    plan_and_headcount = staff.filter("line_kind IN ('plan', 'heads')").select(
        "cost_center",
        truncate_to_month("month_start").alias("month_start"),
        expr("IF(line_kind = 'plan', planned_cost, NULL) AS planned_cost"),
        expr("IF(line_kind = 'heads', heads, NULL) AS heads"),
    )
    variance = (
        "CAST(actual_cost AS DECIMAL(37,8)) - CAST(planned_cost AS DECIMAL(37,8))"
    )
    return (
        union_batches(
            plan_and_headcount, aggregate_personnel_postings(gl_lines, cost_accounts)
        )
        .filter(all_not_null("cost_center", "month_start"))
        .groupBy("cost_center", "month_start")
        .agg(
            total("planned_cost").alias("planned_cost"),
            null_to_zero(F.sum("heads")).alias("heads"),
            to_millions(total("amount")).alias("actual_cost"),
        )
        .withColumns(
            {
                "cost_variance": expr(variance),
                "cost_per_head": cost_per_head("actual_cost", "heads"),
            }
        )
    )
