"""Credit control: receivables aging, settlement and credit exposure.

Postings are aggregated per day before any window function runs, so each window partition's size is bounded
by the number of days, regardless of how many lines a customer has.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    dayofmonth,
    desc,
    expr,
    greatest,
    last,
    last_day,
    lit,
    when,
)

from ledgerloom.functions.amounts import cast_to_total_type, divide_if_positive, total
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import has_prefix, all_not_null
from ledgerloom.ledger.subledgers import filter_receivable_postings
from ledgerloom.operators.aggregates import fill_missing_months
from ledgerloom.operators.balances import debit_credit_aggregates
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import join_aggregated
from ledgerloom.settings import RECEIVABLE_ACCOUNTS, REVENUE_ACCOUNTS

AGING_BUCKETS = {
    "days_0_30": "age <= 30",
    "days_31_60": "age BETWEEN 31 AND 60",
    "days_61_90": "age BETWEEN 61 AND 90",
    "days_over_90": "age > 90",
}


def compute_aging(postings: DataFrame, party_col: str, as_of_date: date) -> DataFrame:
    """Sum the signed amounts of items open on `as_of_date` into aging buckets, per company and `party_col`."""
    was_open = col("clearing_date").isNull() | (col("clearing_date") > as_of_date)
    return (
        postings.filter(
            all_not_null("amount") & (col("posting_date") <= as_of_date) & was_open
        )
        .withColumn("age", datediff(lit(as_of_date), "posting_date"))
        .groupBy("company", party_col)
        .agg(
            count("*").alias("item_count"),
            *(
                total(expr(f"IF({condition}, amount, NULL)")).alias(bucket)
                for bucket, condition in AGING_BUCKETS.items()
            ),
            total("amount").alias("open_total"),
            F.max("age").alias("oldest_days"),
        )
    )


def settle_fifo(lines: DataFrame) -> DataFrame:
    """Apply each customer's credits to the oldest debits first, returning settled and open amounts and settlement dates."""
    customer_window = Window.partitionBy("company", "customer")
    daily_totals = (
        filter_receivable_postings(lines)
        .filter(all_not_null("posting_date", "amount"))
        .groupBy("company", "customer", "posting_date")
        .agg(*debit_credit_aggregates())
        .withColumns(
            {
                "debited": F.sum("debit").over(customer_window.orderBy("posting_date")),
                "credited": F.sum("credit").over(
                    customer_window.orderBy("posting_date")
                ),
                "all_credits": F.sum("credit").over(customer_window),
            }
        )
    )
    # Unpivot both running totals into one `level` column. In descending order, the running minimum of the
    # payment dates is the first date on which cumulative credits covered a debit's running total.
    unpivot_sql = "stack(2, false, debited, true, credited) AS (is_payment, level)"
    descending_window = customer_window.orderBy(
        desc("level"), desc("is_payment")
    ).rowsBetween(Window.unboundedPreceding, 0)
    return (
        daily_totals.selectExpr("*", unpivot_sql)
        .filter("IF(is_payment, credit, debit) > 0")
        .withColumn(
            "settled_on",
            F.min(expr("IF(is_payment, posting_date, NULL)")).over(descending_window),
        )
        .filter("NOT is_payment")
        .withColumn(
            "open_amount", expr("least(debit, greatest(debited - all_credits, 0))")
        )
        .withColumn("settled_amount", expr("debit - open_amount"))
        .select(
            "company",
            "customer",
            "posting_date",
            "debit",
            "settled_amount",
            "open_amount",
            "settled_on",
        )
    )


def days_sales_outstanding(
    lines: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute DSO per company and month: month-end receivables expressed in days of that month's revenue."""
    is_revenue = has_prefix("gl_account", REVENUE_ACCOUNTS) & (
        col("posting_date") >= start_date
    )
    monthly_totals = (
        lines.filter(all_not_null("company", "posting_date"))
        .groupBy(
            "company",
            greatest(truncate_to_month("posting_date"), lit(start_date)).alias(
                "month_start"
            ),
        )
        .agg(
            total(
                when(has_prefix("gl_account", RECEIVABLE_ACCOUNTS), col("amount"))
            ).alias("change"),
            total(when(is_revenue, -col("amount"))).alias("revenue"),
        )
    )
    days_in_month = dayofmonth(last_day("month_start"))
    return (
        fill_missing_months(
            monthly_totals, ["company"], ["change", "revenue"], start_date, end_date
        )
        .withColumn(
            "receivables",
            F.sum("change").over(Window.partitionBy("company").orderBy("month_start")),
        )
        .select("company", "month_start", "receivables", "revenue")
        .withColumn(
            "days_outstanding",
            divide_if_positive("receivables", "revenue") * days_in_month,
        )
    )


def find_credit_limit_breaches(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """Find posting dates on which a customer's group-wide balance exceeded their latest invoice's credit limit."""
    postings = lines.filter(has_prefix("gl_account", RECEIVABLE_ACCOUNTS)).selectExpr(
        "customer", "posting_date", "amount", "true AS posted"
    )
    credit_limits = billing.filter(
        col("credit_limit").rlike(r"\A[0-9]{1,18}\z")
    ).selectExpr(
        "customer",
        "billing_date AS posting_date",
        "try_cast(credit_limit AS BIGINT) AS noted_limit",
    )
    running_window = Window.partitionBy("customer").orderBy("posting_date")
    return (
        union_batches(postings, credit_limits)
        .filter("customer != '' AND posting_date IS NOT NULL")
        .groupBy("customer", "posting_date")
        .agg(
            total("amount").alias("change"),
            *(F.max(name).alias(name) for name in ("noted_limit", "posted")),
        )
        .withColumn("balance", F.sum("change").over(running_window))
        .withColumn(
            "credit_limit",
            cast_to_total_type(
                last("noted_limit", ignorenulls=True).over(running_window)
            ),
        )
        .filter("posted AND balance > credit_limit")
        .selectExpr(
            "customer",
            "posting_date",
            "balance",
            "credit_limit",
            "balance - credit_limit AS excess",
        )
    )


def find_related_parties(
    lines: DataFrame, billing: DataFrame, cards: DataFrame
) -> DataFrame:
    """Group customers connected by a shared tax ID or dealer group, with each group's size and receivables.

    Edges link a customer to the shared code rather than to other customers, so the edge count grows linearly.
    """
    customer_codes = union_batches(
        billing.selectExpr("customer", "concat('tax ', nullif(tax_id, '')) AS code"),
        cards.selectExpr(
            "customer", "concat('group ', nullif(group_code, '')) AS code"
        ),
    )
    customer_node_sql = "concat('customer ', customer)"
    edges = customer_codes.filter("customer != ''").selectExpr(
        f"{customer_node_sql} AS a", f"coalesce(code, {customer_node_sql}) AS b"
    )
    members = (
        connected_components(edges)
        .filter(has_prefix("node", "customer "))
        .selectExpr("substring(node, length('customer ') + 1) AS customer", "component")
    )
    receivable_lines = lines.filter(has_prefix("gl_account", RECEIVABLE_ACCOUNTS))
    groups = (
        members.join(
            receivable_lines.groupBy("customer").agg(F.sum("amount").alias("balance")),
            "customer",
            "left",
        )
        .groupBy("component")
        .agg(
            F.min("customer").alias("group_id"),
            count("*").alias("group_size"),
            total("balance").alias("group_balance"),
        )
    )
    return join_aggregated(members, groups, ["component"]).drop("component")
