"""Customer reports: top customers, ABC classification and retention."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, lag, lit, row_number

from ledgerloom.functions.amounts import safe_divide, total
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import in_years, all_not_null
from ledgerloom.operators.aggregates import fill_missing_months
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.operators.ordering import with_running_sums
from ledgerloom.periods import month_start


def get_top_customers(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` customers by revenue per business unit and month, with their share of unit revenue.

    Spark applies the rank limit within each task before the window shuffle.
    """
    group_keys = ["bu", "month_start"]
    customer_revenue = (
        facts.filter(all_not_null("bu", "customer"))
        .groupBy(
            "bu", truncate_to_month("billing_date").alias("month_start"), "customer"
        )
        .agg(total("revenue").alias("revenue"))
    )
    rank_window = Window.partitionBy(*group_keys).orderBy(desc("revenue"), "customer")
    top_df = customer_revenue.withColumn(
        "place", row_number().over(rank_window)
    ).filter(col("place") <= top_n)
    unit_totals = customer_revenue.groupBy(*group_keys).agg(
        F.sum("revenue").alias("unit_revenue")
    )
    share = safe_divide("revenue", "unit_revenue").alias("unit_share")
    return join_null_safe(top_df, unit_totals, group_keys).select(
        *group_keys, "place", "customer", "revenue", share
    )


def assign_abc_classes(
    facts: DataFrame, year: int, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank customers by yearly revenue and assign ABC classes by the cumulative share of higher-ranked customers."""
    customer_revenue = (
        facts.filter(all_not_null("customer") & in_years("billing_date", [year]))
        .groupBy(F.year("billing_date").alias("sales_year"), "customer")
        .agg(total("revenue").alias("revenue"))
        .filter("revenue > 0")
    )
    running_sums = {"place": lit(1), "cumulative_revenue": col("revenue")}
    scaled_preceding_revenue = "(cumulative_revenue - revenue) * 100"
    abc_class = f"""
        CASE WHEN {scaled_preceding_revenue} < cumulative_revenue_total * {a_percent} THEN 'A'
             WHEN {scaled_preceding_revenue} < cumulative_revenue_total * {b_percent} THEN 'B'
             ELSE 'C' END AS abc_class
    """
    ranked_df = with_running_sums(
        customer_revenue, ["sales_year"], [desc("revenue"), "customer"], running_sums
    )
    return ranked_df.selectExpr(
        "customer", "place", "revenue", "cumulative_revenue", abc_class
    )


def compute_retention(
    facts: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Count active, new, retained, returning and lapsed customers per business unit and month."""
    customer_window = Window.partitionBy("bu", "customer").orderBy("month_start")
    # Rows with a null customer are not counted, but are kept so that their business unit stays in the report.
    monthly = (
        facts.filter(all_not_null("bu"))
        .select(
            "bu", "customer", truncate_to_month("billing_date").alias("month_start")
        )
        .distinct()
        .withColumn("last_active", lag("month_start").over(customer_window))
        .groupBy("bu", "month_start")
        .agg(
            expr("count(customer) AS active_count"),
            expr("count(customer) FILTER (WHERE last_active IS NULL) AS new_count"),
            expr(
                "count(customer) FILTER (WHERE last_active = add_months(month_start, -1)) AS kept_count"
            ),
        )
    )
    previous_active_count = lag("active_count").over(
        Window.partitionBy("bu").orderBy("month_start")
    )
    return (
        fill_missing_months(
            monthly,
            ["bu"],
            ["active_count", "new_count", "kept_count"],
            month_start(start_month, -1),
            end_month,
        )
        .withColumn("returning_count", expr("active_count - new_count - kept_count"))
        .withColumn("lapsed_count", previous_active_count - col("kept_count"))
        .filter(col("month_start") >= start_month)
    )
