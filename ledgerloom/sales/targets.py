"""Sales target attainment. Revenue and targets are unioned and aggregated, not joined, to avoid double counting."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, concat, expr, posexplode

from ledgerloom.functions.amounts import safe_divide, divide_if_positive, total
from ledgerloom.functions.dates import truncate_to_month, month_spine
from ledgerloom.functions.predicates import in_years
from ledgerloom.operators.aggregates import year_to_date_window
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.ordering import with_rank

SALES_AREA_KEY = ["company", "channel", "division"]


def _revenue_target_aggregates() -> list[Column]:
    return [
        total("revenue").alias("revenue"),
        total("target_amount").alias("target_amount"),
    ]


def compute_monthly_attainment(
    facts: DataFrame,
    targets: DataFrame,
    years: Sequence[int],
    future_month_range: tuple[date, date],
) -> DataFrame:
    """Compute monthly and year-to-date revenue and target per sales area.

    Sales areas with any sales history also get rows for the months of `future_month_range` that fall in `years`.
    """
    actual_and_future_months = concat(
        array("month_start"), month_spine(*future_month_range)
    )
    actuals_df = (
        facts.groupBy(
            *SALES_AREA_KEY, truncate_to_month("billing_date").alias("month_start")
        )
        .agg(total("revenue").alias("revenue"))
        .select(
            *SALES_AREA_KEY,
            "revenue",
            posexplode(actual_and_future_months).alias("position", "month_start")
        )
        .withColumn("revenue", expr("IF(position = 0, revenue, 0)"))
    )
    plan_df = targets.select(
        *SALES_AREA_KEY,
        truncate_to_month("period_date").alias("month_start"),
        "target_amount"
    )
    return (
        union_batches(actuals_df, plan_df)
        .filter(in_years("month_start", years))
        .groupBy(*SALES_AREA_KEY, "month_start")
        .agg(*_revenue_target_aggregates())
        .withColumns(
            {
                "attainment": safe_divide("revenue", "target_amount"),
                "revenue_ytd": F.sum("revenue").over(
                    year_to_date_window(*SALES_AREA_KEY)
                ),
                "target_ytd": F.sum("target_amount").over(
                    year_to_date_window(*SALES_AREA_KEY)
                ),
            }
        )
    )


def compute_manager_attainment(
    facts: DataFrame, targets: DataFrame, year: int
) -> DataFrame:
    """Rank each company's area managers by yearly target attainment."""
    actuals_df = facts.filter(in_years("billing_date", [year])).select(
        "company", "area_manager", "revenue"
    )
    plan_df = targets.filter(in_years("period_date", [year])).select(
        "company", "area_manager", "target_amount"
    )
    attainment_df = (
        union_batches(actuals_df, plan_df)
        .filter("company IS NOT NULL AND area_manager != ''")
        .groupBy("company", "area_manager")
        .agg(*_revenue_target_aggregates())
        .withColumn("attainment", divide_if_positive("revenue", "target_amount"))
    )
    return with_rank(
        attainment_df,
        ["company"],
        score="attainment",
        identity="area_manager",
        name="place",
    )
