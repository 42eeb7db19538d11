"""Linear trend revenue forecasts per sales line."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, explode, greatest, lit, months_between, when

from ledgerloom.billing.mart import SALES_LINE_KEY
from ledgerloom.functions.amounts import total
from ledgerloom.functions.dates import truncate_to_month, month_spine
from ledgerloom.functions.predicates import in_months
from ledgerloom.periods import month_count


def linear_forecast(
    facts: DataFrame, history: tuple[date, date], horizon: tuple[date, date]
) -> DataFrame:
    """Fit a least-squares trend to monthly revenue in `history` and extrapolate over `horizon`, floored at 0.

    Months without revenue count as 0. They contribute nothing to the two regression sums, so they need no rows.
    """
    num_months = month_count(*history)
    if num_months < 2:
        raise ValueError("a trend needs at least two months of history")

    def centered_month_index(date_col: str) -> Column:
        """Return the month's offset from the midpoint of the history, doubled to keep it an integer."""
        return months_between(
            truncate_to_month(date_col), truncate_to_month(lit(history[0]))
        ).cast("int") * 2 - (num_months - 1)

    revenue = when(in_months("billing_date", *history), col("revenue"))
    slope_denominator = num_months * (num_months**2 - 1) / 6
    forecast = (
        col("mean") + col("monthly_trend") * centered_month_index("month_start") / 2
    )
    return (
        facts.groupBy(*SALES_LINE_KEY)
        .agg(
            (total(revenue).cast("double") / num_months).alias("mean"),
            (
                total(revenue * centered_month_index("billing_date")).cast("double")
                / slope_denominator
            ).alias("monthly_trend"),
        )
        .withColumn("month_start", explode(month_spine(*horizon)))
        .select(
            *SALES_LINE_KEY,
            "month_start",
            "monthly_trend",
            greatest(forecast, lit(0.0)).alias("forecast")
        )
    )
