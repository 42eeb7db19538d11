"""Approximate aggregations whose state per group stays small regardless of group size."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    map_from_arrays,
    percentile_approx,
)

from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import all_not_null
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.schemas import MONEY

# 2^14 registers give a standard error of 0.8 percent.
HLL_LG_CONFIG_K = 14

QUANTILES = {"size_p50": 0.5, "size_p90": 0.9, "size_p99": 0.99}
QUANTILE_ACCURACY = 1_000

# Above this amount, a double no longer guarantees cent precision.
MAX_EXACT_DOUBLE_AMOUNT = 10**13


def estimate_active_customers(billing: DataFrame) -> DataFrame:
    """Estimate distinct customers and documents per company and month. Company totals have a null month.

    Totals merge the monthly HyperLogLog sketches, so the input is scanned once.
    """

    def build_hll_sketch(name: str) -> Column:
        # Hash first because sketches ignore empty strings, which are valid codes here.
        return expr(
            f"hll_sketch_agg(IF({name} IS NULL, NULL, xxhash64({name})), {HLL_LG_CONFIG_K}) AS {name}"
        )

    return (
        billing.filter(
            all_not_null("company", "billing_date") & col("cancelled").isNull()
        )
        .groupBy("company", truncate_to_month("billing_date").alias("month_start"))
        .agg(
            count("*").alias("line_count"),
            build_hll_sketch("customer"),
            build_hll_sketch("billing_doc"),
        )
        .groupingSets(
            [("company", "month_start"), ("company",)], "company", "month_start"
        )
        .agg(
            F.sum("line_count").alias("line_count"),
            hll_sketch_estimate(hll_union_agg("customer")).alias("customer_estimate"),
            hll_sketch_estimate(hll_union_agg("billing_doc")).alias(
                "document_estimate"
            ),
        )
    )


def estimate_posting_quantiles(lines: DataFrame) -> DataFrame:
    """Estimate quantiles of the absolute amount per company and account. Each estimate is an observed value."""
    keys = ["company", "gl_account"]
    postings = lines.filter(
        all_not_null(*keys, "amount") & col("reversed_with").isNull()
    )
    summary = postings.groupBy(*keys).agg(
        count("*").alias("line_count"),
        F.max(F.abs("amount")).alias("largest"),
        percentile_approx(
            F.abs("amount").cast("double"), list(QUANTILES.values()), QUANTILE_ACCURACY
        ).alias("sizes"),
    )
    # The sketch uses doubles. For the rare amounts that lose precision, look up a decimal that casts to the same double.
    large_amounts = (
        postings.filter(
            ~col("amount").between(-MAX_EXACT_DOUBLE_AMOUNT, MAX_EXACT_DOUBLE_AMOUNT)
        )
        .groupBy(*keys, expr("double(abs(amount)) AS near"))
        .agg(F.min(F.abs("amount")).alias("exact"))
    )
    quantile_names = lit(list(QUANTILES))
    estimates = summary.select(
        "*", explode(map_from_arrays(quantile_names, "sizes")).alias("quantile", "near")
    )
    return (
        join_null_safe(estimates, large_amounts, [*keys, "near"], "left")
        .groupBy(*keys, "line_count", "largest")
        .pivot("quantile", list(QUANTILES))
        .agg(F.max(coalesce("exact", col("near").try_cast(MONEY))))
    )


def find_frequent_customers(lines: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Return the customers that appear on at least `min_share` of the ledger lines with a customer.

    Partial aggregation shuffles only one row per task and customer, which is cheap enough to compute
    exact counts.
    """
    counts = (
        lines.filter("customer != ''")
        .groupBy("customer")
        .agg(count("*").alias("line_estimate"))
    )
    with_total = counts.withColumn(
        "total_lines", counts.select(F.sum("line_estimate")).scalar()
    )
    return with_total.filter(
        f"line_estimate >= total_lines * CAST('{min_share}' AS DECIMAL(12,11))"
    )
