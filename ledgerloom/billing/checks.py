"""Reconciliation checks that explain differences between mart revenue and billed amounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, struct, when

from ledgerloom.billing.mart import CUSTOMER_MASTER_KEY, revenue_conditions
from ledgerloom.functions.amounts import total
from ledgerloom.functions.codes import sql_in, sql_literal
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import all_not_null
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.joins import join_null_safe, join_aggregated

# Common key schema for the customer and material master tables.
MASTER_KEY = ["table_name", "bu", "division", "channel", "code"]


def count_and_amount_aggs() -> list[Column]:
    """Return aggregate expressions for `line_count` and total `amount_payable`."""
    return [
        count("*").alias("line_count"),
        total("amount_payable").alias("amount_payable"),
    ]


def revenue_bridge(classified: DataFrame, start_date: date) -> DataFrame:
    """Aggregate all lines by original company, month and `outcome`.

    The outcome is the name of the first revenue condition a line fails, or `revenue` if it passes them all.
    """
    failures = (
        when(~condition.eqNullSafe(True), name)
        for name, condition in revenue_conditions(start_date).items()
    )
    outcome = coalesce(*failures, lit("revenue")).alias("outcome")
    month = truncate_to_month("billing_date").alias("month_start")
    return classified.groupBy("company", month, outcome).agg(*count_and_amount_aggs())


def find_duplicate_keys(customer_master: DataFrame, materials: DataFrame) -> DataFrame:
    """Return duplicate master data keys with their total and distinct row counts."""

    def find_table_duplicates(
        table_name: str, df: DataFrame, key_columns: Sequence[str]
    ) -> DataFrame:
        return (
            df.filter(all_not_null(*key_columns))
            .groupBy(*df.columns)
            .count()
            .groupBy(*key_columns)
            .agg(F.sum("count").alias("row_count"), count("*").alias("variant_count"))
            .filter("row_count > 1")
            .withColumnRenamed(key_columns[-1], "code")
            .withColumn("table_name", lit(table_name))
        )

    duplicates = union_batches(
        find_table_duplicates("customer_master", customer_master, CUSTOMER_MASTER_KEY),
        find_table_duplicates("materials", materials, ["material"]),
    )
    return duplicates.select(*MASTER_KEY, "row_count", "variant_count")


def find_unmatched_keys(
    revenue: DataFrame, customer_master: DataFrame, materials: DataFrame
) -> DataFrame:
    """Return customer and material keys of revenue lines that are missing from master data. Null keys never match."""
    unpivot_keys_sql = f"""
        stack(2, 'customer_master', bu, division, channel, customer,
                 'materials', NULL, NULL, NULL, material) AS ({", ".join(MASTER_KEY)})
    """
    revenue_by_key = (
        revenue.selectExpr(unpivot_keys_sql, "amount_payable")
        .groupBy(*MASTER_KEY)
        .agg(*count_and_amount_aggs())
    )
    master_keys = union_batches(
        customer_master.filter(all_not_null(*CUSTOMER_MASTER_KEY)).selectExpr(
            "'customer_master' AS table_name",
            "bu",
            "division",
            "channel",
            "customer AS code",
        ),
        materials.filter(all_not_null("material")).selectExpr(
            "'materials' AS table_name", "material AS code"
        ),
    )
    return join_null_safe(revenue_by_key, master_keys.distinct(), MASTER_KEY, "anti")


def find_near_miss_keys(revenue: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Return customer keys that match the customer master only after normalisation, with the matching master key.

    Normalisation ignores case, surrounding spaces and leading zeros. If several master keys match, the
    lexicographically smallest is returned.
    """
    normalised_keys = {
        f"loose_{name}": expr(f"upper(trim(LEADING '0' FROM trim({name})))")
        for name in CUSTOMER_MASTER_KEY
    }
    candidates = (
        customer_master.withColumns(normalised_keys)
        .groupBy(*normalised_keys)
        .agg(F.min(struct(*CUSTOMER_MASTER_KEY)).alias("card"))
    )
    revenue_by_key = revenue.groupBy(*CUSTOMER_MASTER_KEY).agg(*count_and_amount_aggs())
    unmatched = join_aggregated(
        revenue_by_key,
        customer_master.select(*CUSTOMER_MASTER_KEY).distinct(),
        CUSTOMER_MASTER_KEY,
        "anti",
    )
    return join_aggregated(
        unmatched.withColumns(normalised_keys),
        candidates,
        list(normalised_keys),
        "inner",
    ).selectExpr(
        *revenue_by_key.columns,
        *(f"card.{name} AS card_{name}" for name in CUSTOMER_MASTER_KEY),
    )


def find_exchange_rate_outliers(
    lines: DataFrame, local_currency: str, tolerance_percent: int = 10
) -> DataFrame:
    """Return lines whose exchange rate distorts the mart's unit price, with a `reason`.

    A rate is `missing` if it is null on a foreign currency line, which the mart then treats as local currency.
    It is `not positive` if zero or negative, and `implausible` if it deviates by more than `tolerance_percent`
    from the median positive rate for that currency and month.
    """
    keys = ["money", "month_start"]
    active_lines = lines.filter("cancelled IS NULL").withColumns(
        {
            "money": expr("nullif(upper(trim(currency)), '')"),
            "month_start": truncate_to_month("billing_date"),
        }
    )
    partition_clause = f"PARTITION BY {', '.join(keys)}"
    at_or_above_median = f"2 * sum(count) OVER ({partition_clause} ORDER BY exchange_rate) >= sum(count) OVER ({partition_clause})"
    median_rates = (
        active_lines.filter("exchange_rate > 0")
        .groupBy(*keys, "exchange_rate")
        .count()
        .withColumn("from_middle", expr(at_or_above_median))
        .groupBy(*keys)
        .agg(expr("min(exchange_rate) FILTER (WHERE from_middle) AS usual_rate"))
    )
    reason = f"""
        CASE WHEN exchange_rate IS NULL AND money != {sql_literal(local_currency)} THEN 'missing'
             WHEN exchange_rate <= 0 THEN 'not positive'
             WHEN abs(exchange_rate - usual_rate) * 100 > usual_rate * {tolerance_percent} THEN 'implausible' END
    """
    output_columns = [
        "company",
        "billing_doc",
        "billing_date",
        "material",
        "currency",
        "unit_price",
        "exchange_rate",
    ]
    flagged = join_aggregated(active_lines, median_rates, keys).select(
        *output_columns, "usual_rate", expr(reason).alias("reason")
    )
    return flagged.filter(all_not_null("reason"))


def find_undeclared_key_accounts(
    lines: DataFrame,
    customer_master: DataFrame,
    start_date: date,
    companies: Sequence[str] = ("1000", "1010"),
    channel: str = "02",
    regions: Sequence[str] = ("MB", "MN"),
) -> DataFrame:
    """Return key account customers with no customer master record in any of `regions`.

    These customers fall back to a default business unit.
    """
    is_key_account = (
        expr(sql_in("company", companies))
        & (col("channel") == channel)
        & (col("customer") != "")
    )
    billed_accounts = (
        lines.filter(is_key_account & (col("billing_date") >= start_date))
        .groupBy("customer", "company", "division")
        .agg(*count_and_amount_aggs(), F.min("billing_date").alias("first_billed"))
    )
    declared_customers = (
        customer_master.filter(sql_in("region", regions)).select("customer").distinct()
    )
    return join_aggregated(billed_accounts, declared_customers, ["customer"], "anti")
