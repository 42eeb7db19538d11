"""Monthly movements, stored closing balances and the roll-forward that combines them."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    explode,
    expr,
    lead,
    lit,
    max_by,
)

from ledgerloom.functions.amounts import (
    cast_to_total_type,
    credit_amount,
    debit_amount,
    null_to_zero,
    total,
)
from ledgerloom.functions.dates import truncate_to_month, month_offsets
from ledgerloom.operators.conform import union_batches


def debit_credit_aggregates() -> list[Column]:
    """Return aggregates that sum positive `amount` values as `debit` and negated negative ones as `credit`."""
    return [
        total(debit_amount("amount")).alias("debit"),
        total(credit_amount("amount")).alias("credit"),
    ]


def aggregate_monthly_movements(postings: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate `debit`, `credit` and `line_count` per key and `month_start`."""
    by_month = postings.groupBy(
        *keys, truncate_to_month("posting_date").alias("month_start")
    )
    return by_month.agg(*debit_credit_aggregates(), count("*").alias("line_count"))


def get_net_closing_balances(
    balances: DataFrame, keys: Sequence[str], month: date
) -> DataFrame:
    """Return each key's signed closing balance for `month` as `net`, deduplicating by highest `balance_id`."""
    net = cast_to_total_type(
        null_to_zero("closing_debit") - null_to_zero("closing_credit")
    )
    return (
        balances.filter(col("month_start") == month)
        .groupBy(*keys)
        .agg(max_by(net, null_to_zero("balance_id")).alias("net"))
    )


def compute_running_balances(
    movements: DataFrame,
    initial_balances: DataFrame | None,
    keys: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute `debit`, `credit` and signed `closing` for each key and month with an initial balance or movement.

    The opening balance of `first_month` is the `net` of `initial_balances` plus all earlier movements.
    """
    entries = movements.filter(col("month_start") <= last_month).selectExpr(
        *keys,
        f"greatest(month_start, DATE '{first_month}') AS month_start",
        f"IF(month_start >= DATE '{first_month}', debit, 0) AS debit",
        f"IF(month_start >= DATE '{first_month}', credit, 0) AS credit",
        "debit - credit AS net",
    )
    if initial_balances is not None:
        entries = union_batches(
            entries,
            initial_balances.select(
                *keys, "net", lit(first_month).alias("month_start")
            ),
        )
    # Each key has about one row per month here. Repartition once so the groupBy and later windows share a shuffle.
    return (
        entries.repartition(*keys)
        .groupBy(*keys, "month_start")
        .agg(*(total(name).alias(name) for name in ("debit", "credit", "net")))
        .withColumn(
            "closing",
            F.sum("net").over(Window.partitionBy(*keys).orderBy("month_start")),
        )
        .drop("net")
    )


def carry_forward(
    balances: DataFrame, keys: Sequence[str], last_month: date
) -> DataFrame:
    """Forward-fill the output of `compute_running_balances` over months without movements, through `last_month`."""
    next_active_month = lead("month_start").over(
        Window.partitionBy(*keys).orderBy("month_start")
    )
    return (
        balances.withColumn(
            "held_until", coalesce(add_months(next_active_month, -1), lit(last_month))
        )
        .withColumn("idle_months", explode(month_offsets("month_start", "held_until")))
        .selectExpr(
            *keys,
            "add_months(month_start, idle_months) AS month_start",
            "IF(idle_months = 0, debit, 0) AS debit",
            "IF(idle_months = 0, credit, 0) AS credit",
            "closing",
        )
    )


def with_opening_balance(balances: DataFrame) -> DataFrame:
    """Add the signed `opening` balance. It equals the previous month's closing but is derived from the current row."""
    return balances.withColumn(
        "opening", cast_to_total_type(expr("closing - debit + credit"))
    )


def roll_forward(
    movements: DataFrame,
    initial_balances: DataFrame | None,
    keys: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Compute opening, movement and closing debits and credits per key and month through `last_month`.

    Keys with an initial balance start in `first_month`, others with their first movement. Keys are never dropped.
    """
    dense_balances = carry_forward(
        compute_running_balances(
            movements, initial_balances, keys, first_month, last_month
        ),
        keys,
        last_month,
    )
    return with_opening_balance(dense_balances).select(
        *keys,
        debit_amount("opening").alias("opening_debit"),
        credit_amount("opening").alias("opening_credit"),
        "debit",
        "credit",
        debit_amount("closing").alias("closing_debit"),
        credit_amount("closing").alias("closing_credit"),
        "month_start",
    )
