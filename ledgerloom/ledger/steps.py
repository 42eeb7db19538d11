"""Individual steps of the ledger job, each run on its full input in `data_dir`.

They expose the job's intermediate results, which helps when debugging an incorrect figure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    bool_or,
    col,
    date_add,
    explode,
    lit,
    trunc,
)

from ledgerloom.functions.amounts import credit_amount, debit_amount, null_to_zero
from ledgerloom.functions.dates import (
    compact_date,
    truncate_to_month,
    month_spine,
    month_offsets,
)
from ledgerloom.functions.predicates import has_prefix, in_months, is_counterparty
from ledgerloom.ledger import statement, subledgers, trial
from ledgerloom.ledger.subledgers import CUSTOMER_KEYS
from ledgerloom.operators import aggregates, balances
from ledgerloom.operators.execution import spread
from ledgerloom.periods import month_start
from ledgerloom.settings import DEFAULT_SETTINGS, PAYABLE_ACCOUNTS, RECEIVABLE_ACCOUNTS
from ledgerloom.sources.inputs import Inputs
from ledgerloom.sources.payloads import STATEMENT, filter_feed_pages

# Columns used to identify a posting in the output.
POSTING_COLUMNS = (
    "company",
    "document_number",
    "posting_date",
    "gl_account",
    "customer",
    "amount",
)


def _read_gl_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["gl_lines"]


def _compute_running_receivables(spark: SparkSession, data_dir: str) -> DataFrame:
    inputs = Inputs(spark, data_dir)
    start_month = DEFAULT_SETTINGS.history_start
    end_month = DEFAULT_SETTINGS.next_month
    seed_balances = subledgers.get_customer_closing_balances(
        inputs.balances("receivable"), DEFAULT_SETTINGS.seed_month
    )
    movements = subledgers.aggregate_customer_movements(
        inputs["gl_lines"], start_month, end_month
    )
    return balances.compute_running_balances(
        movements, seed_balances, CUSTOMER_KEYS, start_month, end_month
    )


def table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored ledger with its declared schema."""
    return _read_gl_lines(spark, data_dir)


def filter_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep postings in the months covered by the trial balance, dropping earlier and future-dated ones."""
    in_period = in_months(
        "posting_date", DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    )
    return _read_gl_lines(spark, data_dir).filter(in_period).select(*POSTING_COLUMNS)


def filter_prefix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep postings whose account is non-null and is not a receivable or payable account."""
    is_subledger_account = has_prefix(
        "gl_account", RECEIVABLE_ACCOUNTS, PAYABLE_ACCOUNTS
    )
    return (
        _read_gl_lines(spark, data_dir)
        .filter(~is_subledger_account)
        .select(*POSTING_COLUMNS)
    )


def filter_null_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exclude reversals and reversed postings."""
    return (
        _read_gl_lines(spark, data_dir)
        .filter("reversed_with IS NULL")
        .select(*POSTING_COLUMNS)
    )


def filter_self_trade(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep postings whose customer is non-null and is not the posting company itself."""
    return (
        _read_gl_lines(spark, data_dir)
        .filter(is_counterparty("customer"))
        .select(*POSTING_COLUMNS)
    )


def filter_debit_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep stored customer balances with a positive closing debit."""
    return (
        Inputs(spark, data_dir)
        .balances("receivable")
        .filter(subledgers.has_debit_balance())
    )


def month_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the reporting year and month to each posting."""
    year = F.year("posting_date").alias("posting_year")
    month = F.month("posting_date").alias("posting_month")
    return _read_gl_lines(spark, data_dir).select(
        *POSTING_COLUMNS,
        year,
        month,
        truncate_to_month("posting_date").alias("month_start"),
    )


def shift_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each posting's adjacent periods and the last run date whose lookback window still includes it."""
    return _read_gl_lines(spark, data_dir).select(
        *POSTING_COLUMNS,
        add_months(truncate_to_month("posting_date"), -1).alias("previous_month"),
        add_months(truncate_to_month("posting_date"), 1).alias("next_month"),
        add_months(trunc("posting_date", "year"), 12).alias("next_year"),
        date_add("posting_date", DEFAULT_SETTINGS.lookback_days).alias(
            "reloaded_until"
        ),
    )


def format_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the posting date in compact format (used in source requests) and ISO format (used in exports)."""
    iso_date = col("posting_date").cast("string").alias("iso_date")
    return _read_gl_lines(spark, data_dir).select(
        *POSTING_COLUMNS, compact_date("posting_date").alias("compact_date"), iso_date
    )


def split_sign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each posting's signed amount into non-negative debit and credit columns."""
    debit_credit_cols = debit_amount("amount").alias("debit"), credit_amount(
        "amount"
    ).alias("credit")
    return _read_gl_lines(spark, data_dir).select(*POSTING_COLUMNS, *debit_credit_cols)


def last_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most recently written closing balance per book, company, customer, account and month."""
    stored_balances = Inputs(spark, data_dir)["stored_balances"]
    keys = ["book", *CUSTOMER_KEYS, "month_start"]
    return aggregates.get_last_per_key(
        stored_balances, keys, ["closing_debit", "closing_credit"], order="balance_id"
    )


def sort_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all postings into monthly movements per company and account, sorted by period."""
    return balances.aggregate_monthly_movements(
        _read_gl_lines(spark, data_dir), trial.ACCOUNT_KEYS
    ).orderBy("month_start", *trial.ACCOUNT_KEYS)


def join_cross_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross every month of the history with each company and account in the chart of accounts or the ledger."""
    inputs = Inputs(spark, data_dir)
    listed_accounts = trial.build_account_grid(
        inputs["gl_accounts"], DEFAULT_SETTINGS.companies
    ).selectExpr(*trial.ACCOUNT_KEYS, "true AS is_listed")
    posted_accounts = inputs["gl_lines"].selectExpr(
        *trial.ACCOUNT_KEYS, "false AS is_listed"
    )
    accounts = (
        listed_accounts.unionByName(posted_accounts)
        .groupBy(*trial.ACCOUNT_KEYS)
        .agg(bool_or("is_listed").alias("is_listed"))
    )
    return accounts.withColumn(
        "month_start",
        explode(
            month_spine(DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month)
        ),
    )


def join_with_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left-join monthly movements to the trial balance grid, filling months without postings with 0."""
    inputs = Inputs(spark, data_dir)
    start_month = DEFAULT_SETTINGS.history_start
    month = explode(month_spine(start_month, DEFAULT_SETTINGS.current_month)).alias(
        "month_start"
    )
    grid = trial.build_account_grid(
        inputs["gl_accounts"], DEFAULT_SETTINGS.companies
    ).select(*trial.ACCOUNT_KEYS, month)
    joined = grid.join(
        trial.account_movements(inputs["gl_lines"], start_month), grid.columns, "left"
    )
    return joined.withColumns(
        {name: null_to_zero(name) for name in ("debit", "credit", "line_count")}
    )


def customer_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate monthly debits and credits per company, customer and receivable account, including reversals."""
    return balances.aggregate_monthly_movements(
        subledgers.filter_receivable_postings(_read_gl_lines(spark, data_dir)),
        CUSTOMER_KEYS,
    )


def date_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate one row per customer account and month, from its first posting through next month."""
    postings = subledgers.filter_receivable_postings(_read_gl_lines(spark, data_dir))
    return (
        postings.groupBy(*CUSTOMER_KEYS)
        .agg(truncate_to_month(F.min("posting_date")).alias("first_month"))
        .withColumn(
            "step",
            explode(month_offsets("first_month", lit(DEFAULT_SETTINGS.next_month))),
        )
        .selectExpr(*CUSTOMER_KEYS, "add_months(first_month, step) AS month_start")
    )


def resume_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the signed customer balances that an incremental refresh starts from to avoid reading all history."""
    return subledgers.get_customer_closing_balances(
        Inputs(spark, data_dir).balances("receivable"), DEFAULT_SETTINGS.open_month
    )


def join_carry_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full-outer-join the open month's customer closing balances with the following month's movements."""
    month = month_start(DEFAULT_SETTINGS.open_month, 1)
    movements = subledgers.aggregate_customer_movements(
        _read_gl_lines(spark, data_dir), month, month
    )
    joined = resume_balances(spark, data_dir).join(movements, CUSTOMER_KEYS, "full")
    amount_cols = (
        null_to_zero(name).alias(name) for name in ("net", "debit", "credit")
    )
    return joined.select(
        *CUSTOMER_KEYS, col("net").isNull().alias("is_new"), *amount_cols
    )


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signed closing balance for every month with activity."""
    return _compute_running_receivables(spark, data_dir)


def opening_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signed opening and closing balances for every month with activity."""
    return balances.with_opening_balance(_compute_running_receivables(spark, data_dir))


def carry_forward(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each customer's signed closing balance for every month, forward-filling months without activity."""
    return balances.carry_forward(
        _compute_running_receivables(spark, data_dir),
        CUSTOMER_KEYS,
        DEFAULT_SETTINGS.next_month,
    )


def sum_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all stored customer balances to account level, without netting."""
    return subledgers.sum_balances(Inputs(spark, data_dir).balances("receivable"))


def pivot_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot every ingested version of each profit-and-loss statement into one wide row per fetch."""
    pages = spread(
        filter_feed_pages(Inputs(spark, data_dir)["erp_pages"], STATEMENT), "page_id"
    )
    return statement.pivot_statements(
        statement.parse_statement_records(pages),
        [*statement.STATEMENT_KEYS, "fetched_at"],
    )
