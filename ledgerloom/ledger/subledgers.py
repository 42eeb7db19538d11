"""Monthly balances per customer and per vendor.

Unlike the trial balance, subledgers include reversed postings, because a counterparty's statement shows
both the invoice and its reversal.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr, when

from ledgerloom import schemas
from ledgerloom.functions.amounts import total
from ledgerloom.functions.predicates import (
    has_prefix,
    in_months,
    is_counterparty,
    all_not_null,
)
from ledgerloom.ledger.trial import ACCOUNT_KEYS, get_latest_accounts
from ledgerloom.operators.balances import (
    get_net_closing_balances,
    aggregate_monthly_movements,
    roll_forward,
)
from ledgerloom.operators.conform import align_to_schema, union_batches
from ledgerloom.periods import month_end, month_start
from ledgerloom.settings import PAYABLE_ACCOUNTS, RECEIVABLE_ACCOUNTS

CUSTOMER_KEYS = ["company", "customer", "gl_account"]
VENDOR_KEYS = ["company", "vendor", "gl_account"]
ACCOUNT_MONTH_KEYS = ["company", "gl_account", "month_start"]


def filter_receivable_postings(gl_lines: DataFrame) -> DataFrame:
    """Keep postings on receivable accounts whose customer is non-null and is not the company itself."""
    return gl_lines.filter(
        has_prefix("gl_account", RECEIVABLE_ACCOUNTS) & is_counterparty("customer")
    )


def filter_payable_postings(gl_lines: DataFrame) -> DataFrame:
    """Keep postings on payable accounts whose vendor is non-null and is not the company itself."""
    return gl_lines.filter(
        has_prefix("gl_account", PAYABLE_ACCOUNTS) & is_counterparty("vendor")
    )


def aggregate_customer_movements(
    gl_lines: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Aggregate debits and credits per company, customer, account and month."""
    return aggregate_monthly_movements(
        filter_receivable_postings(gl_lines).filter(
            in_months("posting_date", start_month, end_month)
        ),
        CUSTOMER_KEYS,
    )


def get_customer_closing_balances(stored_balances: DataFrame, month: date) -> DataFrame:
    """Return each customer's stored closing balance for `month` as `net`."""
    return get_net_closing_balances(
        stored_balances.filter(
            is_counterparty("customer") & all_not_null("gl_account")
        ),
        CUSTOMER_KEYS,
        month,
    )


def receivable_balances(
    gl_lines: DataFrame, stored_balances: DataFrame, anchor_month: date, end_month: date
) -> DataFrame:
    """Roll each customer's stored closing balance for `anchor_month` forward through `end_month`."""
    start_month = month_start(anchor_month, 1)
    movements = aggregate_customer_movements(gl_lines, start_month, end_month)
    return roll_forward(
        movements,
        get_customer_closing_balances(stored_balances, anchor_month),
        CUSTOMER_KEYS,
        start_month,
        end_month,
    )


def payable_balances(
    gl_lines: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Compute each vendor's monthly balance. Postings before `start_month` form the opening balance."""
    postings = filter_payable_postings(gl_lines).filter(
        col("posting_date") <= month_end(end_month)
    )
    return roll_forward(
        aggregate_monthly_movements(postings, VENDOR_KEYS),
        None,
        VENDOR_KEYS,
        start_month,
        end_month,
    )


def compute_unallocated_payables(
    gl_lines: DataFrame, closing_balances: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Carry forward each payable account's stored `net`, less its vendors' opening balances, as a constant monthly balance."""
    prior_postings = filter_payable_postings(gl_lines).filter(
        col("posting_date") < start_month
    )
    allocated = prior_postings.groupBy(*ACCOUNT_KEYS).agg(
        total("amount").alias("explained")
    )
    unallocated = (
        closing_balances.filter(has_prefix("gl_account", PAYABLE_ACCOUNTS))
        .join(allocated, ACCOUNT_KEYS, "left")
        .selectExpr(*ACCOUNT_KEYS, "net - coalesce(explained, 0) AS net")
    )
    return roll_forward(
        aggregate_monthly_movements(gl_lines.limit(0), ACCOUNT_KEYS),
        unallocated,
        ACCOUNT_KEYS,
        start_month,
        end_month,
    )


def has_debit_balance() -> Column:
    """Return a predicate that matches balance rows with a positive closing debit."""
    return col("closing_debit") > 0


def sum_balances(balances: DataFrame) -> DataFrame:
    """Aggregate the six balance measures from counterparty to account level. Debits and credits are not netted."""
    return balances.groupBy(*ACCOUNT_MONTH_KEYS).agg(
        *(total(name).alias(name) for name in schemas.BALANCE_MEASURES)
    )


def to_trial_balance_rows(balances: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Convert customer or vendor balances to trial balance rows. Unlisted accounts have a null name."""
    account_balances = sum_balances(balances).join(
        get_latest_accounts(gl_accounts), "gl_account", "left"
    )
    return align_to_schema(account_balances, schemas.TRIAL_BALANCE)


def compute_rollup_gap(balances: DataFrame) -> DataFrame:
    """Compute what the trial balance omits per account and month by excluding settled and overpaid customers."""
    is_debtor = has_debit_balance()
    omitted_measures = {
        "omitted_debit": "debit",
        "omitted_credit": "credit",
        "omitted_closing": "closing_credit",
    }
    return (
        balances.groupBy(*ACCOUNT_MONTH_KEYS)
        .agg(
            count_if(is_debtor).alias("debtor_count"),
            count_if(~is_debtor).alias("omitted_count"),
            total("closing_debit").alias("reported_closing"),
            *(
                total(when(~is_debtor, col(measure))).alias(name)
                for name, measure in omitted_measures.items()
            ),
        )
        .withColumn("true_net", expr("reported_closing - omitted_closing"))
    )


def detect_balance_drift(
    gl_lines: DataFrame,
    stored_balances: DataFrame,
    seed_month: date,
    anchor_month: date,
) -> DataFrame:
    """Find customers whose stored `anchor_month` closing balance differs from that of `seed_month` plus the postings since."""
    postings = filter_receivable_postings(gl_lines).filter(
        in_months("posting_date", month_start(seed_month, 1), anchor_month)
    )
    entries = union_batches(
        get_customer_closing_balances(stored_balances, anchor_month).withColumnRenamed(
            "net", "stored"
        ),
        get_customer_closing_balances(stored_balances, seed_month).withColumnRenamed(
            "net", "amount"
        ),
        postings.select(*CUSTOMER_KEYS, "amount"),
    )
    return (
        entries.groupBy(*CUSTOMER_KEYS)
        .agg(total("stored").alias("stored_net"), total("amount").alias("ledger_net"))
        .withColumn("drift", expr("stored_net - ledger_net"))
        .filter("drift != 0")
    )
