"""The monthly trial balance and its chart of accounts."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, explode, expr, lit, month, year

from ledgerloom import schemas
from ledgerloom.functions.amounts import total
from ledgerloom.functions.codes import join_strings, sql_in
from ledgerloom.functions.dates import compact_date
from ledgerloom.functions.predicates import has_prefix, all_not_null
from ledgerloom.operators.aggregates import get_last_per_key
from ledgerloom.operators.balances import (
    get_net_closing_balances,
    aggregate_monthly_movements,
    roll_forward,
)
from ledgerloom.operators.conform import align_to_schema
from ledgerloom.operators.graphs import find_ancestors
from ledgerloom.operators.joins import flag_members
from ledgerloom.periods import month_start
from ledgerloom.settings import PAYABLE_ACCOUNTS, RECEIVABLE_ACCOUNTS

ACCOUNT_KEYS = ["company", "gl_account"]


def get_latest_accounts(gl_accounts: DataFrame) -> DataFrame:
    """Deduplicate the chart of accounts, keeping the name and parent from each account's latest entry."""
    valid_entries = gl_accounts.filter(all_not_null("gl_account"))
    return get_last_per_key(
        valid_entries,
        ["gl_account"],
        ["account_name", "parent_account"],
        order="entry_id",
    )


def build_account_grid(gl_accounts: DataFrame, companies: Sequence[str]) -> DataFrame:
    """Return one row per company and listed account, with the account name."""
    company = explode(lit(list(companies)).cast("array<string>")).alias("company")
    return get_latest_accounts(gl_accounts).select(
        company, "gl_account", "account_name"
    )


def filter_trial_balance_postings(gl_lines: DataFrame, start_month: date) -> DataFrame:
    """Keep postings that affect the trial balance. Receivables and payables are tracked in the subledgers instead."""
    is_subledger_account = has_prefix(
        "gl_account", RECEIVABLE_ACCOUNTS, PAYABLE_ACCOUNTS
    )
    return gl_lines.filter(
        (col("posting_date") >= start_month)
        & col("reversed_with").isNull()
        & ~is_subledger_account
    )


def account_movements(gl_lines: DataFrame, start_month: date) -> DataFrame:
    """Aggregate debits and credits per company, account and month from `start_month` onwards."""
    return aggregate_monthly_movements(
        filter_trial_balance_postings(gl_lines, start_month), ACCOUNT_KEYS
    )


def trial_balance(
    gl_lines: DataFrame,
    gl_accounts: DataFrame,
    stored_balances: DataFrame,
    companies: Sequence[str],
    start_month: date,
    end_month: date,
) -> DataFrame:
    """Return one row per company, listed account and month, seeded with the stored closing balances before `start_month`.

    The ledger is aggregated to monthly totals in a single pass; all later steps use those totals.
    """
    grid = build_account_grid(gl_accounts, companies)
    closing_balances = get_net_closing_balances(
        stored_balances, ACCOUNT_KEYS, month_start(start_month, -1)
    )
    seed_balances = closing_balances.unionByName(
        grid.selectExpr(*ACCOUNT_KEYS, "0 AS net")
    )
    balances = roll_forward(
        account_movements(gl_lines, start_month),
        seed_balances,
        ACCOUNT_KEYS,
        start_month,
        end_month,
    )
    return align_to_schema(balances.join(grid, ACCOUNT_KEYS), schemas.TRIAL_BALANCE)


def build_movement_report(
    gl_lines: DataFrame,
    gl_accounts: DataFrame,
    companies: Sequence[str],
    start_month: date,
) -> DataFrame:
    """Return monthly movements sorted by period. `is_listed` is false for rows the trial balance omits."""
    movement_key = join_strings(
        ";", "company", "gl_account", compact_date("month_start")
    )
    return (
        flag_members(
            account_movements(gl_lines, start_month),
            gl_accounts,
            ["gl_account"],
            "in_chart",
        )
        .select(
            year("month_start").alias("posting_year"),
            month("month_start").alias("posting_month"),
            *ACCOUNT_KEYS,
            "debit",
            "credit",
            movement_key.alias("movement_key"),
            expr(
                f"in_chart AND coalesce({sql_in('company', companies)}, false) AS is_listed"
            ),
        )
        .orderBy("posting_year", "posting_month", *ACCOUNT_KEYS)
    )


def roll_up_hierarchy(gl_lines: DataFrame, gl_accounts: DataFrame) -> DataFrame:
    """Aggregate the monthly movements of each account and all its descendants, at any depth."""
    accounts = get_latest_accounts(gl_accounts)
    ancestors = find_ancestors(
        accounts.selectExpr("gl_account AS node", "parent_account AS parent")
    )
    movements = aggregate_monthly_movements(
        gl_lines.filter("posting_date IS NOT NULL AND reversed_with IS NULL"),
        ACCOUNT_KEYS,
    )
    return (
        movements.join(ancestors, expr("gl_account = node"))
        .groupBy("company", col("ancestor").alias("gl_account"), "month_start")
        .agg(
            total("debit").alias("debit"),
            total("credit").alias("credit"),
            count("*").alias("account_count"),
        )
        .join(accounts, "gl_account")
        .select(
            *ACCOUNT_KEYS,
            "month_start",
            "account_name",
            "debit",
            "credit",
            "account_count",
        )
    )
