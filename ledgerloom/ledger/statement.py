"""Profit-and-loss statements, computed by the source system and delivered as label/value records."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, struct, substring, when

from ledgerloom import schemas
from ledgerloom.functions.amounts import cast_to_total_type, null_to_zero, total
from ledgerloom.functions.codes import map_lookup, strip_leading_zeros
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import has_prefix, in_months
from ledgerloom.operators.aggregates import pivot_last, year_to_date_window
from ledgerloom.operators.conform import align_to_schema, union_batches
from ledgerloom.operators.ordering import with_running_sums
from ledgerloom.settings import EXPENSE_ACCOUNTS, INCOME_ACCOUNTS
from ledgerloom.sources.payloads import STATEMENT, extract_typed_records

# Map source labels to columns. Labels match the column names, except for this indented one.
INDENTED_LABELS = {"other_financial_expense": "   - other_financial_expense"}
LABEL_TO_COLUMN = {
    INDENTED_LABELS.get(name, name): name for name in schemas.STATEMENT_AMOUNTS.names
}

# SQL expression for the expected value of each subtotal.
SUBTOTALS = {
    "net_revenue": "gross_revenue - deductions",
    "gross_profit": "net_revenue - cost_of_sales",
    "financial_expense": "interest_expense + other_financial_expense",
    "operating_profit": "gross_profit + financial_income - financial_expense - selling_expense - admin_expense",
    "other_profit": "other_income - other_expense",
    "profit_before_tax": "operating_profit + other_profit",
    "profit_after_tax": "profit_before_tax - current_tax - deferred_tax",
}

# The statement line that each account prefix rolls up to.
ACCOUNT_PREFIX_TO_LINE = {
    "511": "gross_revenue",
    "515": "financial_income",
    "521": "deductions",
    "632": "cost_of_sales",
    "635": "financial_expense",
    "641": "selling_expense",
    "642": "admin_expense",
    "711": "other_income",
    "811": "other_expense",
    "821": "profit_tax",
}
INCOME_LINES = ("gross_revenue", "financial_income", "other_income")

STATEMENT_KEYS = ["company", "month_start"]


def parse_statement_records(responses: DataFrame) -> DataFrame:
    """Parse statement pages into `label`/`value` records with their request metadata and position."""
    metadata_cols = ["company", "date_from", "fetched_at", "page_id", "record_number"]
    records = extract_typed_records(responses, STATEMENT, metadata_cols)
    return records.withColumnsRenamed(
        {"date_from": "month_start", "record_number": "position"}
    )


def number_records(responses: DataFrame) -> DataFrame:
    """Number each response's records from 1 across its pages. Expects one response per company and month."""
    records = parse_statement_records(responses).drop("fetched_at")
    numbered = with_running_sums(
        records, STATEMENT_KEYS, ["page_id", "position"], {"record_number": lit(1)}
    )
    return numbered.selectExpr(
        *STATEMENT_KEYS, "record_number", "label AS line_label", "value AS line_value"
    )


def pivot_statements(records: DataFrame, keys: list[str]) -> DataFrame:
    """Pivot to one column per statement line, keeping the last record per label. Amounts are not recomputed."""
    return pivot_last(
        records, keys, LABEL_TO_COLUMN, order=struct("page_id", "position")
    )


def statements(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Return one wide row per requested company and month, with null amounts if there is no response."""
    requested_keys = requests.selectExpr("company", "date_from AS month_start")
    statements_df = pivot_statements(
        union_batches(parse_statement_records(responses), requested_keys),
        STATEMENT_KEYS,
    )
    return align_to_schema(statements_df, schemas.PNL_STATEMENT)


def find_subtotal_mismatches(statements_df: DataFrame) -> DataFrame:
    """Find subtotals that do not match their components. Nulls count as 0, as a reader would interpret them."""
    stack_args = ", ".join(
        f"'{name}', {name}, CAST({formula} AS DECIMAL(38,2))"
        for name, formula in SUBTOTALS.items()
    )
    return (
        statements_df.withColumns(
            {name: null_to_zero(name) for name in schemas.STATEMENT_AMOUNTS.names}
        )
        .selectExpr(
            *STATEMENT_KEYS,
            f"stack({len(SUBTOTALS)}, {stack_args}) AS (subtotal, reported, recomputed)",
        )
        .withColumn("difference", expr("reported - recomputed"))
        .filter("difference != 0")
    )


def reconcile_with_ledger(
    statements_df: DataFrame, gl_lines: DataFrame, start_month: date, end_month: date
) -> DataFrame:
    """Reconcile each statement line from `start_month` through `end_month` with its accounts' unreversed postings.

    Profit tax is the sum of current and deferred tax. Lines missing from a statement are marked `not_stated`.
    """
    stated_exprs = {name: name for name in ACCOUNT_PREFIX_TO_LINE.values()}
    stated_exprs["profit_tax"] = (
        "coalesce(current_tax + deferred_tax, current_tax, deferred_tax)"
    )
    stack_args = ", ".join(
        f"'{name}', CAST({amount_expr} AS DECIMAL(38,2))"
        for name, amount_expr in stated_exprs.items()
    )
    line_name = map_lookup(
        ACCOUNT_PREFIX_TO_LINE, substring("gl_account", 1, 3), None
    ).alias("line_name")
    ledger_totals = (
        gl_lines.filter(
            has_prefix("gl_account", *ACCOUNT_PREFIX_TO_LINE)
            & in_months("posting_date", start_month, end_month)
        )
        .filter("reversed_with IS NULL")
        .groupBy(
            "company", truncate_to_month("posting_date").alias("month_start"), line_name
        )
        .agg(F.sum("amount").alias("net"))
    )
    signed_amount = when(col("line_name").isin(*INCOME_LINES), -col("net")).otherwise(
        col("net")
    )
    outcome_expr = "CASE WHEN difference IS NULL THEN 'not_stated' WHEN difference = 0 THEN 'equal' ELSE 'differs' END"
    return (
        statements_df.selectExpr(
            *STATEMENT_KEYS,
            f"stack({len(stated_exprs)}, {stack_args}) AS (line_name, stated_amount)",
        )
        .join(ledger_totals, [*STATEMENT_KEYS, "line_name"], "left")
        .select(
            *STATEMENT_KEYS,
            "line_name",
            "stated_amount",
            cast_to_total_type(null_to_zero(signed_amount)).alias("ledger_amount"),
        )
        .withColumn("difference", expr("stated_amount - ledger_amount"))
        .withColumn("outcome", expr(outcome_expr))
    )


def profit_center_results(gl_lines: DataFrame, billing_lines: DataFrame) -> DataFrame:
    """Aggregate monthly income, expense, profit and billed sales per company and profit centre.

    Profit centres are zero-padded in billing but not in the ledger, so leading zeros are stripped from both.
    """
    is_income = has_prefix("gl_account", *INCOME_ACCOUNTS)
    is_expense = has_prefix("gl_account", *EXPENSE_ACCOUNTS)
    pnl_postings = gl_lines.filter(
        col("reversed_with").isNull() & (is_income | is_expense)
    ).select(
        "company",
        "profit_center",
        col("posting_date").alias("day"),
        when(is_income, -col("amount")).alias("income"),
        when(is_expense, col("amount")).alias("expense"),
    )
    billed_sales = billing_lines.filter("cancelled IS NULL").selectExpr(
        "company", "profit_center", "billing_date AS day", "total AS billed"
    )
    return (
        union_batches(pnl_postings, billed_sales)
        .filter("day IS NOT NULL")
        .withColumns(
            {
                "profit_center": strip_leading_zeros("profit_center"),
                "month_start": truncate_to_month("day"),
            }
        )
        .groupBy("company", "profit_center", "month_start")
        .agg(*(total(name).alias(name) for name in ("income", "expense", "billed")))
        .withColumn("profit", expr("income - expense"))
        .withColumn(
            "profit_ytd",
            F.sum("profit").over(year_to_date_window("company", "profit_center")),
        )
        .select(
            "company",
            "profit_center",
            "month_start",
            "income",
            "expense",
            "profit",
            "profit_ytd",
            "billed",
        )
    )
