"""Audit checks for missing, duplicate and unbalanced postings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, from_json

from ledgerloom.functions.amounts import cast_to_total_type, total
from ledgerloom.functions.codes import sql_constant
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import has_prefix, all_not_null
from ledgerloom.operators.balances import debit_credit_aggregates
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.graphs import connected_components
from ledgerloom.operators.joins import join_aggregated
from ledgerloom.operators.ordering import with_previous
from ledgerloom.settings import PAYABLE_ACCOUNTS, RECEIVABLE_ACCOUNTS, REVENUE_ACCOUNTS

DOCUMENT_KEY = ["company", "document_number"]


def unbalanced_documents(lines: DataFrame) -> DataFrame:
    """Return documents whose debits and credits differ, or that have a line with a null amount."""
    return (
        lines.filter(all_not_null(*DOCUMENT_KEY))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            F.min("posting_date").alias("posting_date"),
            count("*").alias("line_count"),
            expr("count_if(amount IS NULL) AS null_count"),
            *debit_credit_aggregates(),
        )
        .withColumn("difference", expr("debit - credit"))
        .filter("difference != 0 OR null_count > 0")
    )


def find_document_number_gaps(
    lines: DataFrame, range_starts: Sequence[int]
) -> DataFrame:
    """Find gaps in the ledger's document numbers, with the posting dates before and after each gap.

    A document number is a `series` prefix, often empty, followed by digits. The source numbers a series
    sequentially up to the next value in `range_starts`. The dates show which days to re-extract. Numbers with
    no trailing digits, or more than 38, cannot be checked: an extra row counts them in `unchecked_count`.
    """
    range_starts_sql = sql_constant(sorted({0, *range_starts}), "array<decimal(38,0)>")
    documents = materialize(
        lines.filter(all_not_null("document_number"))
        .groupBy("document_number")
        .agg(F.min("posting_date").alias("posting_date"))
        .withColumn("series", expr("trim(TRAILING '0123456789' FROM document_number)"))
        .withColumn(
            "number",
            expr(
                "try_cast(substr(document_number, length(series) + 1) AS DECIMAL(38,0))"
            ),
        )
        .drop("document_number")
    )
    numbered_documents = (
        documents.filter(all_not_null("number"))
        .groupBy("series", "number")
        .agg(F.min("posting_date").alias("posting_date"))
        .withColumn(
            "range_start",
            expr(f"array_max(filter({range_starts_sql}, start -> start <= number))"),
        )
    )
    gaps = (
        with_previous(
            numbered_documents, ["series", "range_start"], ["number", "posting_date"]
        )
        .filter("number - previous.number > 1")
        .selectExpr(
            "series",
            "range_start",
            "previous.number + 1 AS first_missing",
            "number - 1 AS last_missing",
            "number - previous.number - 1 AS missing_count",
            "previous.posting_date AS posted_before",
            "posting_date AS posted_after",
        )
    )
    unchecked_summary = documents.selectExpr(
        "count_if(number IS NULL) AS unchecked_count"
    )
    return union_batches(gaps, unchecked_summary.filter("unchecked_count > 0"))


def reconcile_billing(lines: DataFrame, billing: DataFrame) -> DataFrame:
    """Reconcile billed revenue with the revenue posted to the ledger, per document."""
    is_revenue = has_prefix("gl_account", REVENUE_ACCOUNTS)
    billed_revenue = billing.filter(is_revenue & col("cancelled").isNull()).selectExpr(
        "company", "accounting_doc AS document_number", "coalesce(total, 0) AS billed"
    )
    posted_revenue = lines.filter(
        is_revenue & col("reversed_with").isNull()
    ).selectExpr(*DOCUMENT_KEY, "-coalesce(amount, 0) AS posted")
    outcome_sql = """
        CASE WHEN posted_amount IS NULL THEN 'not_posted'
             WHEN billed_amount IS NULL THEN 'not_billed'
             WHEN difference = 0 THEN 'equal'
             ELSE 'differs' END
    """
    return (
        union_batches(billed_revenue, posted_revenue)
        .filter(all_not_null(*DOCUMENT_KEY))
        .groupBy(*DOCUMENT_KEY)
        .agg(
            cast_to_total_type(F.sum("billed")).alias("billed_amount"),
            cast_to_total_type(F.sum("posted")).alias("posted_amount"),
        )
        .withColumn(
            "difference",
            expr("coalesce(billed_amount, 0) - coalesce(posted_amount, 0)"),
        )
        .withColumn("outcome", expr(outcome_sql))
    )


def reconcile_intercompany(lines: DataFrame) -> DataFrame:
    """Reconcile intercompany receivables with the corresponding payables, per seller, buyer and month."""
    group_companies = materialize(
        lines.filter(all_not_null("company")).selectExpr("company AS party").distinct()
    )
    is_receivable = has_prefix("gl_account", RECEIVABLE_ACCOUNTS)
    pair_window = Window.partitionBy("seller", "buyer").orderBy("month_start")
    return (
        lines.filter(
            has_prefix("gl_account", RECEIVABLE_ACCOUNTS, PAYABLE_ACCOUNTS)
            & all_not_null("posting_date")
        )
        .withColumn("sells", is_receivable)
        .withColumn("party", expr("IF(sells, customer, vendor)"))
        .filter("party != company")
        .join(group_companies, "party", "semi")
        .groupBy(
            expr("IF(sells, company, party) AS seller"),
            expr("IF(sells, party, company) AS buyer"),
            truncate_to_month("posting_date").alias("month_start"),
        )
        .agg(
            total(expr("IF(sells, amount, 0)")).alias("receivable_change"),
            total(expr("IF(sells, 0, -amount)")).alias("payable_change"),
        )
        .withColumn("difference", expr("receivable_change - payable_change"))
        .withColumn("open_difference", F.sum("difference").over(pair_window))
    )


def find_duplicate_vendor_invoices(lines: DataFrame, within_days: int = 7) -> DataFrame:
    """Find invoices posted within `within_days` days of another with the same company, vendor and amount.

    Each invoice is compared only with the previous one, so a recurring charge produces no pairs.
    """
    match_keys = ["company", "vendor", "amount"]
    invoices = (
        lines.filter(
            has_prefix("gl_account", PAYABLE_ACCOUNTS)
            & all_not_null(*DOCUMENT_KEY, "vendor", "posting_date")
        )
        .filter("amount < 0 AND reversed_with IS NULL")
        .groupBy(*match_keys, "document_number")
        .agg(F.min("posting_date").alias("posting_date"))
    )
    return (
        with_previous(invoices, match_keys, ["posting_date", "document_number"])
        .selectExpr(
            *match_keys,
            "document_number",
            "posting_date",
            "previous.document_number AS previous_document",
            "datediff(posting_date, previous.posting_date) AS days_apart",
        )
        .filter(col("days_apart") <= within_days)
    )


def find_reversal_chains(lines: DataFrame) -> DataFrame:
    """Group documents with their reversals and re-reversals, and compute each chain's residual amount.

    The trial balance excludes all of a chain's lines, which is only safe if the `residual` is 0.
    """
    edges = lines.filter(
        "company IS NOT NULL AND document_number != '' AND reversed_with != ''"
    ).selectExpr(
        "to_json(array(company, document_number)) AS a",
        "to_json(array(company, reversed_with)) AS b",
    )
    members = (
        connected_components(edges)
        .withColumn("key", from_json("node", "array<string>"))
        .selectExpr("key[0] AS company", "key[1] AS document_number", "component")
    )
    chain_lines = lines.join(members, DOCUMENT_KEY)
    net_by_account = chain_lines.groupBy("component", "gl_account").agg(
        F.sum("amount").alias("net")
    )
    chains = (
        union_batches(members, net_by_account)
        .groupBy("component")
        .agg(
            F.min("document_number").alias("chain_id"),
            count("document_number").alias("chain_size"),
            total(F.abs("net")).alias("residual"),
        )
    )
    return join_aggregated(members, chains, ["component"]).drop("component")
