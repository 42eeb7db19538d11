"""Prediction of days to payment for customer invoices.

Payment behaviour is stable per customer, so the model uses each customer's median delay, shrunk towards
the global median. Fewer invoices mean stronger shrinkage, and new customers get the global median.
"""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, median

from ledgerloom.functions.amounts import null_to_zero
from ledgerloom.functions.predicates import has_prefix, all_not_null
from ledgerloom.operators.joins import join_aggregated
from ledgerloom.settings import RECEIVABLE_ACCOUNTS

INVOICE_KEY = ["company", "document_number", "customer", "posting_date"]


def build_invoice_payments(lines: DataFrame) -> DataFrame:
    """Return each customer invoice with its latest clearing date and the `actual_days` from posting to clearing."""
    return (
        lines.filter(
            has_prefix("gl_account", RECEIVABLE_ACCOUNTS) & all_not_null(*INVOICE_KEY)
        )
        .filter("amount > 0 AND reversed_with IS NULL")
        .groupBy(*INVOICE_KEY)
        .agg(F.max("clearing_date").alias("cleared_on"))
        .withColumn(
            "actual_days",
            expr(
                "IF(cleared_on >= posting_date, datediff(cleared_on, posting_date), NULL)"
            ),
        )
    )


@dataclass(frozen=True)
class DelayModel:
    """Median delay and invoice count per customer, plus a single-row DataFrame with the global median."""

    customers: DataFrame
    overall: DataFrame

    @classmethod
    def fit(cls, invoices: DataFrame, cleared_before: date) -> "DelayModel":
        """Fit on invoices cleared before the cutoff. Each median keeps one counter per distinct delay."""
        training_df = invoices.filter(
            all_not_null("actual_days") & (col("cleared_on") < cleared_before)
        )
        customer_stats = training_df.groupBy("customer").agg(
            median("actual_days").alias("usual_days"), count("*").alias("seen")
        )
        return cls(
            customer_stats, training_df.select(null_to_zero(median("actual_days")))
        )

    def predict(self, invoices: DataFrame, prior_weight: float = 0.25) -> DataFrame:
        """Add `predicted_days`, weighting the global median as `prior_weight` extra invoices per customer."""
        weighted_days = null_to_zero(expr("usual_days * seen"))
        invoice_count = null_to_zero("seen")
        prediction = (weighted_days + self.overall.scalar() * prior_weight) / (
            invoice_count + prior_weight
        )
        return join_aggregated(invoices, self.customers, ["customer"]).select(
            *invoices.columns, prediction.alias("predicted_days")
        )
