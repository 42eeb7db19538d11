"""Predefined estimation and prediction queries over the tables in `data_dir`."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, expr

from ledgerloom.billing.queries import load_classified_lines
from ledgerloom.models import anomalies, clusters, forecast, payments, sketches, units
from ledgerloom.sales.queries import build_sales_facts
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.inputs import Inputs

# Train/test split dates. Models are trained on earlier data and applied to the rest, so their
# predictions can be compared with actuals.
PAYMENT_SPLIT_DATE = date(2023, 7, 1)
UNIT_SPLIT_DATE = date(2023, 10, 1)


def approx_active_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct billed customers and documents per company and month, and across all months."""
    return sketches.estimate_active_customers(Inputs(spark, data_dir)["billing_lines"])


def approx_posting_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of absolute amounts per company and account, as review thresholds."""
    return sketches.estimate_posting_quantiles(Inputs(spark, data_dir)["gl_lines"])


def approx_heavy_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customers that appear on at least 0.5% of the ledger lines with a customer."""
    return sketches.find_frequent_customers(Inputs(spark, data_dir)["gl_lines"])


def revenue_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast revenue for each sales line and upcoming month using a linear trend."""
    history = (DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.previous_month)
    return forecast.linear_forecast(
        build_sales_facts(Inputs(spark, data_dir)),
        history,
        DEFAULT_SETTINGS.coming_months,
    )


def payment_delay_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return predicted and actual days to payment for recent invoices, training on those cleared earlier."""
    invoices = payments.build_invoice_payments(Inputs(spark, data_dir)["gl_lines"])
    model = payments.DelayModel.fit(invoices, cleared_before=PAYMENT_SPLIT_DATE)
    return model.predict(
        invoices.filter(col("posting_date") >= PAYMENT_SPLIT_DATE).drop("cleared_on")
    )


def reject_unit_suggestion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a business unit for each recent code combination, rejected or not, alongside the rule-based unit."""
    lines = load_classified_lines(Inputs(spark, data_dir))
    model = units.fit(lines.filter(col("billing_date") < UNIT_SPLIT_DATE))
    holdout_df = (
        lines.filter(
            (col("billing_date") >= UNIT_SPLIT_DATE)
            & expr("bu IS NOT NULL OR reject_reason IS NOT NULL")
        )
        .groupBy(*units.FEATURES, "bu")
        .agg(count("*").alias("line_count"))
    )
    return units.suggest_business_units(model, holdout_df)


def customer_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment customers into five clusters by recency, frequency and spend."""
    return clusters.assign_clusters(
        clusters.build_rfm_profiles(
            Inputs(spark, data_dir)["billing_lines"], DEFAULT_SETTINGS.run_date
        )
    )


def posting_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each ledger document for anomalies in account, amount, user and timing."""
    return anomalies.score_documents(Inputs(spark, data_dir)["gl_lines"])
