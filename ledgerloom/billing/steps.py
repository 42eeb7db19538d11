"""Individual steps of the billing job, each run over its full input in `data_dir`.

They expose intermediate results, which helps when debugging an incorrect figure.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerloom import schemas
from ledgerloom.billing import mart
from ledgerloom.billing.queries import load_classified_lines, load_revenue_lines
from ledgerloom.functions import amounts, codes
from ledgerloom.functions.predicates import has_prefix
from ledgerloom.operators.joins import flag_members
from ledgerloom.operators.rules import RESTATED_CODE_COLUMNS
from ledgerloom.settings import DEFAULT_SETTINGS, REVENUE_ACCOUNTS
from ledgerloom.sources.inputs import Inputs

# Columns used to identify an invoice line in the output.
LINE_COLUMNS = ("billing_doc", "billing_date", "customer", "material")

CHANNEL_NAMES = {
    "01": "Dealer",
    "02": "Key account",
    "03": "Service",
    "04": "Export",
    "05": "Internal",
}


def _read_billing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return Inputs(spark, data_dir)["billing_lines"]


def match_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add revenue account, sales order and group customer flags to each line. A null code gives a null flag."""
    return _read_billing_lines(spark, data_dir).select(
        *LINE_COLUMNS,
        has_prefix("gl_account", REVENUE_ACCOUNTS).alias("is_revenue_account"),
        (~has_prefix("order_type", *mart.NON_SALES_ORDERS)).alias("is_sales_order"),
        col("customer").isin(*DEFAULT_SETTINGS.companies).alias("is_group_customer"),
    )


def join_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Concatenate each line's original company, channel and division into a sales area key."""
    return _read_billing_lines(spark, data_dir).select(
        *LINE_COLUMNS,
        codes.join_strings(";", *RESTATED_CODE_COLUMNS).alias("sales_area"),
    )


def map_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each line's original channel code to its name, defaulting to `Other`."""
    channel_name = codes.map_lookup(CHANNEL_NAMES, "channel", default="Other").alias(
        "channel_name"
    )
    return _read_billing_lines(spark, data_dir).select(
        *LINE_COLUMNS, "channel", channel_name
    )


def join_membership(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag lines whose customer has a master record in the northern region `MB`, without duplicating rows."""
    inputs = Inputs(spark, data_dir)
    northern_customers = inputs["customer_master"].filter("region = 'MB'")
    return flag_members(
        inputs["billing_lines"].select(*LINE_COLUMNS),
        northern_customers,
        ["customer"],
        "is_northern",
    )


def classify_business_unit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lines of all dates with their original codes and the result of the first matching business unit rule."""
    lines = load_classified_lines(Inputs(spark, data_dir))
    return lines.select(
        *LINE_COLUMNS,
        *RESTATED_CODE_COLUMNS,
        "bu",
        "bu_detail",
        *RESTATED_CODE_COLUMNS.values(),
        "reject_reason",
    )


def label_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the restated codes and market segment of each line that has a restated company."""
    lines = load_classified_lines(Inputs(spark, data_dir))
    return lines.filter("new_company IS NOT NULL").select(
        *LINE_COLUMNS, *RESTATED_CODE_COLUMNS.values(), "segment"
    )


def normalise_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each line's billed quantity alongside the normalised quantity reported in the mart."""
    lines = load_classified_lines(Inputs(spark, data_dir))
    reported_quantity = amounts.normalise_quantity(
        "quantity", "weight", "uom", "new_division"
    ).alias("reported_quantity")
    return lines.select(*LINE_COLUMNS, "uom", "quantity", reported_quantity)


def convert_price(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each line's unit price to local currency."""
    local_price = amounts.convert_price("unit_price", "exchange_rate").alias(
        "local_price"
    )
    return _read_billing_lines(spark, data_dir).select(
        *LINE_COLUMNS, "currency", "unit_price", local_price
    )


def rescale_currency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rescale each line's amount before discount to the scale of the local currency."""
    rescaled = amounts.rescale_currency(
        "amount_before_discount", "currency", DEFAULT_SETTINGS.currency_factors
    )
    return _read_billing_lines(spark, data_dir).select(
        *LINE_COLUMNS, "currency", rescaled.alias("amount_before_discount")
    )


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project revenue lines onto the mart columns that do not depend on master data."""
    revenue = load_revenue_lines(Inputs(spark, data_dir))
    return revenue.select(
        *(name for name in schemas.BILLING_MART.names if name in revenue.columns)
    )


def join_left_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join revenue lines to the customer master on its composite key to add the sales hierarchy."""
    inputs = Inputs(spark, data_dir)
    return mart.join_customer_master(
        load_revenue_lines(inputs).select(*LINE_COLUMNS, "bu", "division", "channel"),
        inputs["customer_master"],
    )


def join_left_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join all billing lines to their material descriptions."""
    inputs = Inputs(spark, data_dir)
    return mart.join_material_descriptions(
        inputs["billing_lines"].select(*LINE_COLUMNS), inputs["materials"]
    )


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct combinations of company, channel, division and segment that have revenue."""
    return (
        load_revenue_lines(Inputs(spark, data_dir))
        .select(*mart.SALES_LINE_KEY)
        .distinct()
    )
