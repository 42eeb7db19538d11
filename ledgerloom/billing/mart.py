"""The revenue mart: classified invoice lines with sales hierarchy, material and normalised measures."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    collect_set,
    explode,
    expr,
    lit,
    when,
)

from ledgerloom import schemas
from ledgerloom.functions.amounts import (
    convert_price,
    normalise_quantity,
    rescale_currency,
)
from ledgerloom.functions.dates import month_spine
from ledgerloom.functions.predicates import all_of, has_prefix
from ledgerloom.operators.conform import align_to_schema
from ledgerloom.operators.rules import RESTATED_CODE_COLUMNS
from ledgerloom.settings import REVENUE_ACCOUNTS

# Prefixes of the order types that do not count as sales.
NON_SALES_ORDERS = ("ZRE", "ZKO")

CUSTOMER_MASTER_KEY = ["bu", "division", "channel", "customer"]
CUSTOMER_MASTER_COLUMNS = [
    "customer_name",
    "region",
    "area",
    "sales_director",
    "sales_manager",
    "region_head",
    "group_code",
    "area_manager",
]

# Dimensions that identify a sales line (one series in reports), and the measures set to 0 in its placeholder rows.
SALES_LINE_KEY = ["company", "channel", "division", "segment"]
ZERO_MEASURES = [
    "quantity",
    "unit_price",
    "amount_before_discount",
    "discount",
    "vat",
    "amount_payable",
    "exchange_rate",
]


def revenue_conditions(start_date: date) -> dict[str, Column]:
    """Return the ordered conditions a classified line must meet to count as revenue, keyed by failure reason."""
    return {
        "out_of_period": col("billing_date") >= start_date,
        "cancelled": expr("cancelled IS NULL"),
        "order_type": ~has_prefix("order_type", *NON_SALES_ORDERS),
        "account": has_prefix("gl_account", REVENUE_ACCOUNTS),
        "rejected": expr("new_company IS NOT NULL OR reject_reason IS NULL"),
        "excluded": expr("new_company IS NOT NULL"),
    }


def get_revenue_lines(
    classified: DataFrame, start_date: date, currency_factors: Mapping[str, int]
) -> DataFrame:
    """Filter to revenue lines, replace the original codes with the restated ones, and normalise the measures."""
    return classified.filter(
        all_of(revenue_conditions(start_date).values())
    ).withColumns(
        {
            **{
                original: col(restated)
                for original, restated in RESTATED_CODE_COLUMNS.items()
            },
            "quantity": normalise_quantity("quantity", "weight", "uom", "new_division"),
            "unit_price": convert_price("unit_price", "exchange_rate"),
            "amount_before_discount": rescale_currency(
                "amount_before_discount", "currency", currency_factors
            ),
        }
    )


def join_customer_master(lines: DataFrame, customer_master: DataFrame) -> DataFrame:
    """Left join the sales hierarchy from the customer master on business unit, division, channel and customer."""
    hierarchy = customer_master.selectExpr(
        *CUSTOMER_MASTER_KEY,
        *CUSTOMER_MASTER_COLUMNS,
        "sales_district AS customer_district"
    )
    return lines.join(hierarchy, CUSTOMER_MASTER_KEY, "left")


def join_material_descriptions(lines: DataFrame, materials: DataFrame) -> DataFrame:
    """Left join `materials` to add `material_description`."""
    return lines.join(materials, "material", "left")


def mart_rows(
    revenue: DataFrame, customer_master: DataFrame, materials: DataFrame
) -> DataFrame:
    """Enrich revenue lines with master data and align them to the mart schema.

    Duplicate master keys fan out the join; use `checks.find_duplicate_keys` to detect them.
    """
    return align_to_schema(
        join_material_descriptions(
            join_customer_master(revenue, customer_master), materials
        ),
        schemas.BILLING_MART,
    )


def is_placeholder() -> Column:
    """Return a predicate that matches placeholder rows. Real rows always have a revenue account."""
    return col("gl_account").isNull()


def build_missing_placeholders(
    mart: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Build a zero-valued row for each sales line in the mart and each month that has no placeholder yet.

    Months run from `start_date` to `end_date` inclusive. Placeholders make reports show every sales line
    through year end.
    """
    placeholder_months = collect_set(when(is_placeholder(), col("billing_date"))).alias(
        "padded"
    )
    missing_months = explode(
        array_except(month_spine(start_date, end_date), "padded")
    ).alias("billing_date")
    zero_measures = (lit(0).alias(name) for name in ZERO_MEASURES)
    placeholders = (
        mart.groupBy(*SALES_LINE_KEY)
        .agg(placeholder_months)
        .select(*SALES_LINE_KEY, missing_months, *zero_measures)
    )
    return align_to_schema(placeholders, schemas.BILLING_MART)
