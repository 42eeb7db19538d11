"""Sales facts, the common input of all sales reports.

A fact row has the mart's dimension columns and represents `line_count` mart rows, with their summed
`revenue` and `quantity`. Revenue is the amount before discount minus the discount.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from ledgerloom.billing.mart import CUSTOMER_MASTER_KEY, is_placeholder
from ledgerloom.operators.joins import join_aggregated

NET_REVENUE = "coalesce(amount_before_discount, 0) - coalesce(discount, 0)"


def build_facts_from_mart(mart: DataFrame) -> DataFrame:
    """Build facts from a stored mart, excluding placeholder rows."""
    return mart.filter(~is_placeholder()).withColumns(
        {"revenue": expr(NET_REVENUE), "line_count": expr("1L")}
    )


def build_facts_from_lines(
    revenue_lines: DataFrame,
    customer_master: DataFrame,
    materials: DataFrame,
    customer_columns: Sequence[str] = (),
) -> DataFrame:
    """Build facts whose totals match the mart exactly, without building the mart.

    Duplicate master data keys fan out lines in the mart; here each fact is weighted by the duplicate count
    instead. Unless the report needs `customer_columns`, only the few duplicated keys are joined.
    """
    customer_counts = customer_master.groupBy(
        *CUSTOMER_MASTER_KEY, *customer_columns
    ).agg(count("*").alias("card_copies"))
    if not customer_columns:
        customer_counts = customer_counts.filter("card_copies > 1")
    material_counts = materials.groupBy("material").agg(
        count("*").alias("material_copies")
    )
    weighted_df = join_aggregated(revenue_lines, customer_counts, CUSTOMER_MASTER_KEY)
    weighted_df = join_aggregated(
        weighted_df, material_counts.filter("material_copies > 1"), ["material"]
    )
    return (
        weighted_df.withColumn(
            "line_count",
            expr("coalesce(card_copies, 1) * coalesce(material_copies, 1)"),
        )
        .withColumns(
            {
                "revenue": expr(f"({NET_REVENUE}) * line_count"),
                "quantity": expr("quantity * line_count"),
            }
        )
        .drop("card_copies", "material_copies")
    )
