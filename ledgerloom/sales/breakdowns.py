"""Revenue breakdowns by segment, sales hierarchy and product, and year-over-year variance analysis."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lag, when

from ledgerloom.functions.amounts import safe_divide, divide_if_positive, total
from ledgerloom.functions.dates import truncate_to_month
from ledgerloom.functions.predicates import in_years
from ledgerloom.operators.aggregates import fill_missing_months
from ledgerloom.operators.joins import join_null_safe

SALES_HIERARCHY = ["bu", "region", "area"]
PRODUCT_LEVELS = ["level1", "level2", "level3"]


def compute_segment_growth(
    facts: DataFrame, start_date: date, end_date: date
) -> DataFrame:
    """Compute each segment's monthly revenue, year-over-year growth and trailing twelve-month revenue."""
    by_month = facts.groupBy(
        "segment", truncate_to_month("billing_date").alias("month_start")
    )
    segment_window = Window.partitionBy("segment").orderBy("month_start")
    return (
        fill_missing_months(
            by_month.agg(total("revenue").alias("revenue")),
            ["segment"],
            ["revenue"],
            start_date,
            end_date,
        )
        .withColumn("prior_year_revenue", lag("revenue", 12).over(segment_window))
        .withColumn(
            "growth",
            divide_if_positive(
                expr("revenue - prior_year_revenue"), "prior_year_revenue"
            ),
        )
        .withColumn(
            "trailing_revenue",
            F.sum("revenue").over(segment_window.rowsBetween(-11, 0)),
        )
    )


def compute_hierarchy_totals(facts: DataFrame) -> DataFrame:
    """Compute yearly revenue and exact distinct customer and document counts at each `depth` of the sales hierarchy.

    A rollup with two distinct counts would expand every fact row twelve times. Instead, facts are
    pre-aggregated by customer and by document, and only those rows are exploded to the four depths.
    """
    group_keys = ["sales_year", *SALES_HIERARCHY]
    unpivot_expr = (
        "stack(2, true, customer, false, billing_doc) AS (is_customer, member)"
    )
    sums = [F.sum("revenue").alias("revenue"), F.sum("line_count").alias("line_count")]
    rollup_columns = {
        name: expr(f"IF(depth > {level}, {name}, NULL)")
        for level, name in enumerate(SALES_HIERARCHY)
    }
    return (
        facts.selectExpr(
            "year(billing_date) AS sales_year",
            *SALES_HIERARCHY,
            unpivot_expr,
            "revenue",
            "line_count",
        )
        .groupBy(*group_keys, "is_customer", "member")
        .agg(*sums)
        .withColumn("depth", expr(f"explode(sequence(0, {len(SALES_HIERARCHY)}))"))
        .withColumns(rollup_columns)
        .groupBy("depth", *group_keys, "is_customer", "member")
        .agg(*sums)
        .groupBy("sales_year", "depth", *SALES_HIERARCHY)
        .agg(
            expr("sum(revenue) FILTER (WHERE is_customer) AS revenue"),
            expr("sum(line_count) FILTER (WHERE is_customer) AS line_count"),
            expr("count(member) FILTER (WHERE is_customer) AS customer_count"),
            expr("count(member) FILTER (WHERE NOT is_customer) AS document_count"),
        )
    )


def compute_product_revenue(facts: DataFrame, material_levels: DataFrame) -> DataFrame:
    """Compute yearly revenue per node of the material hierarchy. `material_levels` must have one row per material."""
    sales_year = F.year("billing_date").alias("sales_year")
    material_totals = facts.groupBy(sales_year, "material").agg(
        total("revenue").alias("revenue")
    )
    node_totals = (
        material_totals.join(material_levels, "material", "left")
        .groupBy("sales_year", *PRODUCT_LEVELS)
        .agg(
            total("revenue").alias("revenue"), count("material").alias("material_count")
        )
    )
    year_totals = material_totals.groupBy("sales_year").agg(
        F.sum("revenue").alias("year_revenue")
    )
    shares = join_null_safe(node_totals, year_totals, ["sales_year"]).withColumn(
        "year_share", safe_divide("revenue", "year_revenue")
    )
    return shares.drop("year_revenue")


def price_volume_variance(facts: DataFrame, year: int) -> DataFrame:
    """Split each material's revenue change from the prior year to `year` into volume and price effects.

    Without sales in both years there is no price to compare, so the whole change is attributed to volume.
    """
    years = (year - 1, year)
    sums = [
        expr(
            f"coalesce(sum({measure}) FILTER (WHERE year(billing_date) = {sales_year}), 0)"
        )
        .cast(data_type)
        .alias(f"{measure}_{sales_year}")
        for measure, data_type in (
            ("quantity", "decimal(38,6)"),
            ("revenue", "decimal(38,2)"),
        )
        for sales_year in years
    ]
    old_quantity, new_quantity = (col(f"quantity_{sales_year}") for sales_year in years)
    old_revenue, new_revenue = (col(f"revenue_{sales_year}") for sales_year in years)
    revenue_change = (new_revenue - old_revenue).cast("double")
    volume_effect = (new_quantity - old_quantity).cast("double") * safe_divide(
        old_revenue, old_quantity
    )
    return (
        facts.filter(
            expr("material IS NOT NULL AND quantity > 0")
            & in_years("billing_date", years)
        )
        .groupBy("segment", "material")
        .agg(*sums)
        .withColumn(
            "volume_effect",
            when((old_quantity > 0) & (new_quantity > 0), volume_effect).otherwise(
                revenue_change
            ),
        )
        .withColumn("price_effect", revenue_change - col("volume_effect"))
    )
