"""Running sums, ranks and lag for groups that may be too large for one task.

A plain window sorts each group in a single task. Here the rows are range-partitioned into roughly equal
parts, the window is applied within each range, and a small amount of state is carried across boundaries.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc_nulls_last,
    lag,
    lit,
    spark_partition_id,
    struct,
)

from ledgerloom.functions import ColumnOrName
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.joins import join_null_safe


def _partition_by_range(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Range-partition and add the partition ID as `_range`. Materialized because the boundaries are sampled."""
    return materialize(
        df.repartitionByRange(*order_by).withColumn("_range", spark_partition_id())
    )


def with_running_sums(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Mapping[str, Column],
) -> DataFrame:
    """For each name in `sums`, add the inclusive running sum, and the group total as `<name>_total`.

    `order_by` must be unique within a group and the summed values must not be null.
    """
    partitioned = _partition_by_range(df, [*keys, *order_by])
    group_window = Window.partitionBy(*keys)
    range_sums = partitioned.groupBy("_range", *keys).agg(
        *(F.sum(value).alias(name) for name, value in sums.items())
    )
    offsets = range_sums.select(
        "_range",
        *keys,
        *(
            (F.sum(name).over(group_window.orderBy("_range")) - col(name)).alias(
                f"_before_{name}"
            )
            for name in sums
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in sums),
    )
    range_window = (
        Window.partitionBy("_range", *keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_sums = {
        name: col(f"_before_{name}") + F.sum(value).over(range_window)
        for name, value in sums.items()
    }
    return (
        join_null_safe(partitioned, offsets, ["_range", *keys], "left")
        .withColumns(running_sums)
        .select(*df.columns, *sums, *(f"{name}_total" for name in sums))
    )


def with_rank(
    df: DataFrame, keys: Sequence[str], score: str, identity: str, name: str
) -> DataFrame:
    """Add column `name` with the rank by descending `score` in each group; null if the score is null.

    Ties share a rank and leave gaps, as in SQL `RANK`. `identity` must be unique within a group, so that
    even a large number of tied rows can be split across ranges.
    """
    numbered = with_running_sums(
        df, keys, [desc_nulls_last(score), identity], {name: lit(1)}
    )
    ranks = (
        numbered.filter(col(score).isNotNull())
        .groupBy(*keys, score)
        .agg(F.min(name).alias(name))
    )
    return join_null_safe(numbered.select(*df.columns), ranks, [*keys, score], "left")


def with_previous(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return `keys`, `order_by` and a `previous` struct with the `order_by` values of the group's preceding row.

    `order_by` is ascending and must be unique within a group.
    """
    columns = [*keys, *order_by]
    partitioned = _partition_by_range(df.select(*columns), columns)
    # Copy each range's last row into the next range. Boundaries are actual rows, so no intermediate range is empty.
    boundary_rows = (
        partitioned.groupBy("_range")
        .agg(F.max(struct(*columns)).alias("last"))
        .selectExpr("last.*", "_range + 1 AS _range", "true AS _lent")
    )
    range_window = Window.partitionBy("_range", *keys).orderBy(*order_by)
    return (
        partitioned.withColumn("_lent", lit(False))
        .unionByName(boundary_rows)
        .withColumn("previous", lag(struct(*order_by)).over(range_window))
        .filter("NOT _lent")
        .drop("_range", "_lent")
    )
