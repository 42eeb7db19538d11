"""Shared aggregations. All use partial aggregation before the shuffle, so hot keys stay cheap."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    collect_list,
    explode,
    expr,
    lit,
    map_from_entries,
    max_by,
    struct,
    year,
)

from ledgerloom.functions import ColumnOrName
from ledgerloom.functions.codes import map_lookup
from ledgerloom.functions.dates import month_spine


def get_last_per_key(
    rows: DataFrame, keys: Sequence[str], value_cols: Sequence[str], order: ColumnOrName
) -> DataFrame:
    """Return the `value_cols` of each key's last row by `order`, including null values."""
    return (
        rows.groupBy(*keys)
        .agg(max_by(struct(*value_cols), order).alias("last"))
        .select(*keys, "last.*")
    )


def pivot_last(
    records: DataFrame,
    keys: Sequence[str],
    label_to_column: Mapping[str, str],
    order: ColumnOrName,
) -> DataFrame:
    """Pivot `label` and `value` rows into one row per key.

    `label_to_column` gives each label's output column; other labels are ignored. Duplicate labels
    resolve to the last value by `order`, even if it is null.
    """
    relabeled = records.withColumn("label", map_lookup(label_to_column, "label", None))
    return (
        relabeled.groupBy(*keys)
        .pivot("label", list(label_to_column.values()))
        .agg(max_by("value", order))
    )


def fill_missing_months(
    monthly: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    first_month: date,
    last_month: date,
) -> DataFrame:
    """Return one row per key and month from `first_month` through `last_month`, filling missing measures with 0.

    `monthly` must have at most one row per key and `month_start`, so the number of months bounds each group.
    """
    entries = collect_list(struct("month_start", struct(*measures)))
    return (
        monthly.groupBy(*keys)
        .agg(map_from_entries(entries).alias("by_month"))
        .withColumn("month_start", explode(month_spine(first_month, last_month)))
        .selectExpr(
            *keys,
            "month_start",
            *(
                f"coalesce(by_month[month_start].{name}, 0) AS {name}"
                for name in measures
            ),
        )
    )


def year_to_date_window(*keys: str) -> WindowSpec:
    """Return a window over each key's monthly rows from January through the current row's `month_start`."""
    return Window.partitionBy(*keys, year("month_start")).orderBy("month_start")


def compare_multisets(before: DataFrame, after: DataFrame) -> DataFrame:
    """Count the occurrences of each distinct row in both inputs, as `copies_before` and `copies_after`."""
    combined = before.withColumn("is_after", lit(False)).unionByName(
        after.withColumn("is_after", lit(True))
    )
    return combined.groupBy(*before.columns).agg(
        expr("count_if(NOT is_after) AS copies_before"),
        expr("count_if(is_after) AS copies_after"),
    )


def aggregate_by_key(rows: DataFrame, **folds: str) -> DataFrame:
    """Aggregate to one row per key. `folds` maps each non-key column to `sum`, `min` or `max`."""
    keys = [name for name in rows.columns if name not in folds]
    return rows.groupBy(*keys).agg(
        *(expr(f"{agg_func}({name}) AS {name}") for name, agg_func in folds.items())
    )
