"""Joins between large fact tables and master data.

None of them forces a broadcast, because master data grows with the business. Spark broadcasts a side
that is under the broadcast threshold; otherwise it shuffles both and splits skewed partitions.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions.predicates import all_not_null


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality. The result keeps the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"`{key}` <=> `{alias}`" for key, alias in aliases.items())
    )
    return left.join(right.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


def join_aggregated(
    facts: DataFrame, aggregated: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join `facts` to a DataFrame that was just aggregated by `keys`; null keys never match.

    A plain join would reuse the aggregation's partitioning, which prevents Spark from splitting skewed
    partitions. The null-safe condition forces a separate shuffle of `aggregated`, which allows it again.
    """
    return join_null_safe(facts, aggregated.filter(all_not_null(*keys)), keys, how)


def flag_members(
    df: DataFrame, members: DataFrame, keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add a boolean `flag_column`: whether the row's key exists in `members`. No rows are dropped or duplicated."""
    member_keys = members.select(*keys).distinct().withColumn(flag_column, lit(True))
    return join_aggregated(df, member_keys, keys).withColumn(
        flag_column, all_not_null(flag_column)
    )


def full_join_on_left_key(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Full outer join that keeps only the left side's `key`, which is null for unmatched right rows."""
    condition = col(key) == col("_right_key")
    return left.join(
        right.withColumnRenamed(key, "_right_key"), condition, "full"
    ).drop("_right_key")
