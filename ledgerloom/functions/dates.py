"""Column expressions for dates."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    expr,
    lit,
    months_between,
    sequence,
    trunc,
    when,
)

from ledgerloom.functions import ColumnOrName
from ledgerloom.periods import month_count, month_start


def truncate_to_month(date_col: ColumnOrName) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def compact_date(date_col: ColumnOrName) -> Column:
    """Format a date as `yyyyMMdd`, the format used in keys and source requests."""
    return date_format(date_col, "yyyyMMdd")


def _dates(count: int, nth_date_sql: str) -> Column:
    if count <= 0:
        return expr("CAST(array() AS ARRAY<DATE>)")
    return expr(f"transform(sequence(0, {count - 1}), n -> {nth_date_sql})")


def day_spine(start_date: date, end_date: date, step: int = 1) -> Column:
    """Return an array of dates `step` days apart over the inclusive range; empty if the range is reversed."""
    return _dates(
        (end_date - start_date).days // step + 1,
        f"date_add(DATE '{start_date}', n * {step})",
    )


def month_spine(start_date: date, end_date: date) -> Column:
    """Return an array of the first day of each month in the inclusive range; empty if the range is reversed."""
    return _dates(
        month_count(start_date, end_date),
        f"add_months(DATE '{month_start(start_date)}', n)",
    )


def month_offsets(start_month: ColumnOrName, end_month: ColumnOrName) -> Column:
    """Return the array [0, ..., n] for two month start dates n months apart; null if the range is reversed."""
    month_diff = months_between(end_month, start_month).cast("int")
    return when(month_diff >= 0, sequence(lit(0), month_diff))
