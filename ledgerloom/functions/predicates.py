"""Filter predicates shared across jobs. As in SQL, a comparison with null never matches."""

from collections.abc import Iterable, Sequence
from datetime import date
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, lit

from ledgerloom.functions import ColumnOrName, as_column
from ledgerloom.periods import month_end, month_start


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    conditions = list(conditions)
    return reduce(and_, conditions) if conditions else lit(True)


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    conditions = list(conditions)
    return reduce(or_, conditions) if conditions else lit(False)


def all_not_null(*col_names: str) -> Column:
    """Check that all columns are non-null. Unlike `dropna`, this is pushed down to the Parquet scan."""
    return expr(" AND ".join(f"`{name}` IS NOT NULL" for name in col_names))


def has_prefix(code: ColumnOrName, *prefixes: str) -> Column:
    """Check whether `code` starts with any prefix. A null code matches neither this predicate nor its negation."""
    code = as_column(code)
    return any_of(code.startswith(prefix) for prefix in prefixes)


def in_months(date_col: ColumnOrName, start_date: date, end_date: date) -> Column:
    """Check whether a date is in the months of `start_date` through `end_date`, as a range to allow data skipping."""
    return as_column(date_col).between(month_start(start_date), month_end(end_date))


def in_years(date_col: ColumnOrName, years: Sequence[int]) -> Column:
    """Check whether a date is in any of the given calendar years."""
    return any_of(
        in_months(date_col, date(year, 1, 1), date(year, 12, 1)) for year in years
    )


def is_counterparty(party_col: str) -> Column:
    """Check that the customer or vendor in `party_col` is non-null and differs from the posting company."""
    return col(party_col) != col("company")


def equals_or_wildcard(code: ColumnOrName, expected: Column) -> Column:
    """Check whether `code` equals `expected`. A null `expected` is a wildcard that matches any code, even null."""
    return expected.isNull() | (as_column(code) == expected)
