"""Layouts of the three workbook kinds: sheet, column order and the target rows each feed replaces."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr, when
from pyspark.sql.types import StructType

from ledgerloom import schemas
from ledgerloom.functions.predicates import all_of, equals_or_wildcard, in_years
from ledgerloom.operators.conform import (
    align_to_schema,
    map_cells_to_columns,
    parse_columns,
)
from ledgerloom.sinks.database import Scope
from ledgerloom.sources.workbooks import LAST_TAB, filter_data_rows


@dataclass(frozen=True)
class WorkbookLayout:
    """The layout of one workbook kind and its target table.

    `cell_order` lists the column names from left to right. A feed's scope is its owner in `owner_column`,
    its channel and division if specified, and the planning years in `period_column`. Without an
    owner column, all files of the kind form a single feed that covers the whole table.
    """

    kind: str
    table: str
    schema: StructType
    cell_order: Sequence[str]
    tab: str = LAST_TAB
    owner_column: str | None = None
    period_column: str | None = None

    def bind(self, sheet_rows: DataFrame) -> DataFrame:
        """Return the data rows of this workbook kind, with cells mapped to string columns by position."""
        data_rows = filter_data_rows(sheet_rows.filter(col("feed_kind") == self.kind))
        return data_rows.withColumns(map_cells_to_columns("cells", self.cell_order))

    def read(self, sheet_rows: DataFrame) -> DataFrame:
        """Apply `bind`, then parse dates and amounts to their schema types."""
        return parse_columns(self.bind(sheet_rows), self.schema)

    def scope_tests(self, years: Sequence[int]) -> dict[str, tuple[str, Column]]:
        """Map each scope check's name to its column and predicate. The predicates need the `scope_` columns."""
        if not self.owner_column:
            return {}
        checks = {
            "owner": (self.owner_column, col(self.owner_column) == col("scope_owner")),
            "channel": ("channel", equals_or_wildcard("channel", col("scope_channel"))),
            "division": (
                "division",
                equals_or_wildcard("division", col("scope_division")),
            ),
        }
        if self.period_column:
            checks["period"] = (self.period_column, in_years(self.period_column, years))
        return checks

    def in_scope(self, years: Sequence[int]) -> Column:
        """Return a predicate for rows that pass all `scope_tests`."""
        return all_of(predicate for _, predicate in self.scope_tests(years).values())

    def database_scopes(self, feed: Row, years: Sequence[int]) -> list[Scope]:
        """Return the database sink filters equivalent to `in_scope` for one feed."""
        if feed.scope_owner is None:
            return []
        codes = {
            self.owner_column: feed.scope_owner,
            "channel": feed.scope_channel,
            "division": feed.scope_division,
        }
        filters = {column: code for column, code in codes.items() if code is not None}
        if not self.period_column:
            return [filters]
        return [
            {**filters, self.period_column: (date(year, 1, 1), date(year, 12, 31))}
            for year in years
        ]

    def scope_violations(
        self, sheet_rows: DataFrame, years: Sequence[int]
    ) -> DataFrame:
        """Return data rows outside their file's scope, with the first failed check and the raw cell value."""
        failures = (
            when(
                ~predicate.eqNullSafe(True),
                expr(
                    f"struct('{name}' AS failed_test, get(cells, {self.cell_order.index(column)}) AS found_text)"
                ),
            )
            for name, (column, predicate) in self.scope_tests(years).items()
        )
        violations = (
            self.read(sheet_rows)
            .withColumn("failure", coalesce(*failures))
            .filter("failure IS NOT NULL")
        )
        return align_to_schema(
            violations.select("*", "failure.*"), schemas.SCOPE_VIOLATIONS
        )


TARGETS = WorkbookLayout(
    "targets",
    "sales_targets",
    schemas.SALES_TARGETS,
    schemas.SALES_TARGETS.names,
    owner_column="company",
    period_column="period_date",
)

# `long_name` directly follows the name in the workbooks but is the last column of the table.
CUSTOMERS = WorkbookLayout(
    "customers",
    "customer_master",
    schemas.CUSTOMER_MASTER,
    [
        *schemas.CUSTOMER_MASTER.names[:6],
        "long_name",
        *schemas.CUSTOMER_MASTER.names[6:-1],
    ],
    owner_column="bu",
)

MATERIALS = WorkbookLayout(
    "materials",
    "material_groups",
    schemas.MATERIAL_GROUPS,
    schemas.MATERIAL_GROUPS.names,
    tab="Groups",
)

ALL_LAYOUTS = (TARGETS, CUSTOMERS, MATERIALS)
