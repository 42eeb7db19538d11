"""Test the personnel cost report against manually calculated results."""

from collections import Counter
from dataclasses import replace

import pytest

from ledgerloom.personnel.cost import build_monthly_report
from ledgerloom.plans import personnel
from ledgerloom.settings import DEFAULT_SETTINGS
from tests.support import to_multiset, day

JULY = "2023-07-01"
REPORT_COLUMNS = (
    "department",
    "cost_center",
    "planned_cost",
    "heads",
    "actual_cost",
    "cost_per_head",
)
EXPECTED_PLAN_ROWS = [
    ("D1", "A", 10, 4, 12, 3),
    ("D2", "A", 5, 4, 12, 3),
    ("D3", "B", 7, 0, 4, 0),
    ("D4", "E", 3, 2, None, 0),
]


@pytest.fixture
def warehouse(warehouse_of):
    """Cost center A has two departments, B has zero headcount, C has no plan and E has no postings."""
    account = {"company": "1000", "gl_account": "6421"}
    return warehouse_of(
        staff_lines=[
            *(
                {
                    "line_kind": "plan",
                    "month_start": JULY,
                    **dict(zip(REPORT_COLUMNS, row[:3])),
                }
                for row in EXPECTED_PLAN_ROWS
            ),
            *(
                {
                    "line_kind": "heads",
                    "month_start": JULY,
                    "cost_center": cost_center,
                    "heads": headcount,
                }
                for cost_center, headcount in {"A": 4, "B": 0, "C": 3, "E": 2}.items()
            ),
        ],
        cost_accounts=[
            {**account, "cost_center": cost_center, "commitment": "1001"}
            for cost_center in "ABC"
        ],
        gl_lines=[
            {
                **account,
                "cost_center": cost_center,
                "posting_date": "2023-07-31",
                "amount": millions * 1_000_000,
            }
            for cost_center, millions in {"A": 12, "B": 4, "C": 6}.items()
        ],
    )


def test_unplanned_cost_center_yields_two_null_key_rows_and_refresh_is_idempotent(
    warehouse,
):
    for month in (JULY, "2023-08-01", JULY):
        personnel.refresh(
            warehouse, replace(DEFAULT_SETTINGS, personnel_month=day(month))
        )
    unplanned_rows = [(None, None, None, None, 6, 0), (None, None, None, 3, None, 0)]
    assert to_multiset(warehouse["personnel_cost"].read(), *REPORT_COLUMNS) == Counter(
        EXPECTED_PLAN_ROWS + unplanned_rows
    )


def test_merge_unplanned_preserves_cost_center(warehouse):
    input_dfs = (
        warehouse.inputs[name] for name in ("staff_lines", "gl_lines", "cost_accounts")
    )
    report_df = build_monthly_report(*input_dfs, day(JULY), merge_unplanned=True)
    assert to_multiset(report_df, *REPORT_COLUMNS) == Counter(
        [*EXPECTED_PLAN_ROWS, (None, "C", None, 3, 6, 2)]
    )
