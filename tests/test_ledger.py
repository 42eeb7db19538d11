"""Hand-computed test cases for ledger balances, statements and consolidation."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from ledgerloom import Inputs, schemas
from ledgerloom.ledger import consolidation, queries
from ledgerloom.settings import DEFAULT_SETTINGS
from tests.support import to_multiset, day


def make_gl_line(
    posting_date: str, account: str, amount, company: str = "1000", **overrides
) -> dict:
    return {
        "posting_date": posting_date,
        "gl_account": account,
        "amount": amount,
        "company": company,
        **overrides,
    }


def balances(df, *keys: str) -> dict:
    """Return the six balance measures, indexed by the given key columns and the month number."""
    return {
        (*(row[key] for key in keys), row.month_start.month): tuple(
            row[name] for name in schemas.BALANCE_MEASURES
        )
        for row in df.collect()
    }


@pytest.fixture
def one_debtor(warehouse_of):
    """Return a warehouse with one customer who has a January closing balance of 50 and monthly purchases after that.

    The stored balance for April is stale.
    """
    balance_key = {
        "book": "receivable",
        "company": "1000",
        "customer": "A",
        "gl_account": "131",
    }
    return warehouse_of(
        gl_accounts=[{"entry_id": 1, "gl_account": "131"}],
        stored_balances=[
            {
                **balance_key,
                "balance_id": 1,
                "month_start": "2024-01-01",
                "debit": 50,
                "closing_debit": 50,
            },
            {
                **balance_key,
                "balance_id": 2,
                "month_start": "2024-04-01",
                "closing_debit": 999,
            },
        ],
        gl_lines=[
            make_gl_line(f"2024-0{month}-05", "131", month, customer="A")
            for month in (2, 3, 4)
        ],
    )


def test_consolidation_eliminates_intercompany_transactions(spark, data_dir):
    """Company 1000 sells ten units costing 60 to company 1100 for 100.

    Company 1100 records a payable of 90 and resells four units externally for 70. The fifty units it billed
    much earlier came from another source and must not be matched against this purchase.
    """
    intercompany = {"customer": "1100", "material": "M"}
    external = {"customer": "X", "material": "M"}
    input_dir = data_dir(
        gl_lines=[
            make_gl_line("2024-01-05", "1311", 100, **intercompany),
            make_gl_line("2024-01-05", "5111", -100, **intercompany),
            make_gl_line("2024-01-05", "63210001", 60, **intercompany),
            make_gl_line("2024-01-05", "15610001", -60),
            make_gl_line("2024-01-06", "15610001", 100, "1100"),
            make_gl_line("2024-01-06", "3311", -90, "1100", vendor="1000"),
            make_gl_line("2024-01-06", "111", -10, "1100"),
            make_gl_line("2024-02-01", "1311", 70, "1100", **external),
            make_gl_line("2024-02-01", "5111", -70, "1100", **external),
            make_gl_line("2024-02-01", "63210001", 40, "1100", **external),
            make_gl_line("2024-02-01", "15610001", -40, "1100"),
        ],
        billing_lines=[
            {
                "company": "1100",
                "billing_date": "2022-01-10",
                "quantity": 50,
                **external,
            },
            {
                "company": "1000",
                "billing_date": "2024-01-05",
                "quantity": 10,
                **intercompany,
            },
            {
                "company": "1100",
                "billing_date": "2024-02-01",
                "quantity": 4,
                **external,
            },
        ],
    )
    february_rows = (
        queries.group_consolidation(spark, input_dir)
        .filter("month_start = '2024-02-01'")
        .collect()
    )
    closing_balances = {
        row.gl_account: row.closing_debit - row.closing_credit for row in february_rows
    }
    assert closing_balances == {
        "1311": 70,
        "5111": -70,
        "63210001": 24,
        "15610001": -24,
        "3311": 0,
        "336": 10,
        "111": -10,
    }


def test_invoice_cost_is_allocated_across_materials(spark, data_dir):
    """Two materials sell for 100 each, with their total cost of 150 posted to the first. The second stays in stock."""
    sale = {
        "company": "1000",
        "customer": "1100",
        "billing_date": "2024-01-05",
        "quantity": 1,
    }
    input_dir = data_dir(
        gl_lines=[
            *(
                make_gl_line(
                    "2024-01-05", "5111", -100, customer="1100", material=material
                )
                for material in "MN"
            ),
            make_gl_line("2024-01-05", "63210001", 150, customer="1100", material="M"),
        ],
        billing_lines=[
            *({**sale, "material": material} for material in "MN"),
            {**sale, "company": "1100", "customer": "X", "material": "M"},
        ],
    )
    inventory_df = queries.group_consolidation(spark, input_dir).filter(
        "gl_account = '15610001'"
    )
    assert to_multiset(
        inventory_df.filter("month_start >= '2024-01-01'"), "eliminated_margins"
    ) == {-25: 2}


def test_unrealised_stock_margin_uses_cumulative_seller_margin_rate(spark, data_dir):
    """Company 1000 earns 40 on sales of 100 in November and 0 on 100 in January, halving its cumulative margin rate."""

    def make_stock_line(stock_date: str, value, vendor: str | None = "1000") -> dict:
        return {
            "company": "1100",
            "material": "M",
            "stock_date": stock_date,
            "vendor": vendor,
            "stock_value": value,
        }

    postings = [
        ("2023-11-05", "5111", -100),
        ("2023-11-05", "6321", 60),
        ("2024-01-05", "5111", -100),
    ]
    input_dir = data_dir(
        gl_lines=[
            make_gl_line(*posting, customer="1100")
            for posting in [*postings, ("2024-01-05", "6321", 100)]
        ],
        stock_lines=[
            *(make_stock_line("2023-12-31", value) for value in (50, 50, -30, None)),
            make_stock_line("2023-12-28", 20, " 1000 "),
            *(
                make_stock_line("2024-01-31", 60, vendor)
                for vendor in ("1000", "1300", "1100", "V", None)
            ),
        ],
    )
    assert set(to_multiset(queries.unrealised_stock_margins(spark, input_dir))) == {
        ("1100", "1000", day("2023-12-01"), 2, 70, 0.4, 28),
        ("1100", "1000", day("2024-01-01"), 1, 60, 0.2, 12),
        ("1100", "1300", day("2024-01-01"), 1, 60, 0, 0),
    }

    inputs = Inputs(spark, input_dir)
    group = consolidation.ConsolidationGroup(DEFAULT_SETTINGS.companies)
    input_dfs = [inputs[name] for name in ("gl_lines", "billing_lines", "gl_accounts")]
    balance_dfs = map(inputs.balances, ("trial", "receivable"))
    period = (day("2023-11-01"), day("2024-02-01"))
    consolidated_df = consolidation.consolidate(
        *input_dfs, *balance_dfs, group, *period, stock=inputs["stock_lines"]
    )
    inventory_rows = (
        consolidated_df.filter("gl_account = '15610001'")
        .orderBy("month_start")
        .collect()
    )
    assert [row.eliminated_margins for row in inventory_rows] == [0, -28, -12, 0]


def test_each_elimination_layer_nets_to_zero_per_month(spark, any_dir):
    consolidated_df = queries.group_consolidation(spark, any_dir)
    elimination_cols = consolidation.LAYERS[1:]
    assert set(
        to_multiset(
            consolidated_df.groupBy("month_start")
            .sum(*elimination_cols)
            .drop("month_start")
        )
    ) == {(0, 0, 0)}
    assert all(
        consolidated_df.select(
            *(F.max(F.abs(layer)) for layer in elimination_cols[:2])
        ).first()
    )
