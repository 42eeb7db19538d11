"""Hand-computed test cases for the audits and data quality checks."""

from collections import Counter

from ledgerloom.billing import queries as billing
from ledgerloom.ledger import queries as ledger
from tests.support import to_multiset, make_page


def make_payable(posting_date: str, amount: int, **overrides) -> dict:
    return {
        "company": "1000",
        "gl_account": "331",
        "vendor": "V",
        "posting_date": posting_date,
        "amount": amount,
        **overrides,
    }


def test_missing_and_zero_rates_are_reported_and_excluded_from_usual_rate(
    spark, data_dir
):
    rates = [
        ("USD", rate, "2024-01-05")
        for rate in (23_500, 23_510, 23_520, None, None, None, None, 2_351)
    ]
    rates += [
        ("EUR", 0, "2024-01-05"),
        ("EUR", None, "2024-02-05"),
        ("USD", 0, None),
        ("VND", None, "2024-01-05"),
    ]
    input_dir = data_dir(
        billing_lines=[
            dict(zip(("currency", "exchange_rate", "billing_date"), rate))
            for rate in rates
        ]
    )
    assert to_multiset(
        billing.exchange_rate_outliers(spark, input_dir),
        "currency",
        "exchange_rate",
        "usual_rate",
        "reason",
    ) == {
        ("USD", None, 23_500, "missing"): 4,
        ("USD", 2_351, 23_500, "implausible"): 1,
        ("USD", 0, None, "not positive"): 1,
        ("EUR", 0, None, "not positive"): 1,
        ("EUR", None, None, "missing"): 1,
    }


def test_detects_gaps_per_series_and_counts_unparseable_numbers(spark, data_dir):
    numbers = ["1099997", "1100003", "1100000005", "1400000000"]
    numbers += ["AR-7", "AR-9", f"L{10**25}", f"L{10**25 + 3}", "x", ""]
    gaps_df = ledger.document_number_gaps(
        spark,
        data_dir(gl_lines=[{"document_number": number} for number in numbers * 2]),
    )
    assert to_multiset(
        gaps_df, "series", "first_missing", "missing_count", "unchecked_count"
    ) == Counter(
        [
            ("", 1_099_998, 5, None),
            ("AR-", 8, 1, None),
            ("L", 10**25 + 1, 2, None),
            (None, None, None, 2),
        ]
    )


def test_payables_aging_includes_only_open_items(spark, data_dir):
    postings = [
        make_payable("2024-01-20", -5),
        make_payable("2022-01-01", -7, clearing_date="2024-02-01"),
    ]
    postings += [
        make_payable("2024-01-01", -100, clearing_date="2024-01-31"),
        make_payable("2024-02-01", -100),
    ]
    (row,) = ledger.payables_aging(spark, data_dir(gl_lines=postings)).collect()
    assert {value for value in row if not isinstance(value, str) and value < 0} - {
        -12
    } == {-5, -7}


def test_statements_are_reconciled_against_subtotals_and_ledger(spark, data_dir):
    subtotal_labels = [
        "net_revenue",
        "gross_profit",
        "operating_profit",
        "profit_before_tax",
    ]
    reported_amounts = {
        "gross_revenue": 100,
        "deductions": 10,
        "current_tax": 5,
        "profit_after_tax": 90,
    }
    reported_amounts |= dict.fromkeys(subtotal_labels, 95)
    records = [
        {"LABEL": label, "VALUE": value} for label, value in reported_amounts.items()
    ]
    postings = [("5111", -100), ("5211", 7), ("8211", 5), ("6421", 3)]
    input_dir = data_dir(
        erp_pages=[make_page(1, "pnl", "2023-05-01", records, company="1000")],
        gl_lines=[
            make_payable("2023-05-09", amount, gl_account=account)
            for account, amount in postings
        ],
    )
    assert to_multiset(
        ledger.statement_subtotal_breaks(spark, input_dir), "subtotal", "difference"
    ) == {("net_revenue", 5): 1}
    reconciliation_df = ledger.statement_ledger_reconciliation(spark, input_dir).filter(
        "ledger_amount != 0"
    )
    assert to_multiset(
        reconciliation_df, "line_name", "difference", "outcome"
    ) == Counter(
        [
            ("gross_revenue", 0, "equal"),
            ("deductions", 3, "differs"),
            ("profit_tax", 0, "equal"),
            ("admin_expense", None, "not_stated"),
        ]
    )


def test_near_misses_match_customer_master_only_after_key_normalisation(
    spark, data_dir
):
    org_codes = {"company": "1000", "channel": "01", "division": "01"}
    sale = {
        **org_codes,
        "billing_date": "2024-01-05",
        "gl_account": "511",
        "order_type": "ZOR",
    }
    input_dir = data_dir(
        billing_rules=[
            {
                "rule_id": 1,
                "rule_set": "unit",
                "bu": "BU1",
                **{f"new_{name}": "=" for name in org_codes},
            }
        ],
        billing_lines=[
            {**sale, "customer": name} for name in ("A7", "00a7 ", "00a7 ", "A8")
        ],
        customer_master=[{**org_codes, "bu": "BU1", "customer": "A7"}],
    )
    actual = to_multiset(
        billing.master_key_near_misses(spark, input_dir),
        "customer",
        "card_customer",
        "line_count",
    )
    assert actual == {("00a7 ", "A7", 2): 1}
