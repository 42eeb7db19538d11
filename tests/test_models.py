"""Validate approximate aggregates against exact results, and models against holdout data."""

import statistics
from bisect import bisect_left, bisect_right
from collections import Counter
from datetime import timedelta
from random import Random

import numpy as np
import pytest

from ledgerloom.models import queries
from tests.support import to_multiset, day, read_input, run_duckdb_query


@pytest.fixture(params=["sf0.01", "sf0.1"])
def sample_dir(request, samples):
    return str(samples / request.param)


@pytest.fixture(params=["sf0.1", "odd"])
def large_or_odd_dir(request, samples, odd_dir):
    return odd_dir if request.param == "odd" else str(samples / request.param)


def test_approx_distinct_counts_are_within_five_percent(spark, large_or_odd_dir):
    _, exact_rows = run_duckdb_query(
        large_or_odd_dir,
        """
        SELECT company, date_trunc('month', billing_date)::DATE AS month_start, count(*),
               count(DISTINCT customer), count(DISTINCT billing_doc)
        FROM billing_lines WHERE company IS NOT NULL AND billing_date IS NOT NULL AND cancelled IS NULL
        GROUP BY company, ROLLUP (month_start)
        """,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_active_customers(spark, large_or_odd_dir).collect()
    }
    assert len(actual) == len(exact_rows)
    for company, month, expected_line_count, *exact_counts in exact_rows:
        line_count, *estimates = actual[company, month]
        assert line_count == expected_line_count
        assert estimates == pytest.approx(exact_counts, rel=0.05)


def test_approx_quantiles_are_observed_values_within_rank_tolerance(
    spark, large_or_odd_dir
):
    _, exact_rows = run_duckdb_query(
        large_or_odd_dir,
        """
        SELECT company, gl_account, list_sort(list(abs(amount))) FROM gl_lines
        WHERE company IS NOT NULL AND gl_account IS NOT NULL AND amount IS NOT NULL AND reversed_with IS NULL
        GROUP BY ALL
        """,
    )
    actual = {
        row[:2]: row[2:]
        for row in queries.approx_posting_quantiles(spark, large_or_odd_dir).collect()
    }
    assert len(actual) == len(exact_rows)
    for company, account, amounts in exact_rows:
        count, max_amount, *estimates = actual[company, account]
        assert (count, max_amount, estimates) == (
            len(amounts),
            amounts[-1],
            sorted(estimates),
        )
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.01 * count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= quantile * count <= max_rank + tolerance
            )


def test_payment_delay_model_beats_median_baseline_on_holdout(spark, sample_dir):
    _, [(median,)] = run_duckdb_query(
        sample_dir,
        """
        SELECT median(clearing_date - posting_date) FROM gl_lines
        WHERE gl_account LIKE '131%' AND amount > 0 AND reversed_with IS NULL
          AND clearing_date BETWEEN posting_date AND DATE '2023-06-30'
        """,
    )
    rows = queries.payment_delay_model(spark, sample_dir).collect()
    paid_rows = [row for row in rows if row.actual_days is not None]
    mae = statistics.mean(
        abs(row.actual_days - row.predicted_days) for row in paid_rows
    )
    assert mae <= 0.85 * statistics.mean(
        abs(row.actual_days - median) for row in paid_rows
    )
    assert all(0 <= row.predicted_days < float("inf") for row in rows)


def test_future_clearing_dates_do_not_leak_into_predictions(spark, odd_dir, data_dir):
    lines = read_input(odd_dir, "gl_lines")
    for line in lines:
        if (
            line["clearing_date"]
            and line["clearing_date"] >= queries.PAYMENT_SPLIT_DATE
        ):
            line["clearing_date"] += timedelta(days=400)
    original_df, shifted_df = (
        queries.payment_delay_model(spark, input_dir)
        for input_dir in (odd_dir, data_dir(gl_lines=lines))
    )
    assert to_multiset(original_df.drop("actual_days")) == to_multiset(
        shifted_df.drop("actual_days")
    )
    assert to_multiset(original_df) != to_multiset(shifted_df)


def test_suggested_business_units_match_rules_on_holdout(spark, sample_dir):
    rows = queries.reject_unit_suggestion(spark, sample_dir).collect()
    match_count = sum(row.line_count for row in rows if row.bu == row.suggested_bu)
    assert match_count >= 0.9 * sum(row.line_count for row in rows if row.bu)
    assert any(row.bu is None for row in rows)
    assert all(row.suggested_bu and 0 < row.confidence < 1 for row in rows)


@pytest.mark.parametrize("trained, suggestion", [(True, "BU1"), (False, None)])
def test_unseen_codes_get_suggestion_only_with_training_data(
    spark, data_dir, trained, suggestion
):
    input_dir = data_dir(
        billing_rules=[
            {"rule_id": 1, "rule_set": "unit", "companies": ["1000"], "bu": "BU1"},
            {"rule_id": 2, "rule_set": "unit", "reject_reason": "unknown company"},
        ],
        billing_lines=[
            *[{"company": "1000", "billing_date": "2023-01-01"}] * trained,
            {"company": "new", "profit_center": "new", "billing_date": "2024-01-01"},
        ],
    )
    assert to_multiset(
        queries.reject_unit_suggestion(spark, input_dir), "company", "suggested_bu"
    ) == {("new", suggestion): 1}


def test_clusters_are_compact_and_converged(spark, sample_dir):
    rows = queries.customer_clusters(spark, sample_dir).collect()
    _, expected_profiles = run_duckdb_query(
        sample_dir,
        """
        SELECT customer, DATE '2024-02-10' - max(billing_date), count(DISTINCT billing_date), sum(amount_payable)
        FROM billing_lines
        WHERE customer <> '' AND cancelled IS NULL AND amount_payable > 0 AND billing_date <= DATE '2024-02-10'
        GROUP BY ALL
        """,
    )
    assert Counter(row[:4] for row in rows) == Counter(expected_profiles)

    features = np.log1p(np.array([row[1:4] for row in rows], float))
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    labels = np.array([row.cluster_id for row in rows])
    distances = np.stack(
        [
            ((features - features[labels == label].mean(axis=0)) ** 2).sum(axis=1)
            for label in range(5)
        ]
    )
    assert (distances.argmin(axis=0) == labels).mean() >= 0.95
    assert np.choose(labels, distances).sum() <= 0.5 * (features**2).sum()


@pytest.mark.parametrize("customers", ["A", "ABC"])
def test_identical_customers_share_a_cluster(spark, data_dir, customers):
    lines = [
        {"customer": name, "billing_date": "2024-01-01", "amount_payable": "0.10"}
        for name in customers
    ]
    cluster_sizes = to_multiset(
        queries.customer_clusters(spark, data_dir(billing_lines=lines)), "cluster_id"
    )
    assert list(cluster_sizes.values()) == [len(customers)]


def test_injected_anomalies_rank_highest_with_expected_reason(spark, data_dir):
    rng = Random(5)

    def make_document(
        number: str, account="6421", user="clerk", factor=1, shift=0
    ) -> list[dict]:
        monday = day("2023-01-02") + timedelta(weeks=rng.randrange(50))
        posting_date = monday + timedelta(days=shift or rng.randrange(5))
        amount = rng.randrange(500, 2_000) * factor
        header = dict(
            company="1000",
            document_number=number,
            user_name=user,
            posting_date=posting_date,
            document_date=posting_date,
        )
        return [
            dict(header, gl_account=account, amount=amount),
            dict(header, gl_account="1111", amount=-amount),
        ]

    lines = [line for number in range(500) for line in make_document(str(number))]
    lines += make_document("account", account="6999") + make_document(
        "amount", factor=10_000
    )
    lines += make_document("user", user="stranger") + make_document("timing", shift=6)
    scores_df = queries.posting_anomaly_scores(spark, data_dir(gl_lines=lines))
    top_anomalies = to_multiset(
        scores_df.orderBy("anomaly_score", ascending=False).limit(4),
        "document_number",
        "main_reason",
    )
    assert set(top_anomalies) == {
        (name, name) for name in ("account", "amount", "user", "timing")
    }


def test_every_edge_case_document_gets_a_finite_score(spark, odd_dir):
    _, expected_documents = run_duckdb_query(
        odd_dir,
        """
        SELECT company, document_number, count(*) FROM gl_lines
        WHERE company IS NOT NULL AND document_number IS NOT NULL
        GROUP BY ALL
        """,
    )
    scores_df = queries.posting_anomaly_scores(spark, odd_dir)
    assert to_multiset(
        scores_df, "company", "document_number", "line_count"
    ) == Counter(expected_documents)
    assert all(
        0 <= score < float("inf") for score in to_multiset(scores_df, "anomaly_score")
    )
