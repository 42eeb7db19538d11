"""Test the physical plan properties that determine whether a query scales to 1000x the data."""

import re

import pytest

from ledgerloom import Inputs, catalog, schemas
from ledgerloom.ledger import subledgers, trial
from ledgerloom.masterdata.feeds import FEED_COLUMNS, read_feeds
from ledgerloom.masterdata.layouts import TARGETS
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.sources.payloads import (
    GL,
    Pull,
    count_records,
    select_pull_pages,
    filter_feed_pages,
)
from tests.support import configured, day, parse_timestamp

QUERIES = catalog.queries()

# Queries that write no intermediate tables, so a single plan covers all their work.
REPORTS = [
    "account_movements",
    "approx_active_customers",
    "approx_posting_quantiles",
    "billing_ledger_reconciliation",
    "credit_limit_breaches",
    "customer_retention",
    "days_sales_outstanding",
    "exchange_rate_outliers",
    "extract_schema_drift",
    "group_consolidation",
    "join_cross_grid",
    "master_key_duplicates",
    "payable_balances",
    "personnel_cost_monthly",
    "price_volume_variance",
    "profit_center_results",
    "receivable_balance_drift",
    "receivables_aging",
    "receivables_fifo_settlement",
    "receivables_rollup_gap",
    "reject_unit_suggestion",
    "revenue_bridge",
    "revenue_forecast",
    "rule_coverage",
    "sales_hierarchy_totals",
    "segment_revenue_growth",
    "target_attainment",
    "top_customers_by_unit",
    "unbalanced_documents",
    "unmatched_master_keys",
    "unrealised_stock_margins",
]


@pytest.fixture
def inputs(spark, samples):
    """Yield sample inputs with automatic broadcast joins disabled to simulate large tables."""
    full_plan_conf = {
        "spark.sql.maxMetadataStringLength": "999",
        "spark.sql.debug.maxToStringFields": "999",
    }
    with configured(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1", **full_plan_conf}
    ):
        yield Inputs(spark, str(samples / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", REPORTS)
def test_reports_avoid_single_partition_cartesian_product_broadcast_and_python_udfs(
    inputs, plan_of, name
):
    plan = plan_of(QUERIES[name](inputs.spark, inputs.folder))
    assert not re.findall(
        "SinglePartition|Cartesian|Broadcast|Python|Arrow|Pandas", plan
    )


def test_pull_validation_pushes_down_date_and_run_filters_and_parses_each_page_once(
    inputs, plan_of
):
    pages_df = inputs.spark.read.schema(schemas.LANDED_PAGES).parquet(
        f"{inputs.folder}/erp_pages.parquet"
    )
    pull = Pull(
        "latest",
        day("2024-02-01"),
        parse_timestamp("2024-02-10 05:00"),
        run="noon",
        page_count=1,
    )
    plan = plan_of(
        count_records(select_pull_pages(filter_feed_pages(pages_df, GL), [pull]), GL)
    )
    assert "EqualTo(date_from,2024-02-01)" in plan and "EqualTo(run,noon)" in plan
    assert plan.count("parseJson") == 1


def test_trial_balance_scans_ledger_once_with_column_pruning_and_filter_pushdown(
    inputs, plan_of
):
    month_range = DEFAULT_SETTINGS.history_start, DEFAULT_SETTINGS.current_month
    df = trial.trial_balance(
        inputs["gl_lines"],
        inputs["gl_accounts"],
        inputs.balances("trial"),
        ["1000"],
        *month_range,
    )
    (scan,) = [line for line in plan_of(df).splitlines() if "gl_lines.parquet" in line]
    assert (
        "GreaterThanOrEqual(posting_date,2022-01-01)" in scan
        and "IsNull(reversed_with)" in scan
    )
    assert scan.partition("ReadSchema: ")[2].count(":") == 5


def test_roll_forward_shuffles_once_for_aggregation_and_once_for_all_windows(
    inputs, plan_of
):
    plan = plan_of(
        subledgers.payable_balances(
            inputs["gl_lines"],
            DEFAULT_SETTINGS.history_start,
            DEFAULT_SETTINGS.current_month,
        )
    )
    assert plan.count("Exchange") == 2 and "Join" not in plan


@pytest.mark.parametrize("name", ["classify_business_unit", "rule_coverage"])
def test_classification_scans_billing_lines_once(inputs, plan_of, name):
    assert (
        plan_of(QUERIES[name](inputs.spark, inputs.folder)).count(
            "billing_lines.parquet"
        )
        == 1
    )


def test_top_customers_applies_window_group_limit_before_shuffle(inputs, plan_of):
    plan = plan_of(QUERIES["top_customers_by_unit"](inputs.spark, inputs.folder))
    assert re.search(r"WindowGroupLimit .* Partial", plan)


def test_read_feeds_pushes_down_scope_filters_and_repartitions_by_file_path(
    inputs, plan_of
):
    due_feeds_df = inputs.spark.createDataFrame(
        [("north", "targets", "1100", "01", "02")], ["feed", *FEED_COLUMNS]
    )
    plan = plan_of(read_feeds(inputs["workbook_files"], [TARGETS], only=due_feeds_df))
    assert re.search(
        r"PushedFilters: .*EqualTo\(scope_owner,1100\), EqualTo\(scope_channel,01\)",
        plan,
    )
    assert re.search(r"Exchange hashpartitioning\((\w+)", plan)[1] == "file_path"


def test_change_detection_does_not_read_file_contents(inputs, plan_of):
    assert "file_bytes" not in plan_of(
        QUERIES["changed_files"](inputs.spark, inputs.folder)
    )
