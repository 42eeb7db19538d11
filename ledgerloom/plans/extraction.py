"""The extraction job: fetch recent lines and statements from the source and write the responses to landing tables."""

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, xxhash64

from ledgerloom.extracts.reload import chosen_pulls, page_statuses
from ledgerloom.operators.balances import debit_credit_aggregates
from ledgerloom.operators.conform import create_empty_df, union_batches
from ledgerloom.operators.execution import run_concurrently, materialize
from ledgerloom.settings import Settings
from ledgerloom.sources.extraction import (
    Headers,
    Source,
    land,
    get_request_outcomes,
    build_daily_requests,
    build_monthly_requests,
    split_requests_by_bounds,
)
from ledgerloom.sources.payloads import (
    BILLING,
    BILLING_RANGE,
    GL,
    GL_SLICE,
    STATEMENT,
    Feed,
    filter_feed_pages,
    extract_typed_records,
)
from ledgerloom.warehouse import Warehouse


def extract_days(
    warehouse: Warehouse,
    settings: Settings,
    source: Source,
    headers: Headers | None = None,
    run: str = "1",
) -> DataFrame:
    """Request each day that the ledger and billing loads cover, and return the request outcomes.

    Repeating a `run` on the same run date fetches only what it has not yet landed; a new `run` fetches everything.
    """
    spark = warehouse.spark
    end_date = settings.run_date
    extract = partial(_extract, warehouse, f"{end_date}-{run}", source, headers)
    outcomes = run_concurrently(
        spark,
        lambda: extract(
            GL, build_daily_requests(spark, GL, settings.lookback_start, end_date)
        ),
        lambda: extract(
            BILLING,
            build_daily_requests(spark, BILLING, settings.billing_start, end_date),
        ),
    )
    return union_batches(*outcomes)


def extract_slices(
    warehouse: Warehouse,
    settings: Settings,
    source: Source,
    headers: Headers | None = None,
    run: str = "1",
) -> DataFrame:
    """Request each ledger day in slices by company and account; return each slice's outcome, debit and credit.

    Once none of a day's slices is missing or broken, they are appended to `gl_pages` as one pull for the ledger load.
    """
    daily_requests = build_daily_requests(
        warehouse.spark, GL_SLICE, settings.lookback_start, settings.run_date
    )
    requests = split_requests_by_bounds(
        daily_requests, settings.company_bounds, settings.account_bounds
    )
    run = f"{settings.run_date}-{run}"
    responses = land(
        source, GL_SLICE, requests, warehouse["gl_slice_pages"], run, headers
    )
    request_keys = list(GL_SLICE.request)
    totals = (
        extract_typed_records(responses, GL_SLICE, request_keys)
        .groupBy(*request_keys)
        .agg(*debit_credit_aggregates())
    )
    usable_totals = {
        side: expr(f"IF(outcome = 'usable', {side}, 0)") for side in ("debit", "credit")
    }
    request_outcomes = get_request_outcomes(requests, responses, GL_SLICE)
    outcomes = materialize(
        request_outcomes.join(totals, request_keys, "left").withColumns(usable_totals)
    )

    landing_table = warehouse["gl_pages"]
    merged_run = f"{run}-slices"
    already_merged = landing_table.read_between(
        settings.lookback_start, settings.run_date
    ).filter(col("run") == merged_run)
    excluded_days = (
        outcomes.filter("outcome IN ('missing', 'broken')")
        .select("date_from")
        .union(already_merged.select("date_from"))
    )
    pull_columns = {
        "page_id": xxhash64("page_id", *request_keys),
        "feed": lit(GL.name),
        "fetched_at": col("completed_at"),
        "run": lit(merged_run),
    }
    completion_times = responses.groupBy("date_from").agg(
        F.max("fetched_at").alias("completed_at")
    )
    landing_table.append(
        responses.join(
            completion_times.join(excluded_days, "date_from", "anti"), "date_from"
        ).withColumns(pull_columns)
    )
    return outcomes


def extract_range(
    warehouse: Warehouse,
    settings: Settings,
    source: Source,
    headers: Headers | None = None,
    run: str = "1",
) -> DataFrame:
    """Fetch the billing lines of the whole lookback window in a single request, and return its outcome."""
    start_date = settings.lookback_start
    end_date = settings.run_date
    requests = build_daily_requests(
        warehouse.spark,
        BILLING_RANGE,
        start_date,
        end_date,
        days=settings.lookback_days + 1,
    )
    return _extract(
        warehouse, f"{end_date}-{run}", source, headers, BILLING_RANGE, requests
    )


def extract_statements(
    warehouse: Warehouse,
    settings: Settings,
    source: Source,
    headers: Headers | None = None,
    run: str = "1",
) -> DataFrame:
    """Request each company's statements for the months that may still change, and return the request outcomes."""
    start_date = settings.statement_month
    end_date = settings.run_date
    requests = build_monthly_requests(
        warehouse.spark, STATEMENT, settings.statement_companies, start_date, end_date
    )
    return _extract(
        warehouse, f"{end_date}-{run}", source, headers, STATEMENT, requests
    )


def drop_superseded_pulls(warehouse: Warehouse) -> None:
    """Delete pages fetched before each day's latest usable pull from the daily landing tables.

    Every run lands its whole window again, so these tables otherwise grow with the number of runs. No
    reload would select the deleted pages. Their files remain in storage, listed in `Table.unused_folders`.
    """
    for feed in (GL, BILLING):
        landing_table = warehouse[f"{feed.name}_pages"]
        pages = filter_feed_pages(landing_table.read(), feed)
        statuses = page_statuses(
            pages, feed, warehouse[f"{feed.name}_page_status"], date.min, date.max
        )
        if latest_pulls := [
            (pull.day, pull.fetched_at)
            for pull in chosen_pulls(statuses.filter("run IS NOT NULL"), feed)
        ]:
            cutoffs = warehouse.spark.createDataFrame(
                latest_pulls, "day date, since timestamp_ntz"
            )
            is_superseded = expr("date_from = day AND fetched_at < since")
            landing_table.replace_matching(
                create_empty_df(warehouse.spark, landing_table.schema),
                cutoffs,
                is_superseded,
            )


def _extract(
    warehouse: Warehouse,
    run: str,
    source: Source,
    headers: Headers | None,
    feed: Feed,
    requests: DataFrame,
) -> DataFrame:
    responses = land(
        source, feed, requests, warehouse[f"{feed.name}_pages"], run, headers
    )
    return get_request_outcomes(requests, responses, feed)
