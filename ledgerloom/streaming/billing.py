"""Streaming jobs that process incoming invoice lines."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, window
from pyspark.sql.streaming import StreamingQuery

from ledgerloom import schemas
from ledgerloom.billing.checks import count_and_amount_aggs
from ledgerloom.billing.classification import get_rejected_lines
from ledgerloom.operators.execution import run_concurrently
from ledgerloom.operators.rules import CONDITION_COLUMNS
from ledgerloom.plans.billing import MartBuild
from ledgerloom.settings import Settings
from ledgerloom.sinks.table import MicroBatchId
from ledgerloom.streaming.runner import AVAILABLE_NOW, StreamTrigger, start
from ledgerloom.warehouse import Warehouse


def append_to_mart(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Classify lines as they arrive; append revenue to `billing_mart` and rejects to `billing_rejects`."""
    mart_build = MartBuild(warehouse, settings)
    start_date = settings.history_start

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        classified_df = mart_build.classify(batch_df)
        run_concurrently(
            warehouse.spark,
            lambda: warehouse["billing_mart"].append(
                mart_build.mart_rows(classified_df, start_date), batch_id
            ),
            lambda: warehouse["billing_rejects"].append(
                get_rejected_lines(classified_df), batch_id
            ),
        )

    lines_df = warehouse.inputs.stream("billing_lines", pace.files_per_batch).filter(
        col("billing_date") >= start_date
    )
    return start(warehouse, "billing_mart", lines_df, process_batch, pace)


def raise_reject_alerts(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Aggregate rejected lines into one `reject_alerts` row per customer, code combination and reason."""
    mart_build = MartBuild(warehouse, settings)
    key_columns = schemas.REJECT_CASE.names

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        rejected_df = mart_build.classify(batch_df).filter("reject_reason IS NOT NULL")
        date_exprs = "billing_date AS first_billed", "billing_date AS last_billed"
        alerts_df = rejected_df.selectExpr(
            *key_columns, "1L AS line_count", *date_exprs
        )
        warehouse["reject_alerts"].append(alerts_df, batch_id)

    # Prune columns on the stream: a projection inside `process_batch` is not pushed down to the source.
    lines_df = warehouse.inputs.stream("billing_lines", pace.files_per_batch).select(
        *CONDITION_COLUMNS, "billing_date"
    )
    return start(
        warehouse,
        "reject_alerts",
        lines_df.filter(col("billing_date") >= settings.billing_start),
        process_batch,
        pace,
    )


def track_rolling_billing(
    warehouse: Warehouse,
    settings: Settings,
    pace: StreamTrigger = AVAILABLE_NOW,
    days: int = 7,
) -> StreamingQuery:
    """Upsert each company's billed amount into `rolling_billing`, per `days`-day window ending on `last_day`."""
    table = warehouse["rolling_billing"]
    sliding_window = window(
        col("billing_date").cast("timestamp_ntz"), f"{days} days", "1 day"
    )
    totals_df = (
        warehouse.inputs.stream("billing_lines", pace.files_per_batch)
        .filter("cancelled IS NULL")
        .groupBy("company", sliding_window)
        .agg(*count_and_amount_aggs())
        .withColumn("last_day", expr("date(window.end) - 1"))
        .drop("window")
    )

    def upsert_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        table.upsert(batch_df, ["company", "last_day"])

    return start(warehouse, "rolling_billing", totals_df, upsert_batch, pace)
