"""Streaming jobs that update the ledger and its aggregates."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.extracts.reload import load_pulls
from ledgerloom.ledger import subledgers, trial
from ledgerloom.ledger.subledgers import CUSTOMER_KEYS
from ledgerloom.settings import Settings
from ledgerloom.sinks.table import MicroBatchId
from ledgerloom.sources.payloads import GL, count_records, filter_feed_pages
from ledgerloom.streaming.runner import AVAILABLE_NOW, StreamTrigger, start
from ledgerloom.warehouse import Warehouse


def restate_ledger(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Overwrite each daily partition of `gl_lines` with its latest valid pull. Pages may arrive out of order.

    Each page is validated on arrival, and its day is re-evaluated from the statuses of all that day's pages. A
    late corrupt page therefore invalidates its pull, and the day falls back to an earlier pull or its history.
    """
    pages_table = warehouse["streamed_gl_pages"]
    ledger_table = warehouse["gl_lines"]
    quarantine_table = warehouse["gl_quarantine"]
    status_table = warehouse["streamed_gl_page_status"]

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        affected_partitions = pages_table.partitions_of(batch_df)
        if not affected_partitions:
            return
        pages_table.append(batch_df, batch_id)
        status_table.append(
            count_records(filter_feed_pages(batch_df, GL), GL), batch_id
        )
        status_df = status_table.read_between(
            *map(
                date.fromisoformat, (min(affected_partitions), max(affected_partitions))
            )
        )

        def publish(lines_df: DataFrame, pulled_days: list[date]) -> None:
            days_without_pull = set(affected_partitions) - set(map(str, pulled_days))
            fallback_df = ledger_table.history.filter(
                ledger_table.partitioning.holds(days_without_pull)
            )
            ledger_table.replace_partitions(
                lines_df.unionByName(fallback_df), affected_partitions
            )

        load_pulls(
            filter_feed_pages(pages_table.read_partitions(affected_partitions), GL),
            status_df.filter(pages_table.partitioning.holds(affected_partitions)),
            GL,
            publish,
            set_aside=lambda rejected_df: quarantine_table.replace_where(
                rejected_df, pages_table.partitioning.holds(affected_partitions)
            ),
        )

    pages_df = warehouse.inputs.stream("erp_pages", pace.files_per_batch).filter(
        col("feed") == GL.name
    )
    return start(warehouse, "gl_restatement", pages_df, process_batch, pace)


def track_account_movements(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Upsert the trial balance's monthly debit and credit totals into `account_movements`."""
    table = warehouse["account_movements"]
    totals_df = trial.account_movements(
        warehouse.inputs.stream("gl_lines", pace.files_per_batch),
        settings.history_start,
    )

    def upsert_batch(batch_df: DataFrame, _: MicroBatchId) -> None:
        table.upsert(batch_df, [*trial.ACCOUNT_KEYS, "month_start"])

    return start(warehouse, "account_movements", totals_df, upsert_batch, pace)


def track_receivable_positions(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Maintain each customer's running balance in `receivable_positions`, seeded from stored closing balances."""
    table = warehouse["receivable_positions"]
    closing_balances_df = subledgers.get_customer_closing_balances(
        warehouse.inputs.balances("receivable"), settings.seed_month
    )
    table.append(
        closing_balances_df.selectExpr(
            *CUSTOMER_KEYS, "net AS balance", "0L AS line_count"
        ),
        MicroBatchId("closings", 0),
    )

    lines_df = warehouse.inputs.stream("gl_lines", pace.files_per_batch)
    postings_df = subledgers.filter_receivable_postings(lines_df).filter(
        col("posting_date") >= settings.history_start
    )
    deltas_df = postings_df.selectExpr(
        *CUSTOMER_KEYS,
        "coalesce(amount, 0) AS balance",
        "1L AS line_count",
        "IF(amount > 0, posting_date, NULL) AS last_debit_date",
        "IF(amount < 0, posting_date, NULL) AS last_credit_date",
    )
    return start(warehouse, "receivable_positions", deltas_df, table.append, pace)
