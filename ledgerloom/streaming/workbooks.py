"""Ingest target workbooks incrementally as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.masterdata.feeds import is_changed, read_feeds, with_last_watermark
from ledgerloom.masterdata.layouts import TARGETS
from ledgerloom.operators.execution import cached, run_concurrently
from ledgerloom.settings import Settings
from ledgerloom.sinks.table import MicroBatchId
from ledgerloom.sources.workbooks import unreadable_files
from ledgerloom.streaming.runner import AVAILABLE_NOW, StreamTrigger, start
from ledgerloom.warehouse import Warehouse


def ingest_targets(
    warehouse: Warehouse, settings: Settings, pace: StreamTrigger = AVAILABLE_NOW
) -> StreamingQuery:
    """Append each changed targets file's rows to `landed_targets`. A corrupt file does not block the others."""

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        with cached(read_feeds(batch_df, [TARGETS])) as sheet_rows_df:
            run_concurrently(
                warehouse.spark,
                lambda: warehouse["landed_targets"].append(
                    TARGETS.read(sheet_rows_df), batch_id
                ),
                lambda: warehouse["unreadable_files"].append(
                    unreadable_files(sheet_rows_df), batch_id
                ),
            )

    files_df = with_last_watermark(
        warehouse.inputs.stream("workbook_files", pace.files_per_batch)
    )
    changed_targets_df = files_df.filter(
        (col("feed_kind") == TARGETS.kind) & is_changed()
    )
    return start(warehouse, "landed_targets", changed_targets_df, process_batch, pace)
