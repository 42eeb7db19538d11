"""Write a stream to warehouse tables so that a restart neither loses nor duplicates rows."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.sinks.table import MicroBatchId
from ledgerloom.warehouse import Warehouse


@dataclass(frozen=True)
class StreamTrigger:
    """Trigger settings: run every `interval` (e.g. `5 minutes`) or, if unset, process available data and stop."""

    interval: str | None = None
    files_per_batch: int | None = None


AVAILABLE_NOW = StreamTrigger()


def start(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, MicroBatchId], None],
    trigger: StreamTrigger,
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to `process_batch`.

    The last batch may be replayed after a restart. The checkpoint is stored inside the warehouse so that
    it stays in sync with the tables.
    """
    trigger_options = (
        {"processingTime": trigger.interval}
        if trigger.interval
        else {"availableNow": True}
    )
    return (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(
            lambda batch_df, batch_number: process_batch(
                batch_df, MicroBatchId(name, batch_number)
            )
        )
        .option("checkpointLocation", f"{warehouse.location}/streams/{name}")
        .trigger(**trigger_options)
        .start()
    )
