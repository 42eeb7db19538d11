"""Match streaming invoices to their receivable postings.

Either side may arrive months late, so a stream-stream join could never evict state. Previously seen
documents are stored in a table partitioned by month instead. Each micro-batch scans the partitions near
its own dates once, filters them to its own document keys, and processes only those rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, expr
from pyspark.sql.streaming import StreamingQuery

from ledgerloom.functions.predicates import has_prefix, all_not_null
from ledgerloom.ledger.audit import DOCUMENT_KEY
from ledgerloom.operators.conform import union_batches
from ledgerloom.operators.execution import materialize
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.settings import RECEIVABLE_ACCOUNTS, Settings
from ledgerloom.sinks.table import MicroBatchId
from ledgerloom.streaming.runner import AVAILABLE_NOW, StreamTrigger, start
from ledgerloom.warehouse import Warehouse


def match_invoices(
    warehouse: Warehouse,
    settings: Settings,
    pace: StreamTrigger = AVAILABLE_NOW,
    within_days: int = 7,
) -> StreamingQuery:
    """Append to `invoice_matches` each invoice whose document is posted 0 to `within_days` days later."""
    seen_table = warehouse["seen_documents"]
    matches_table = warehouse["invoice_matches"]

    def process_batch(batch_df: DataFrame, batch_id: MicroBatchId) -> None:
        incoming_df = materialize(batch_df.distinct())
        days_df = incoming_df.select("day").distinct()
        lookup_days_df = days_df.selectExpr(
            f"explode(sequence(day - {within_days}, day + {within_days})) AS day"
        )
        candidates_df = seen_table.read_partitions(
            seen_table.partitions_of(lookup_days_df)
        )
        existing_df = materialize(candidates_df.join(incoming_df, DOCUMENT_KEY, "semi"))
        new_df = materialize(
            join_null_safe(incoming_df, existing_df, seen_table.schema.names, "anti")
        )
        # A match is emitted when its second side arrives. Write the matches first: once the documents
        # are stored, a replayed batch would no longer treat them as new.
        matches_df = union_batches(
            _join_invoices_to_postings(
                new_df, existing_df.unionByName(new_df), within_days
            ),
            _join_invoices_to_postings(existing_df, new_df, within_days),
        )
        matches_table.append(matches_df, batch_id)
        seen_table.append(new_df, batch_id)

    invoices_df = (
        warehouse.inputs.stream("billing_lines", pace.files_per_batch)
        .filter("cancelled IS NULL AND billing_doc IS NOT NULL")
        .selectExpr(
            "company",
            "accounting_doc AS document_number",
            "billing_doc",
            "billing_date AS day",
        )
    )
    postings_df = (
        warehouse.inputs.stream("gl_lines", pace.files_per_batch)
        .filter(has_prefix("gl_account", RECEIVABLE_ACCOUNTS))
        .selectExpr(*DOCUMENT_KEY, "posting_date AS day")
    )
    documents_df = union_batches(invoices_df, postings_df).filter(
        all_not_null(*DOCUMENT_KEY, "day")
    )
    return start(warehouse, "invoice_matches", documents_df, process_batch, pace)


def _join_invoices_to_postings(
    invoice_side_df: DataFrame, posting_side_df: DataFrame, within_days: int
) -> DataFrame:
    """Join invoices to postings dated 0 to `within_days` days later.

    Postings are distinct per document and day, so an invoice has at most one match per day of lag.
    """
    invoices_df = invoice_side_df.filter("billing_doc IS NOT NULL").withColumnRenamed(
        "day", "billing_date"
    )
    postings_df = posting_side_df.filter("billing_doc IS NULL").selectExpr(
        *DOCUMENT_KEY, "day AS posting_date"
    )
    # Add a date bucket to the join key so that a reused document number does not cross join all its dates.
    bucket_template = f"floor(unix_date({{}}) / {within_days + 1})"
    buckets_expr = f"explode(sequence({bucket_template.format('billing_date')}, {bucket_template.format(f'billing_date + {within_days}')}))"
    return (
        invoices_df.withColumn("span", expr(buckets_expr))
        .join(
            postings_df.withColumn(
                "span", expr(bucket_template.format("posting_date"))
            ),
            [*DOCUMENT_KEY, "span"],
        )
        .withColumn("lag_days", datediff("posting_date", "billing_date"))
        .filter(col("lag_days").between(0, within_days))
        .drop("span")
    )
