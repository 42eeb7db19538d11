"""Test that streaming output is independent of arrival order, micro-batch size and restarts."""

from collections import Counter

import pytest
from pyspark.errors import StreamingQueryException
from ledgerloom.settings import DEFAULT_SETTINGS
from ledgerloom.streaming import ledger, workbooks
from tests.spreadsheets import make_workbook_file
from tests.support import add_input_file, to_multiset, make_page, crash_on_commit


def test_single_row_batch_keeps_existing_files_and_compaction_preserves_rows(
    warehouse_of,
):
    posting = {
        "company": "1000",
        "gl_account": "131",
        "posting_date": "2024-01-05",
        "amount": 5,
    }
    warehouse = warehouse_of(
        gl_lines=[{**posting, "customer": customer} for customer in "ABC"]
    )
    table = warehouse["receivable_positions"]
    ledger.track_receivable_positions(warehouse, DEFAULT_SETTINGS).awaitTermination()
    initial_files = set(table.read().inputFiles())
    add_input_file(warehouse.inputs.folder, "gl_lines", [{**posting, "customer": "A"}])
    ledger.track_receivable_positions(warehouse, DEFAULT_SETTINGS).awaitTermination()
    assert initial_files < set(table.read().inputFiles())
    table.compact()
    assert to_multiset(table.read(), "customer", "balance") == Counter(
        [("A", 10), ("B", 5), ("C", 5)]
    )
    assert warehouse.spark.read.parquet(*table.read().inputFiles()).count() == 3


def test_late_malformed_page_rolls_back_its_pull(warehouse_of):
    posting_date = "2023-03-01"
    warehouse = warehouse_of(
        gl_lines=[{"posting_date": posting_date, "line_text": "stored"}]
    )

    def ingest_page(page_id: int, fetched_at: str, line_text: str | None) -> Counter:
        # A page without line text gets deliberately malformed JSON.
        payload = (
            [{"POSTING_DATE": posting_date, "LINE_TEXT": line_text}]
            if line_text
            else "{"
        )
        add_input_file(
            warehouse.inputs.folder,
            "erp_pages",
            [make_page(page_id, "gl", posting_date, payload, fetched_at)],
        )
        ledger.restate_ledger(warehouse, DEFAULT_SETTINGS).awaitTermination()
        return to_multiset(warehouse["gl_lines"].read(), "line_text")

    assert ingest_page(1, "2024-02-02", "newer") == {"newer": 1}
    assert ingest_page(2, "2024-02-01", "older") == {"newer": 1}
    assert ingest_page(3, "2024-02-02", None) == {"older": 1}
    assert ingest_page(4, "2024-02-01", None) == {"stored": 1}
    assert to_multiset(warehouse["gl_quarantine"].read(), "page_id") == Counter(
        [1, 2, 3, 4]
    )


def test_corrupt_workbook_does_not_block_others_and_replay_is_idempotent(warehouse_of):
    files = [
        make_workbook_file("/good.xlsx", "targets", [["1000"], ["1000"]]),
        make_workbook_file("/bad.xlsx", "targets", b"damaged"),
    ]
    warehouse = warehouse_of(workbook_files=files)
    with crash_on_commit("unreadable_files"), pytest.raises(StreamingQueryException):
        workbooks.ingest_targets(warehouse, DEFAULT_SETTINGS).awaitTermination()
    workbooks.ingest_targets(warehouse, DEFAULT_SETTINGS).awaitTermination()
    ingested_rows = to_multiset(
        warehouse["landed_targets"].read(), "file_path", "sheet_row"
    )
    assert ingested_rows == Counter([("/good.xlsx", 2), ("/good.xlsx", 3)])
    assert to_multiset(warehouse["unreadable_files"].read(), "file_path") == {
        "/bad.xlsx": 1
    }
