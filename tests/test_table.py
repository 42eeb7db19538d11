"""Test partial overwrites, upserts and other writes to a Parquet table."""

from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, expr, upper

from ledgerloom.schemas import DATE, TEXT, columns
from ledgerloom.sinks.table import (
    UNPARTITIONED,
    MicroBatchId,
    Table,
    by_day,
    by_hash,
    by_month,
)
from tests.support import to_multiset, day, make_df

SCHEMA = columns(day=DATE, channel=TEXT, note=TEXT)
HISTORY = [
    ("2023-12-31", "01", "december"),
    ("2024-01-01", "01", "first"),
    ("2024-01-02", "02", "second"),
    ("2024-01-03", None, "third"),
    (None, "01", "undated"),
]
ALL_NOTES = Counter(note for _, _, note in HISTORY)
DATE_PARTITIONINGS = [by_day("day"), by_month("day")]
ALL_PARTITIONINGS = [*DATE_PARTITIONINGS, by_hash("channel"), UNPARTITIONED]


@pytest.fixture
def rows(spark):
    return lambda *values: make_df(
        spark, SCHEMA, *(dict(zip(SCHEMA.names, row)) for row in values)
    )


@pytest.fixture(params=["in place", "loaded"])
def table_by(request, spark, tmp_path, rows):
    """Return a factory for tables containing `HISTORY`, either read in place as initial data or appended."""

    def make_table(partitioning):
        in_place = request.param == "in place"
        table = Table(
            spark,
            tmp_path / "my table [2024]",
            SCHEMA,
            partitioning,
            rows(*HISTORY) if in_place else None,
        )
        if not in_place:
            table.append(rows(*HISTORY))
        return table

    return make_table


def test_replace_partitions_preserves_partitions_missing_from_batch(table_by, rows):
    table = table_by(by_day("day"))
    for _ in range(2):
        table.replace_partitions(
            rows(("2024-01-02", "01", "new"), ("2024-01-02", "01", "new"))
        )
    assert to_multiset(table.read(), "note") == Counter(
        ["december", "first", "new", "new", "third", "undated"]
    )


@pytest.mark.parametrize("partitioning", DATE_PARTITIONINGS)
def test_replace_days_with_empty_batch_clears_specified_day(
    table_by, rows, partitioning
):
    table = table_by(partitioning)
    table.replace_days(rows(), [day("2024-01-01")])
    assert to_multiset(table.read(), "note") == ALL_NOTES - Counter(["first"])


@pytest.mark.parametrize("partitioning", DATE_PARTITIONINGS)
def test_open_ended_replace_between_removes_later_days_missing_from_batch(
    table_by, rows, partitioning
):
    table = table_by(partitioning)
    for _ in range(2):
        table.replace_between(rows(("2024-01-02", "01", "new")), day("2024-01-02"))
    assert to_multiset(table.read(), "note") == Counter(
        ["december", "first", "new", "undated"]
    )
    assert to_multiset(table.read_between(day("2024-01-02")), "note") == Counter(
        ["new"]
    )


@pytest.mark.parametrize("partitioning", DATE_PARTITIONINGS)
@pytest.mark.parametrize(
    "first, last, removed",
    [
        ("2023-12-01", "2023-12-31", ["december"]),
        ("2023-12-31", "2024-01-01", ["december", "first"]),
        ("2024-01-02", "2024-01-02", ["second"]),
        ("2024-02-01", "2024-02-29", []),
    ],
)
def test_replace_between_preserves_rows_outside_date_range(
    table_by, rows, partitioning, first, last, removed
):
    table = table_by(partitioning)
    table.replace_between(rows((first, "01", "new")), day(first), day(last))
    assert to_multiset(table.read(), "note") == ALL_NOTES - Counter(removed) + Counter(
        ["new"]
    )


@pytest.mark.parametrize("partitioning", ALL_PARTITIONINGS)
def test_replace_where_preserves_rows_where_predicate_is_null(
    table_by, rows, partitioning
):
    table = table_by(partitioning)
    table.replace_where(rows(("2024-01-02", "01", "new")), col("channel") == "01")
    assert to_multiset(table.read(), "note") == Counter(["new", "second", "third"])


def test_overwrite_replaces_all_rows(table_by, rows):
    table = table_by(by_month("day"))
    table.overwrite(rows((None, None, "only")))
    assert to_multiset(table.read(), "note") == Counter(["only"])


def test_upsert_uses_null_safe_key_matching(table_by, rows):
    table = table_by(by_hash("channel"))
    table.upsert(rows((None, None, "new"), (None, "03", "added")), ["channel"])
    assert to_multiset(table.read(), "note") == ALL_NOTES - Counter(
        ["third"]
    ) + Counter(["new", "added"])


def test_append_skips_replayed_micro_batch(table_by, rows):
    table = table_by(UNPARTITIONED)
    for batch_id in [
        MicroBatchId("a", 0),
        MicroBatchId("a", 0),
        MicroBatchId("a", 1),
        MicroBatchId("b", 0),
    ]:
        table.append(rows((None, None, "new")), batch_id)
    assert to_multiset(table.read(), "note")["new"] == 3


def test_compaction_merges_appended_files_and_preserves_replay_detection(
    table_by, rows
):
    table = table_by(by_month("day"))
    for batch_number in range(3):
        table.append(rows(("2024-01-05", None, "new")), MicroBatchId("a", batch_number))
    table.compact()
    table.append(rows(("2024-01-05", None, "new")), MicroBatchId("a", 2))
    assert to_multiset(table.read(), "note") == ALL_NOTES + Counter(new=3)
    assert len(table.read_between(day("2024-01-01")).inputFiles()) == 1


def test_failed_write_leaves_table_unchanged(table_by, rows):
    table = table_by(by_day("day"))
    batch_df = rows(
        ("2024-01-01", "01", "good"), ("2024-01-02", "01", "bad")
    ).repartition(2)
    failing_df = batch_df.withColumn(
        "note", expr("IF(note = 'bad', raise_error('disk full'), note)")
    )
    with pytest.raises(Exception, match="disk full"):
        table.replace_between(failing_df, day("2023-01-01"))
    assert to_multiset(table.read(), "note") == ALL_NOTES


def test_snapshot_remains_readable_after_overwrite(table_by):
    table = table_by(by_month("day"))
    snapshot_df = table.read()
    table.overwrite(snapshot_df.withColumn("note", upper("note")))
    assert to_multiset(snapshot_df, "note") == ALL_NOTES
    assert to_multiset(table.read(), "note") == Counter(map(str.upper, ALL_NOTES))


def test_replace_rewrites_only_affected_partitions_and_retains_old_files(
    spark, tmp_path, rows
):
    table = Table(spark, tmp_path, SCHEMA, by_month("day"))
    table.append(rows(*HISTORY))
    table.replace_between(rows(), day("2024-01-02"))
    (unused_dir,) = map(Path, table.unused_folders())
    assert unused_dir.name == "part=2024-01-01" and any(unused_dir.glob("*.parquet"))


def test_new_table_is_empty_with_declared_schema(spark, tmp_path):
    df = Table(spark, tmp_path, SCHEMA).read()
    assert (
        df.dtypes == [("day", "date"), ("channel", "string"), ("note", "string")]
        and df.isEmpty()
    )


def test_write_conflict_fails_and_preserves_concurrent_commit(table_by, rows):
    table = table_by(UNPARTITIONED)

    def merge_with_concurrent_append(existing_df, new_df):
        table.append(rows((None, None, "quicker")))
        return existing_df.unionByName(new_df)

    with pytest.raises(FileExistsError):
        table.merge(rows((None, None, "slower")), merge_with_concurrent_append)
    assert to_multiset(table.read(), "note") == ALL_NOTES + Counter(["quicker"])
