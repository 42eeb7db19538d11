"""Change detection for incremental workbook loads.

A *feed* is the set of files with the same kind and scope. It is *pending* if any of its files is newer
than its watermark. A pending feed is loaded in full, provided that all of its files are readable.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, greatest, struct

from ledgerloom.functions.codes import map_lookup, path_basename, sql_in
from ledgerloom.functions.predicates import all_of
from ledgerloom.masterdata.layouts import WorkbookLayout
from ledgerloom.operators.aggregates import compare_multisets
from ledgerloom.operators.execution import materialize, spread, estimate_task_count
from ledgerloom.operators.joins import flag_members
from ledgerloom.sources.workbooks import filter_data_rows, read_sheets

FEED_COLUMNS = ["feed_kind", "scope_owner", "scope_channel", "scope_division"]

# Watermark for files that have never been loaded.
DEFAULT_WATERMARK = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def with_last_watermark(
    files: DataFrame, load_state: DataFrame | None = None
) -> DataFrame:
    """Add `last_mark`, the latest watermark from the file's `load_marks` or from `load_state`."""
    watermarked = files.withColumn(
        "last_mark", expr(f"greatest(array_max(load_marks), {DEFAULT_WATERMARK})")
    )
    if load_state is None:
        return watermarked
    latest_watermark = greatest("last_mark", "mark")
    return (
        watermarked.join(load_state, "file_path", "left")
        .withColumn("last_mark", latest_watermark)
        .drop("mark")
    )


def is_changed() -> Column:
    """Return a predicate for files modified strictly after their `last_mark`."""
    return expr("modified_at > last_mark")


def changed_files(files: DataFrame) -> DataFrame:
    """Return the files modified after their watermark, without reading their contents."""
    changed = with_last_watermark(files).filter(is_changed())
    file_name = path_basename("file_path").alias("file_name")
    return changed.select(
        "file_path", file_name, "feed_kind", "modified_at", "last_mark"
    )


def select_feed_files(files: DataFrame, layouts: Sequence[WorkbookLayout]) -> DataFrame:
    """Filter files to the given layouts, adding the data sheet as `tab` and the feed key as `feed`."""
    is_scoped = sql_in(
        "feed_kind", (layout.kind for layout in layouts if layout.owner_column)
    )
    return files.filter(
        sql_in("feed_kind", (layout.kind for layout in layouts))
    ).withColumns(
        {
            "tab": map_lookup(
                {layout.kind: layout.tab for layout in layouts}, "feed_kind", None
            ),
            "feed": expr(
                f"IF({is_scoped}, to_json(array({', '.join(FEED_COLUMNS)})), feed_kind)"
            ),
        }
    )


def _feed_pushdown_filter(feeds: DataFrame) -> Column:
    """Build a pushdown predicate that matches every file of `feeds` and lets Parquet skip other scopes.

    The distinct owners, channels and divisions are collected to the driver; all have low cardinality.
    """
    unscoped_kinds_agg = expr("collect_set(feed_kind) FILTER (WHERE feed = feed_kind)")
    distinct_value_aggs = (collect_set(struct(name)) for name in FEED_COLUMNS)
    unscoped_kinds, *distinct_values = feeds.select(
        unscoped_kinds_agg, *distinct_value_aggs
    ).first()
    predicates = (
        expr(
            f"{sql_in(name, (code for (code,) in values))} OR ({name} IS NULL AND {(None,) in values})"
        )
        for name, values in zip(FEED_COLUMNS, distinct_values)
    )
    return expr(sql_in("feed_kind", unscoped_kinds)) | all_of(predicates)


def read_feeds(
    files: DataFrame, layouts: Sequence[WorkbookLayout], only: DataFrame | None = None
) -> DataFrame:
    """Read each file's data sheet, optionally restricted to the feeds and scopes listed in `only`.

    A feed's files are stored together and one feed may hold most of them, which causes skew. Shuffling
    a file is far cheaper than decoding it, so the selected files are repartitioned across all tasks.
    """
    feed_files = select_feed_files(files, layouts).select(
        "file_path", "feed", *FEED_COLUMNS, "tab", "file_bytes"
    )
    if only is None:
        return read_sheets(spread(feed_files, "file_path"))
    selected_files = feed_files.filter(_feed_pushdown_filter(only)).join(
        only, "feed", "semi"
    )
    return read_sheets(
        selected_files.repartition(estimate_task_count(feed_files), "file_path")
    )


@dataclass(frozen=True)
class Poll:
    """The result of one poll of the files, materialized so that downstream steps see a consistent snapshot.

    `files` holds the file metadata, `sheet_rows` the rows of the pending feeds, and `feeds` each
    pending feed's scope and `failed` flag.
    """

    files: DataFrame
    sheet_rows: DataFrame
    feeds: DataFrame

    @classmethod
    def take(
        cls,
        files: DataFrame,
        layouts: Sequence[WorkbookLayout],
        load_state: DataFrame | None = None,
    ) -> "Poll":
        """Snapshot modification times before reading files, so the next poll detects any saved in between."""
        listing = materialize(
            with_last_watermark(
                select_feed_files(files, layouts).drop("file_bytes"), load_state
            )
        )
        scope_aggs = (F.max(name).alias(name) for name in FEED_COLUMNS)
        # Once materialized, the pending feeds are known to be small, so the join does not shuffle file contents.
        pending_feeds = materialize(
            listing.filter(is_changed()).groupBy("feed").agg(*scope_aggs)
        )
        sheet_rows = materialize(read_feeds(files, layouts, only=pending_feeds))
        feeds = flag_members(
            pending_feeds, sheet_rows.filter("damage IS NOT NULL"), ["feed"], "failed"
        )
        return cls(listing, sheet_rows, materialize(feeds))

    def loading(self, layout: WorkbookLayout) -> DataFrame:
        """Return the layout's pending feeds that have no unreadable files."""
        return self.feeds.filter((col("feed_kind") == layout.kind) & ~col("failed"))

    def new_rows(self, layout: WorkbookLayout) -> DataFrame:
        """Return the parsed rows of the `loading` feeds, with the feed key in `loaded_by`."""
        rows = layout.read(self.sheet_rows).join(
            self.loading(layout).select("feed"), "feed", "semi"
        )
        return rows.selectExpr(*layout.schema.names, "feed AS loaded_by")

    def log(self) -> DataFrame:
        """Return each file's load status (`skipped`, `failed` or `loaded`), loaded row count and new watermark."""
        row_counts = filter_data_rows(self.sheet_rows).groupBy("file_path").count()
        return (
            self.files.join(self.feeds.select("feed", "failed"), "feed", "left")
            .join(row_counts, "file_path", "left")
            .selectExpr(
                "file_path",
                "feed_kind",
                "CASE WHEN failed THEN 'failed' WHEN NOT failed THEN 'loaded' ELSE 'skipped' END AS load_status",
                "IF(NOT failed, coalesce(count, 0), 0) AS rows_loaded",
                "IF(NOT failed, greatest(last_mark, modified_at), last_mark) AS new_mark",
            )
        )


def diff_snapshots(
    before: DataFrame, after: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the keys that were `added`, `removed` or `changed` between two snapshots of a table."""
    change_kind = "CASE WHEN cards_before = 0 THEN 'added' WHEN cards_after = 0 THEN 'removed' ELSE 'changed' END"
    return (
        compare_multisets(before, after)
        .groupBy(*keys)
        .agg(
            expr("sum(copies_before) AS cards_before"),
            expr("sum(copies_after) AS cards_after"),
            expr("bool_or(copies_before != copies_after) AS differs"),
        )
        .filter("differs")
        .selectExpr(
            *keys, f"{change_kind} AS change_kind", "cards_before", "cards_after"
        )
    )
