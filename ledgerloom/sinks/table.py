"""Atomic partial overwrites of a Parquet table.

Spark's built-in overwrite modes cannot replace rows by predicate, cannot truncate a partition, and leave
a table partially overwritten if the commit fails. Instead, each load writes the partitions it changes to
a new folder and then commits a small version file, a manifest of the folders that make up the table.
Until that file exists, readers see the previous version. Files are never modified in place or deleted.

A table supports one writer at a time. A load that conflicts with a newer commit fails instead of overwriting it.
"""

import json
import uuid
from bisect import bisect
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr
from pyspark.sql.types import StructType

from ledgerloom.folders import Folder, escape_glob
from ledgerloom.operators.conform import align_to_schema, create_empty_df, union_batches
from ledgerloom.operators.execution import cached
from ledgerloom.operators.joins import join_null_safe
from ledgerloom.periods import month_start

# Spark's folder name for the partition of null values.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True)
class Partitioning:
    """A partition spec: a SQL expression, its data type and, for date partitions, the source column."""

    sql: str = "0"
    kind: str = "int"
    date_column: str | None = None
    first_day: Callable[[date], date] = lambda day: day

    def holds(self, partitions: Collection[str]) -> Column:
        """Return a predicate that is true for rows in the given partitions. It never evaluates to null."""
        values = ", ".join(
            f"{self.kind}('{name}')" for name in partitions if name != NULL_PARTITION
        )
        predicate = (
            f"{self.sql} IS NOT NULL AND {self.sql} IN ({values})"
            if values
            else "false"
        )
        return expr(
            f"{self.sql} IS NULL OR {predicate}"
            if NULL_PARTITION in partitions
            else predicate
        )


UNPARTITIONED = Partitioning()


def by_day(column: str) -> Partitioning:
    return Partitioning(column, "date", column)


def by_month(column: str) -> Partitioning:
    return Partitioning(f"trunc({column}, 'month')", "date", column, month_start)


def by_hash(*expressions: str, buckets: int = 4096) -> Partitioning:
    """Partition by hash, for codes that are unsafe as folder names. A few hundred distinct keys rarely collide."""
    return Partitioning(f"pmod(hash({', '.join(expressions)}), {buckets})")


@dataclass(frozen=True)
class MicroBatchId:
    """Identifies a micro-batch so that a table can detect and skip replays."""

    stream: str
    number: int


@dataclass(frozen=True)
class TableVersion:
    """A version manifest: the `loads` of each partition and the history partitions that were `replaced`."""

    number: int = 0
    loads: dict[str, list[str]] = field(default_factory=dict)
    replaced: list[str] = field(default_factory=list)
    uses_history: bool = True
    last_batches: dict[str, int] = field(default_factory=dict)

    def has(self, batch: MicroBatchId | None) -> bool:
        return (
            batch is not None
            and self.last_batches.get(batch.stream, -1) >= batch.number
        )


def _version_file_name(number: int) -> str:
    return f"{number:010d}.json"


class Table:
    """A partitioned Parquet table at `location`.

    `history` provides the table's initial rows. Each of its partitions is read in place until a load
    replaces it, so migrating a large existing table copies no data.

    With `fold`, the table is merge-on-read: appended rows are change records that `fold` reduces to one row per
    key on read, and `compact` persists the result. Write cost then depends on batch size, not on table size.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        partitioning: Partitioning = UNPARTITIONED,
        history: DataFrame | None = None,
        fold: Callable[[DataFrame], DataFrame] | None = None,
    ):
        self.spark = spark
        self.location = str(location).rstrip("/")
        self.schema = schema
        self.partitioning = partitioning
        self.history = None if history is None else align_to_schema(history, schema)
        self.fold = fold
        self._versions = Folder(spark, f"{self.location}/versions")

    def read(self) -> DataFrame:
        """Read the current snapshot. Later loads do not affect the returned DataFrame."""
        version = self._current()
        return self._rows(version, version.loads)

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Read the rows in the inclusive date range. Other partitions are pruned before file listing."""
        version = self._current()
        min_partition = self.partitioning.first_day(start_date)
        partitions = [
            name
            for name in version.loads
            if min_partition.isoformat() <= name <= end_date.isoformat()
        ]
        date_filter = f"{self.partitioning.date_column} BETWEEN DATE '{start_date}' AND DATE '{end_date}'"
        return self._rows(version, partitions).filter(date_filter)

    def read_partitions(self, partitions: Collection[str]) -> DataFrame:
        """Read the given partitions."""
        return self._rows(self._current(), partitions).filter(
            self.partitioning.holds(partitions)
        )

    def is_new(self) -> bool:
        """Return whether the table has no history and no loaded rows. Does not trigger a Spark job."""
        return self._is_new(self._current())

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Collect the distinct partition names in `df`. The date range or bucket count bounds the result size."""
        partitions_df = (
            df.selectExpr(f"{self.partitioning.sql} AS part")
            .distinct()
            .selectExpr("string(part)")
        )
        return [name or NULL_PARTITION for (name,) in partitions_df.collect()]

    def append(self, df: DataFrame, batch: MicroBatchId | None = None) -> None:
        """Append `df`, unless `batch` has already been committed."""
        version = self._current()
        if not version.has(batch):
            self._commit(version, self._write(self._fold(df)), batch=batch)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self._commit(
            replace(self._current(), loads={}, uses_history=False), self._write(df)
        )

    def replace_partitions(
        self, df: DataFrame, partitions: Iterable[date | str] | None = None
    ) -> None:
        """Truncate the given partitions (by default, those present in `df`), then append `df`."""
        version = self._current()
        written = self._write(df)
        self._commit(
            version,
            written,
            replaced=written if partitions is None else set(map(str, partitions)),
        )

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Delete the existing rows for `days`, then append `df`.

        On a table partitioned by day this needs no read or shuffle, so each task should hold only a few days.
        """
        date_column = self.partitioning.date_column
        if self.partitioning.sql == date_column:
            self._commit(
                self._current(), self._write(df, gather=False), set(map(str, days))
            )
        else:
            self.replace_where(df, col(date_column).isin(list(days)))

    def replace_where(self, df: DataFrame, predicate: Column) -> None:
        """Delete the existing rows that match `predicate`, then append `df`. Rows where it is null are kept."""
        is_retained = ~predicate.eqNullSafe(True)
        self._replace(
            self._current(),
            df,
            self.read().filter(predicate),
            lambda target: target.filter(is_retained),
        )

    def replace_between(
        self, df: DataFrame, start_date: date, end_date: date = date.max
    ) -> None:
        """Delete the existing rows in the inclusive date range, even on dates absent from `df`, then append `df`."""
        is_retained = (
            ~col(self.partitioning.date_column)
            .between(start_date, end_date)
            .eqNullSafe(True)
        )
        self._replace(
            self._current(),
            df,
            self.read_between(start_date, end_date),
            lambda target: target.filter(is_retained),
        )

    def replace_matching(
        self, df: DataFrame, scopes_df: DataFrame, *conditions: Column
    ) -> None:
        """Delete the existing rows that match a row of `scopes_df` on any condition, then append `df`.

        Each condition runs as a separate join, because combining them with OR would leave Spark no equi-join key.
        """

        def drop_matched(target: DataFrame) -> DataFrame:
            return reduce(
                lambda acc, condition: acc.join(scopes_df, condition, "anti"),
                conditions,
                target,
            )

        version, current_df = self._current(), self.read()
        matched_df = union_batches(
            *(current_df.join(scopes_df, condition, "semi") for condition in conditions)
        )
        self._replace(version, df, matched_df, drop_matched)

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        batch: MicroBatchId | None = None,
    ) -> None:
        """Overwrite the partitions present in `df` with the result of `merge_fn(their existing rows, df)`."""
        version = self._current()
        if version.has(batch):
            return
        with cached(df):
            affected = [] if self._is_new(version) else self.partitions_of(df)
            self._commit(
                version,
                self._write(merge_fn(self.read_partitions(affected), df)),
                affected,
                batch,
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert `df`, replacing existing rows with the same keys. The keys must determine the partition."""
        self.merge(
            df,
            lambda target, source: join_null_safe(
                target, source, keys, "anti"
            ).unionByName(source),
        )

    def compact(self) -> None:
        """Rewrite the partitions that appends have fragmented across several loads. The data is unchanged."""
        version = self._current()
        fragmented = [
            name for name, load_ids in version.loads.items() if len(load_ids) > 1
        ]
        if fragmented:
            self._commit(
                version,
                self._write(self.read_partitions(fragmented), gather=True),
                fragmented,
            )

    def unused_folders(self) -> list[str]:
        """List the folders orphaned by replaced partitions and failed loads, for a retention policy to expire.

        Call this only while no load is running, because uncommitted folders are also reported as unused.
        """
        version = self._current()
        referenced = set(self._folders(version, version.loads))
        load_ids = Folder(self.spark, f"{self.location}/loads").names()
        all_folders = {
            self._folder(load_id, name)
            for load_id in load_ids
            for name in self._partitions_in(load_id)
        }
        return sorted(all_folders - referenced)

    def _replace(
        self,
        version: TableVersion,
        df: DataFrame,
        deleted_df: DataFrame,
        retain_fn: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Rewrite only the partitions with deleted rows, and append to the others."""
        affected = [] if self._is_new(version) else self.partitions_of(deleted_df)
        if affected:
            df = retain_fn(self.read_partitions(affected)).unionByName(
                align_to_schema(df, self.schema)
            )
        self._commit(version, self._write(df), affected)

    def _rows(self, version: TableVersion, partitions: Iterable[str]) -> DataFrame:
        folders = [escape_glob(folder) for folder in self._folders(version, partitions)]
        loaded_df = (
            self.spark.read.schema(self.schema).parquet(*folders) if folders else None
        )
        if self.history is None or not version.uses_history:
            return (
                create_empty_df(self.spark, self.schema)
                if loaded_df is None
                else self._fold(loaded_df)
            )
        history_df = self.history.filter(~self.partitioning.holds(version.replaced))
        return (
            history_df
            if loaded_df is None
            else self._fold(history_df.unionByName(loaded_df))
        )

    def _fold(self, df: DataFrame) -> DataFrame:
        return (
            align_to_schema(self.fold(align_to_schema(df, self.schema)), self.schema)
            if self.fold
            else df
        )

    def _write(self, df: DataFrame, gather: bool | None = None) -> dict[str, str]:
        """Write `df` as a new load and return a mapping from each written partition to the load ID.

        `gather` first rebalances the rows by partition, which still splits large partitions. It is the
        default for partitioned tables, because each task could otherwise write a file to every partition.
        """
        load_id = uuid.uuid4().hex
        output_df = align_to_schema(df, self.schema).withColumn(
            "part", expr(self.partitioning.sql)
        )
        if gather or (gather is None and self.partitioning != UNPARTITIONED):
            output_df = output_df.hint("rebalance", "part")
        output_df.write.partitionBy("part").parquet(f"{self.location}/loads/{load_id}")
        return dict.fromkeys(self._partitions_in(load_id), load_id)

    def _commit(
        self,
        base: TableVersion,
        written: dict[str, str],
        replaced: Collection[str] = (),
        batch: MicroBatchId | None = None,
    ) -> None:
        """Commit the next version after `base`, which is the version that the load started from."""
        loads = {
            name: load_ids
            for name, load_ids in base.loads.items()
            if name not in replaced
        }
        version = TableVersion(
            number=base.number + 1,
            loads=loads
            | {
                name: [*loads.get(name, ()), load_id]
                for name, load_id in written.items()
            },
            replaced=sorted({*base.replaced, *replaced}),
            uses_history=base.uses_history,
            last_batches=base.last_batches
            | ({batch.stream: batch.number} if batch else {}),
        )
        self._versions.create_text(
            _version_file_name(version.number), json.dumps(asdict(version))
        )

    def _current(self) -> TableVersion:
        """Find the latest version by exponential search. Version numbers are contiguous, so no listing is needed."""
        upper_bound = 1
        while self._versions.has(_version_file_name(upper_bound)):
            upper_bound *= 2
        numbers = range(upper_bound // 2, upper_bound)
        latest = numbers[
            bisect(
                numbers,
                False,
                1,
                key=lambda n: not self._versions.has(_version_file_name(n)),
            )
            - 1
        ]
        return (
            TableVersion(
                **json.loads(self._versions.read_text(_version_file_name(latest)))
            )
            if latest
            else TableVersion()
        )

    def _is_new(self, version: TableVersion) -> bool:
        return self.history is None and not version.loads

    def _partitions_in(self, load_id: str) -> list[str]:
        names = Folder(self.spark, f"{self.location}/loads/{load_id}").names()
        return [
            name.removeprefix("part=") for name in names if name.startswith("part=")
        ]

    def _folders(self, version: TableVersion, partitions: Iterable[str]) -> list[str]:
        return [
            self._folder(load_id, name)
            for name in partitions
            for load_id in version.loads.get(name, ())
        ]

    def _folder(self, load_id: str, partition: str) -> str:
        return f"{self.location}/loads/{load_id}/part={partition}"
