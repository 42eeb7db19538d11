"""Read and write relational database tables over JDBC.

Spark's JDBC writer commits per task, so a failed job leaves a partial write and a retried task can
duplicate rows. Each load therefore writes to its own staging table, validates the row count, and then
runs the delete and the insert into the target table in a single transaction.
"""

import re
import tempfile
import threading
import uuid
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, trunc
from pyspark.sql.types import StructType

from ledgerloom.operators.conform import align_to_schema, create_empty_df
from ledgerloom.operators.execution import materialize

CONF_PREFIX = "spark.ledgerloom.jdbc."
MAX_STAGING_ATTEMPTS = 3
SCOPES_PER_STATEMENT = 50

# Databases whose decimal precision is below Spark's 38 digits. Wider decimals are stored as strings to stay exact.
MAX_DECIMAL_PRECISION = {"derby": 31, "db2": 31}

# A row filter that maps string columns to exact values and date columns to inclusive ranges.
Scope = Mapping[str, str | tuple[date, date]]
Statement = tuple[str, Sequence[str]]


@dataclass(frozen=True)
class Database:
    """A JDBC URL, connection properties such as `user`, and the maximum number of connections per read or write.

    Loads within a job are serialised by the `turn` lock to respect that limit and avoid database lock contention.
    """

    url: str
    properties: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8
    turn: threading.Lock = field(
        default_factory=threading.Lock, repr=False, compare=False
    )

    @classmethod
    def configured(cls, spark: SparkSession) -> "Database | None":
        """The database in `spark.ledgerloom.jdbc.url`, if set. Keys beside it are `connections` and properties."""
        options = {
            key.removeprefix(CONF_PREFIX): value
            for key, value in spark.conf.getAll.items()
            if key.startswith(CONF_PREFIX)
        }
        connections = int(options.pop("connections", cls.connections))
        return (
            cls(options.pop("url"), options, connections) if "url" in options else None
        )

    @classmethod
    def embedded(cls, spark: SparkSession) -> "Database":
        """Create an in-process Derby database for local experiments. It does not open a network port."""
        master = spark.sparkContext.master
        if master != "local" and not master.startswith("local["):
            raise RuntimeError(
                f"executors cannot reach an embedded database; set {CONF_PREFIX}url"
            )
        db_dir = tempfile.mkdtemp(prefix="ledgerloom-database-")
        spark._jvm.java.lang.System.setProperty(
            "derby.stream.error.file", f"{db_dir}/derby.log"
        )
        return cls(f"jdbc:derby:{db_dir}/data;create=true")


class DatabaseTable:
    """A table in `database`, created if it does not exist. Columns are matched by name.

    Reads are partitioned by ranges of `date_column` if set, otherwise by the last digit of `code_column`.
    """

    def __init__(
        self,
        spark: SparkSession,
        database: Database,
        name: str,
        schema: StructType,
        date_column: str | None = None,
        code_column: str | None = None,
    ):
        self.spark = spark
        self.database = database
        self.name = name
        self.schema = schema
        self.date_column = date_column
        self.code_column = code_column
        self._options = {
            **database.properties,
            "url": database.url,
            "numPartitions": database.connections,
        }
        dialect = spark._jvm.org.apache.spark.sql.jdbc.JdbcDialects.get(database.url)
        self._quoted = {
            column: dialect.quoteIdentifier(column) for column in schema.names
        }
        max_precision = MAX_DECIMAL_PRECISION.get(database.url.split(":")[1], 38)
        self._as_text = {
            f.name: f.dataType
            for f in schema
            if getattr(f.dataType, "precision", 0) > max_precision
        }

    def read(self) -> DataFrame:
        """Read the table in parallel and materialize it, so later loads do not change the returned DataFrame."""
        return self._fetch("1 = 1")

    def read_between(self, start_date: date, end_date: date = date.max) -> DataFrame:
        """Like `read`, but only for rows dated `start_date` through `end_date`."""
        return self._fetch(self._between(self.date_column, start_date, end_date))

    def append(self, df: DataFrame) -> None:
        """Append `df` to the table."""
        self._publish(df)

    def overwrite(self, df: DataFrame) -> None:
        """Replace all rows of the table with `df`."""
        self._publish(df, ("1 = 1", ()))

    def fill(self, df: DataFrame, rows_per_commit: int = 5_000_000) -> None:
        """Like `overwrite`, for an initial load too large for one transaction. Rerun it after a failure.

        Dated rows are committed in batches of whole months, combining small months up to about `rows_per_commit` rows.
        """
        if not self.date_column:
            return self.overwrite(df)
        date_col, boundaries, batch_size = col(self.date_column), [], 0
        for month, count in sorted(
            df.filter(date_col.isNotNull())
            .groupBy(trunc(date_col, "month"))
            .count()
            .collect()
        ):
            if batch_size and batch_size + count > rows_per_commit:
                boundaries, batch_size = [*boundaries, month], 0
            batch_size += count
        self.overwrite(
            df.filter(date_col.isNull() | (date_col < boundaries[0]))
            if boundaries
            else df
        )
        for start, end in zip(
            boundaries,
            [*(boundary - timedelta(days=1) for boundary in boundaries[1:]), date.max],
        ):
            self.append(df.filter(date_col.between(start, end)))

    def replace_days(self, df: DataFrame, days: Collection[date]) -> None:
        """Delete the rows dated on any of `days`, then insert `df`."""
        date_literals = ", ".join(map(_date_literal, days))
        self._publish(
            df,
            (
                (
                    f"{self._quoted[self.date_column]} IN ({date_literals})"
                    if days
                    else "1 = 0"
                ),
                (),
            ),
        )

    def replace_between(
        self, df: DataFrame, start_date: date, end_date: date = date.max
    ) -> None:
        """Delete the rows dated `start_date` through `end_date`, then insert `df`."""
        self.replace_scopes(df, [{self.date_column: (start_date, end_date)}])

    def replace_scopes(self, df: DataFrame, scopes: Sequence[Scope]) -> None:
        """Delete the rows matching any of `scopes`, then insert `df`. Null values never match a scope."""
        offsets = range(0, len(scopes), SCOPES_PER_STATEMENT)
        self._publish(
            df,
            *(
                self._any_of(scopes[offset : offset + SCOPES_PER_STATEMENT])
                for offset in offsets
            ),
        )

    def _any_of(self, scopes: Iterable[Scope]) -> Statement:
        """Build a predicate that matches any of `scopes`, and its bind parameters.

        Strings are compared with LIKE, since `=` may ignore trailing spaces and fails on CLOB columns.
        """
        predicates, params = [], []
        for scope in scopes:
            strings = {
                column: value
                for column, value in scope.items()
                if isinstance(value, str)
            }
            date_filters = (
                self._between(column, *bounds)
                for column, bounds in scope.items()
                if column not in strings
            )
            string_filters = (
                f"{self._quoted[column]} LIKE ? ESCAPE '!'" for column in strings
            )
            predicates.append(" AND ".join([*date_filters, *string_filters]))
            params += (re.sub("[!%_]", r"!\g<0>", value) for value in strings.values())
        return " OR ".join(f"({predicate})" for predicate in predicates), params

    def _between(self, column: str, start_date: date, end_date: date) -> str:
        return f"{self._quoted[column]} BETWEEN {_date_literal(start_date)} AND {_date_literal(end_date)}"

    def _splits(self, condition: str) -> list[str]:
        """Return JDBC partition predicates such that each row meeting `condition` matches exactly one."""
        if not (self.date_column or self.code_column):
            return ["1 = 1"]
        column = self._quoted[self.date_column or self.code_column]
        if not self.date_column:
            suffix_predicates = [f"{column} LIKE '%{digit}'" for digit in range(10)]
            return [
                *suffix_predicates,
                f"{column} IS NULL OR NOT ({' OR '.join(suffix_predicates)})",
            ]
        counts_df = self._query(
            f"SELECT {column}, COUNT(*) AS n FROM {self.name} WHERE {condition} GROUP BY {column}"
        )
        counts = sorted(tuple(row) for row in counts_df.collect() if row[0])
        target_size = sum(count for _, count in counts) / self.database.connections
        offset = 0
        buckets = {}
        for day, count in counts:
            buckets.setdefault(offset // target_size, []).append(day)
            offset += count
        return [
            f"{column} IS NULL",
            *(
                self._between(self.date_column, days[0], days[-1])
                for days in buckets.values()
            ),
        ]

    def _fetch(self, condition: str) -> DataFrame:
        with self.database.turn:
            self._write(
                self._stored(create_empty_df(self.spark, self.schema)), self.name
            )
            predicates = [
                f"({condition}) AND ({predicate})"
                for predicate in self._splits(condition)
            ]
            properties = {"fetchsize": "10000", **self.database.properties}
            df = self.spark.read.jdbc(
                self.database.url,
                self.name,
                predicates=predicates,
                properties=properties,
            )
            typed_df = df.withColumns(
                {name: col(name).cast(dtype) for name, dtype in self._as_text.items()}
            )
            return materialize(
                align_to_schema(typed_df, self.schema).coalesce(
                    self.database.connections
                )
            )

    def _stored(self, df: DataFrame) -> DataFrame:
        string_casts = {name: col(name).cast("string") for name in self._as_text}
        return align_to_schema(df, self.schema).withColumns(string_casts)

    def _publish(self, df: DataFrame, *delete_filters: Statement) -> None:
        """Stage `df`, then delete the rows matching `delete_filters` and insert the staged rows in one transaction.

        `df` is materialized first to use all executors; the JDBC writer would coalesce it to one task per connection.
        """
        df = materialize(self._stored(df))
        deletes = [
            (f"DELETE FROM {self.name} WHERE {condition}", params)
            for condition, params in delete_filters
        ]
        columns = ", ".join(self._quoted.values())
        expected_count = df.count()
        with self.database.turn:
            self._write(df.limit(0), self.name)
            for _ in range(MAX_STAGING_ATTEMPTS):
                staging_table = f"{self.name}_{uuid.uuid4().hex[:12]}"
                self._write(df.limit(0), staging_table)
                try:
                    self._write(df, staging_table)
                    if (
                        self._query(
                            f"SELECT COUNT(*) AS row_count FROM {staging_table}"
                        ).first()[0]
                        == expected_count
                    ):
                        insert_sql = f"INSERT INTO {self.name} ({columns}) SELECT {columns} FROM {staging_table}"
                        self._transact(*deletes, (insert_sql, ()))
                        return
                finally:
                    self._transact((f"DROP TABLE {staging_table}", ()))
        raise RuntimeError(
            f"repeated tasks doubled staged rows {MAX_STAGING_ATTEMPTS} times; {self.name} is unchanged"
        )

    def _write(self, df: DataFrame, table: str) -> None:
        df.write.format("jdbc").options(**self._options, dbtable=table).mode(
            "append"
        ).save()

    def _query(self, query: str) -> DataFrame:
        return (
            self.spark.read.format("jdbc").options(**self._options, query=query).load()
        )

    def _transact(self, *statements: Statement) -> None:
        java = self.spark._jvm.java
        properties = java.util.Properties()
        properties.putAll(dict(self.database.properties))
        connection = java.sql.DriverManager.getConnection(self.database.url, properties)
        try:
            connection.setAutoCommit(False)
            for sql, params in statements:
                statement = connection.prepareStatement(sql)
                for index, value in enumerate(params, 1):
                    statement.setString(index, value)
                statement.executeUpdate()
            connection.commit()
        except Exception:
            connection.rollback()
            raise
        finally:
            connection.close()


def _date_literal(day: date) -> str:
    """Format `day` as a date literal in JDBC escape syntax, which is portable across databases."""
    return f"{{d '{day.isoformat()}'}}"
