"""The export job: copy a published table to the reporting database."""

from datetime import date

from pyspark.sql import DataFrame

from ledgerloom.ledger.export import write_export
from ledgerloom.sinks.database import Database, DatabaseTable
from ledgerloom.sinks.delimited import write_slots
from ledgerloom.warehouse import TABLES, Warehouse

# Columns that only the jobs use; excluded from exports.
INTERNAL_COLUMNS = ("balance_id", "loaded_by")


def export_to_database(
    warehouse: Warehouse,
    name: str,
    database: Database,
    target: str,
    since: date | None = None,
) -> None:
    """Overwrite the database table `target` with the published table `name`, in one transaction.

    If `since` is given, only rows on or after that date are exported and replaced.
    """
    df = _read_export_rows(warehouse, name, since)
    table = DatabaseTable(
        warehouse.spark,
        database,
        target,
        df.schema,
        TABLES[name].partitioning.date_column,
    )
    if since:
        table.replace_between(df, since)
    else:
        table.overwrite(df)


def to_files(
    warehouse: Warehouse, name: str, output_dir: str, since: date | None = None
) -> None:
    """Write the published table `name` to a new directory for bulk loading. The ledger uses its 31-field layout."""
    df = _read_export_rows(warehouse, name, since)
    if name == "gl_lines":
        write_export(df, output_dir)
    else:
        write_slots(df, df.columns, output_dir)


def _read_export_rows(warehouse: Warehouse, name: str, since: date | None) -> DataFrame:
    table = warehouse[name]
    if since and not table.partitioning.date_column:
        raise ValueError(
            f"{name} is not kept by date, so it can only be exported whole"
        )
    return (table.read_between(since) if since else table.read()).drop(
        *INTERNAL_COLUMNS
    )
