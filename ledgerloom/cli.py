"""Command-line interface to run extracts, batch jobs, streams and queries, and to read, export or compact tables."""

import argparse
import tomllib
from collections.abc import Sequence
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame

from ledgerloom import catalog
from ledgerloom.plans import (
    billing,
    export,
    extraction,
    full_refresh,
    ledger,
    master_data,
    personnel,
)
from ledgerloom.session import build_session
from ledgerloom.settings import Settings
from ledgerloom.sinks.database import CONF_PREFIX, Database
from ledgerloom.sources.extraction import LiveSource, url_transport
from ledgerloom.sources.inputs import Inputs
from ledgerloom.streaming import billing as billing_streams
from ledgerloom.streaming import ledger as ledger_streams
from ledgerloom.streaming import matching, workbooks
from ledgerloom.streaming.runner import StreamTrigger
from ledgerloom.warehouse import TABLES, Warehouse

EXTRACTS = {
    "days": extraction.extract_days,
    "slices": extraction.extract_slices,
    "range": extraction.extract_range,
    "statements": extraction.extract_statements,
}

JOBS = {
    "all": full_refresh.refresh,
    "master-data": master_data.refresh,
    "material-groups": master_data.force_material_groups,
    "ledger": ledger.refresh,
    "billing": billing.refresh,
    "billing-range": billing.refresh_from_range,
    "billing-recent": billing.refresh_recent,
    "personnel": personnel.refresh,
}

STREAMS = {
    "ledger": ledger_streams.restate_ledger,
    "account-movements": ledger_streams.track_account_movements,
    "receivable-positions": ledger_streams.track_receivable_positions,
    "billing-mart": billing_streams.append_to_mart,
    "reject-alerts": billing_streams.raise_reject_alerts,
    "rolling-billing": billing_streams.track_rolling_billing,
    "invoice-matches": matching.match_invoices,
    "target-workbooks": workbooks.ingest_targets,
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    input_args = argparse.ArgumentParser(add_help=False)
    input_args.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    warehouse_args = argparse.ArgumentParser(add_help=False, parents=[input_args])
    warehouse_args.add_argument(
        "--warehouse", required=True, help="folder of the published tables"
    )
    run_args = argparse.ArgumentParser(add_help=False, parents=[warehouse_args])
    run_args.add_argument(
        "--run-date", required=True, type=date.fromisoformat, help="as yyyy-mm-dd"
    )
    run_args.add_argument(
        "--settings", type=Path, help="TOML file with other fields of Settings"
    )
    output_args = argparse.ArgumentParser(add_help=False)
    output_args.add_argument(
        "--output",
        help="new folder for the rows as Parquet; without it the first rows are shown",
    )

    parser = argparse.ArgumentParser(
        prog="ledgerloom", description="Finance and sales warehouse jobs."
    )
    subparsers = parser.add_subparsers(required=True)

    extract_parser = subparsers.add_parser(
        "extract", parents=[run_args], help="land recent data from the source system"
    )
    extract_parser.add_argument("extract", choices=EXTRACTS, nargs="?", default="days")
    extract_parser.add_argument(
        "--url",
        required=True,
        help="template with fields of a request, such as {date_from}",
    )
    extract_parser.add_argument(
        "--headers",
        type=Path,
        help="TOML file with request headers, such as credentials",
    )
    extract_parser.add_argument(
        "--fetched-at",
        required=True,
        type=datetime.fromisoformat,
        help="the same one restarts a run",
    )
    extract_parser.add_argument(
        "--concurrency", type=int, default=8, help="open requests per feed"
    )
    extract_parser.set_defaults(command=_run_extract)

    refresh_parser = subparsers.add_parser(
        "refresh", parents=[run_args], help="run a batch job"
    )
    refresh_parser.add_argument("job", choices=JOBS)
    refresh_parser.add_argument(
        "--in-database",
        action="append",
        default=[],
        metavar="TABLE[=NAME]",
        help=f"read and publish this table in the database at {CONF_PREFIX}url; may be repeated",
    )
    refresh_parser.set_defaults(command=_run_refresh)

    stream_parser = subparsers.add_parser(
        "stream", parents=[run_args], help="keep a table current as files arrive"
    )
    stream_parser.add_argument("stream", choices=STREAMS)
    stream_parser.add_argument(
        "--every",
        help="interval such as '5 minutes'; without it, stop after catching up",
    )
    stream_parser.add_argument("--files-per-batch", type=int)
    stream_parser.set_defaults(command=_run_stream)

    query_parser = subparsers.add_parser(
        "query", parents=[input_args, output_args], help="evaluate a ready-made query"
    )
    query_parser.add_argument("query", choices=catalog.queries(), metavar="query")
    query_parser.set_defaults(command=_query)

    table_parser = subparsers.add_parser(
        "table", parents=[warehouse_args, output_args], help="read a published table"
    )
    table_parser.add_argument("table", choices=TABLES, metavar="table")
    table_parser.set_defaults(command=_run_table)

    export_parser = subparsers.add_parser(
        "export", parents=[warehouse_args], help="hand a published table to a database"
    )
    export_parser.add_argument("table", choices=TABLES, metavar="table")
    export_parser.add_argument(
        "--since", type=date.fromisoformat, help="send only the rows from this date on"
    )
    target_group = export_parser.add_mutually_exclusive_group(required=True)
    target_group.add_argument(
        "--to-table", help=f"table to replace in the database at {CONF_PREFIX}url"
    )
    target_group.add_argument(
        "--to-files", help="new folder for tab-separated files that a bulk loader reads"
    )
    export_parser.set_defaults(command=_run_export)

    compact_parser = subparsers.add_parser(
        "compact",
        parents=[warehouse_args],
        help="merge small files and list unused folders",
    )
    compact_parser.add_argument(
        "--drop-superseded-pulls",
        action="store_true",
        help="let go of pages that no load would use",
    )
    compact_parser.set_defaults(command=_run_compact)

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        command=_list_queries
    )
    return parser


def _run_extract(options: argparse.Namespace) -> None:
    source = LiveSource(
        url_transport(options.url), options.fetched_at, options.concurrency
    )
    headers = _read_toml(options.headers)
    run_id = options.fetched_at.isoformat()
    outcomes = EXTRACTS[options.extract](
        _open_warehouse(options), _load_settings(options), source, headers, run_id
    )
    outcomes.groupBy("feed", "outcome").count().orderBy("feed", "outcome").show()


def _run_refresh(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    table_mappings = (entry.partition("=") for entry in options.in_database)
    db_tables = {table: db_table or table for table, _, db_table in table_mappings}
    warehouse = replace(
        warehouse, database=Database.configured(warehouse.spark), in_database=db_tables
    )
    summary = JOBS[options.job](warehouse, _load_settings(options))
    if summary is not None:
        summary.show(truncate=False)


def _run_stream(options: argparse.Namespace) -> None:
    trigger = StreamTrigger(options.every, options.files_per_batch)
    STREAMS[options.stream](
        _open_warehouse(options), _load_settings(options), trigger
    ).awaitTermination()


def _query(options: argparse.Namespace) -> None:
    _write_or_show(
        catalog.queries()[options.query](build_session(), options.inputs),
        options.output,
    )


def _run_table(options: argparse.Namespace) -> None:
    _write_or_show(_open_warehouse(options)[options.table].read(), options.output)


def _run_export(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    if options.to_files:
        export.to_files(warehouse, options.table, options.to_files, options.since)
    elif database := Database.configured(warehouse.spark):
        export.export_to_database(
            warehouse, options.table, database, options.to_table, options.since
        )
    else:
        raise SystemExit(f"set {CONF_PREFIX}url to the database")


def _run_compact(options: argparse.Namespace) -> None:
    warehouse = _open_warehouse(options)
    if options.drop_superseded_pulls:
        extraction.drop_superseded_pulls(warehouse)
    for name in TABLES:
        table = warehouse[name]
        table.compact()
        for folder in table.unused_folders():
            print(folder)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in sorted(catalog.queries().items()):
        print(f"{name}: {query.__doc__.splitlines()[0]}")


def _open_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(Inputs(build_session(), options.inputs), options.warehouse)


def _load_settings(options: argparse.Namespace) -> Settings:
    return Settings.from_mapping(options.run_date, _read_toml(options.settings))


def _read_toml(path: Path | None) -> dict:
    return tomllib.loads(path.read_text(encoding="utf-8")) if path else {}


def _write_or_show(df: DataFrame, output_dir: str | None) -> None:
    if output_dir:
        df.write.parquet(output_dir)
    else:
        df.show()
