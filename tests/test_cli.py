"""Tests for routine CLI operations. The source responses are synthetic."""

import json
from collections import Counter
from pathlib import Path

import pytest

from ledgerloom import Settings, cli
from ledgerloom.sinks.database import Database
from tests.spreadsheets import workbook
from tests.support import add_input_file, to_multiset, configured, day

RUN_DATE_ARGS = ("--run-date", "2024-02-10")


def run(warehouse, *args) -> None:
    cli.main(
        [
            *map(str, args),
            "--inputs",
            warehouse.inputs.folder,
            "--warehouse",
            warehouse.location,
        ]
    )


def test_loads_workbooks_from_configured_folders_and_skips_writes_when_unchanged(
    warehouse_of, tmp_path
):
    workbook_dir = tmp_path / "cards [north]"
    workbook_dir.mkdir()
    (workbook_dir / "cards.xlsx").write_bytes(
        workbook({"Cards": [["header"], ["BU1", 1000, "01", "02", "new"]]})
    )
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text(
        f'[[workbook_folders]]\npath = "{workbook_dir}"\nfeed_kind = "customers"\nscope_owner = "BU1"\n'
    )
    warehouse = warehouse_of(
        customer_master=[
            {"bu": "BU1", "customer": "old"},
            {"bu": "BU2", "customer": "other"},
        ]
    )

    def refresh_and_list_files() -> set[Path]:
        run(
            warehouse,
            "refresh",
            "master-data",
            *RUN_DATE_ARGS,
            "--settings",
            settings_path,
        )
        return set(Path(warehouse.location).rglob("*"))

    files_after_load = refresh_and_list_files()
    assert to_multiset(warehouse["customer_master"].read(), "customer") == Counter(
        ["new", "other"]
    )
    assert refresh_and_list_files() == files_after_load


@pytest.mark.parametrize(
    "folder", [{"feed_kind": "target"}, {"feed_kind": "targets", "scope_channel": 1}]
)
def test_rejects_invalid_workbook_folder_config(folder):
    with pytest.raises(ValueError, match="/share"):
        Settings.from_mapping(
            day("2024-02-10"), {"workbook_folders": [{"path": "/share", **folder}]}
        )


def test_full_and_incremental_table_exports(spark, warehouse_of, tmp_path):
    def make_gl_lines(line_text: str) -> list[dict]:
        return [
            {"posting_date": posting_date, "line_text": line_text}
            for posting_date in ("2024-01-31", "2024-02-01")
        ]

    warehouse = warehouse_of(
        gl_lines=make_gl_lines("first"), customer_master=[{"customer": "007"}]
    )
    database = Database.embedded(spark)
    with configured(spark, {"spark.ledgerloom.jdbc.url": database.url}):
        run(warehouse, "export", "customer_master", "--to-table", "cards")
        run(warehouse, "export", "gl_lines", "--to-table", "ledger")
        add_input_file(warehouse.inputs.folder, "gl_lines", make_gl_lines("late"))
        run(
            warehouse,
            "export",
            "gl_lines",
            "--to-table",
            "ledger",
            "--since",
            "2024-02-01",
        )
    assert to_multiset(spark.read.jdbc(database.url, "cards")) == to_multiset(
        warehouse.inputs["customer_master"]
    )
    assert to_multiset(spark.read.jdbc(database.url, "ledger"), "line_text") == {
        "first": 2,
        "late": 1,
    }

    run(
        warehouse,
        "export",
        "gl_lines",
        "--to-files",
        tmp_path / "bulk",
        "--since",
        "2024-02-01",
    )
    assert [
        len(row.value.split("\t"))
        for row in spark.read.text(str(tmp_path / "bulk")).collect()
    ] == [31, 31]
    with pytest.raises(ValueError, match="not kept by date"):
        run(
            warehouse,
            "export",
            "customer_master",
            "--to-files",
            tmp_path / "cards",
            "--since",
            "2024-02-01",
        )


def test_compaction_drops_only_superseded_pulls(warehouse_of, tmp_path, capsys):
    def make_response(line_text: str) -> str:
        return json.dumps(
            {
                "ERP_DATA": {
                    "DATA": [{"POSTING_DATE": "2024-02-10", "LINE_TEXT": line_text}]
                }
            }
        )

    warehouse = warehouse_of()
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text("billing_start = 2024-02-10\nlookback_days = 0\n")
    responses = [make_response("superseded"), make_response("current"), "cut off"]
    for hour, response in enumerate(responses):
        (tmp_path / "gl.json").write_text(response)
        source_args = (
            "--url",
            tmp_path.as_uri() + "/{feed}.json",
            "--fetched-at",
            f"2024-02-10T0{hour}:00",
        )
        run(
            warehouse,
            "extract",
            *RUN_DATE_ARGS,
            "--settings",
            settings_path,
            *source_args,
        )
    capsys.readouterr()

    run(warehouse, "compact", "--drop-superseded-pulls")
    assert to_multiset(warehouse["gl_pages"].read(), "payload") == Counter(
        responses[1:]
    )
    assert warehouse["billing_pages"].read().count() == len(responses)
    unused_dirs = capsys.readouterr().out.splitlines()
    active_files = (
        warehouse["gl_pages"].read().inputFiles()
        + warehouse["billing_pages"].read().inputFiles()
    )
    assert len(unused_dirs) == 2 * len(responses) and not any(
        folder in file for folder in unused_dirs for file in active_files
    )
