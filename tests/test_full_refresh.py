"""End-to-end tests for running jobs from Python and the CLI."""

import pyarrow.parquet as pq
import pytest

from ledgerloom import catalog, cli


def test_cli_runs_job_with_settings_file(spark, samples, tmp_path):
    settings_path = tmp_path / "settings.toml"
    settings_path.write_text('personnel_month = 2023-09-01\ncompanies = ["1000"]\n')
    path_args = [
        "--inputs",
        str(samples / "sf0.001"),
        "--warehouse",
        str(tmp_path / "warehouse"),
    ]
    cli.main(
        [
            "refresh",
            "personnel",
            *path_args,
            "--run-date",
            "2024-02-10",
            "--settings",
            str(settings_path),
        ]
    )
    cli.main(
        ["table", "personnel_cost", *path_args, "--output", str(tmp_path / "copy")]
    )
    assert set(map(str, pq.read_table(tmp_path / "copy")["report_month"])) == {
        "2023-09-01"
    }


def test_cli_lists_all_queries_with_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions.keys() == catalog.queries().keys() and all(
        descriptions.values()
    )
