"""Tests for the command-line interface."""

from datetime import date

import pytest

from deskpulse import cli
from deskpulse.catalog import jobs
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from tests.comparing import collect_rows
from tests.tables import append_input_file


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


@pytest.fixture
def data_dir(tables):
    return tables(captures=[{"source": "mpstat", "payload": "all 87.5"}])


def test_help_lists_every_job():
    help_text = cli.build_parser().format_help()
    assert all(name in help_text for name in jobs())


def test_flags_are_parsed_to_typed_values():
    options = cli.build_parser().parse_args(
        ["traffic_ledger", "--input", "x", "--through", "2025-03-29"]
    )
    assert options.through == date(2025, 3, 29)


def test_options_are_applied_to_output_table(spark, data_dir, output_dir):
    assert (
        cli.main(
            [
                "cpu_status",
                "--input",
                data_dir,
                "--output",
                output_dir,
                "--warning",
                "12.5",
                "--decimals",
                "2",
            ]
        )
        == 0
    )
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/cpu_status"), "severity full_text"
    ) == [("warning", "12.50%")]


def test_report_is_printed_or_written_to_output(spark, data_dir, output_dir, capsys):
    assert cli.main(["cpu_usage", "--input", data_dir]) == 0
    assert "12.5" in capsys.readouterr().out
    assert cli.main(["cpu_usage", "--input", data_dir, "--output", output_dir]) == 0
    assert collect_rows(
        SnapshotTable(Folder(spark, f"{output_dir}/cpu_usage")).read(), "usage_pct"
    ) == [12.5]


def test_missing_input_exits_with_error(tmp_path, output_dir, capsys):
    append_input_file(tmp_path, "config_files", [])
    assert (
        cli.main(["status_bar", "--input", str(tmp_path), "--output", output_dir]) == 2
    )
    assert "input table 'readings' is missing" in capsys.readouterr().err


def test_unknown_unit_exits_with_error(data_dir, capsys):
    assert cli.main(["counter_rate", "--input", data_dir, "--unit", "mb"]) == 2
    assert "unknown unit 'mb'" in capsys.readouterr().err
