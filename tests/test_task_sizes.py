"""Test that jobs over all readings scale their task count with row count and repartition before aggregating."""

import gzip
import json
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from deskpulse.catalog import jobs
from deskpulse.operators.spreading import TASK_ROWS_SETTING
from tests.comparing import data_files, collect_rows

TASK_ROWS = 50


@pytest.fixture
def n_tasks(spark, setting) -> int:
    """Return a task count greater than the number of cores or shuffle partitions."""
    setting(TASK_ROWS_SETTING, 2 * TASK_ROWS)
    return spark.sparkContext.defaultParallelism + 12


@pytest.fixture
def readings(n_tasks) -> list[dict]:
    """Return enough readings to fill ``n_tasks`` tasks when each reading is delivered twice."""
    return [
        {"seq": n, "host": n // 2, "ts": 0, "metric": "cpu", "value": 80.0}
        for n in range(n_tasks * TASK_ROWS)
    ]


@pytest.fixture
def first_shuffle(capsys):
    """Get the key and partition count of the first shuffle after the scan, or ``None`` if an aggregate precedes it."""

    def get_first_shuffle(df: DataFrame) -> tuple[str, int] | None:
        df.explain()
        key, n_partitions = re.findall(
            r"Aggregate|hashpartitioning\((\w+)#\w+, (\d+)\)", capsys.readouterr().out
        )[-1]
        return (key, int(n_partitions)) if key else None

    return get_first_shuffle


@pytest.mark.parametrize(
    "job", ["metric_percentiles_approx", "fleet_health_rollup", "local_hour_load"]
)
def test_summaries_deduplicate_with_bounded_task_size(
    spark, tables, readings, n_tasks, first_shuffle, job
):
    result_df = jobs()[job](spark, tables(readings=readings * 2))
    assert first_shuffle(result_df) == ("seq", n_tasks)
    assert {row.n_readings for row in result_df.collect()} == {len(readings)}


def test_records_are_written_with_bounded_task_size_and_exported_as_gzip(
    spark, tables, readings, n_tasks, output_dir
):
    result_df = jobs()["status_records"](
        spark, tables(readings=readings * 2), output_dir
    )
    folder = Path(output_dir) / "status_records"
    assert len(data_files(folder / "records")) == n_tasks
    lines = [
        line
        for path in data_files(folder / "export")
        for line in gzip.decompress(path.read_bytes()).splitlines()
    ]
    exported = sorted(
        (record["seq"], record["full_text"]) for record in map(json.loads, lines)
    )
    assert (
        exported
        == collect_rows(result_df, "seq full_text")
        == [(row["seq"], "cpu 80%") for row in readings]
    )


def test_readings_are_copied_and_downsampled_with_bounded_task_size(
    spark, tables, readings, n_tasks, output_dir
):
    late_readings = [{**row, "received_at": 3 * 86_400} for row in readings]
    result_df = jobs()["readings_retention"](
        spark, tables(readings=late_readings * 2), output_dir
    )
    assert collect_rows(result_df, "seq stands_for") == [
        (row["seq"], 2) for row in readings[1::2]
    ]
    copied_files, downsampled_files = map(
        data_files, sorted(Path(output_dir).glob("readings_retention/version=*"))
    )
    assert len(copied_files) == n_tasks
    assert len(downsampled_files) >= n_tasks / 2


def test_severity_is_assigned_with_bounded_task_size(
    spark, tables, readings, n_tasks, first_shuffle
):
    result_df = jobs()["threshold_alerts"](spark, tables(readings=readings * 2))
    assert first_shuffle(result_df) == ("seq", n_tasks)
    assert collect_rows(result_df, "seq severity") == [
        (row["seq"], "critical") for row in readings
    ]


def test_small_input_is_aggregated_without_repartitioning(
    spark, tables, readings, first_shuffle
):
    assert (
        first_shuffle(
            jobs()["metric_percentiles_approx"](
                spark, tables(readings=readings[:TASK_ROWS])
            )
        )
        is None
    )
