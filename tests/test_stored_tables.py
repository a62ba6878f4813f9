"""Test persisted job output: idempotent reruns, interrupted runs, partitioning and exports."""

import inspect
import json
import shutil
from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import col

from deskpulse.catalog import jobs
from deskpulse.plans.bar import status_records
from deskpulse.plans.ingest import capture_ingest
from deskpulse.plans.system import cpu_status
from deskpulse.sources.sinks import JSON_OPTIONS
from deskpulse.sources.storage import Folder, materialize, create_scratch_folder
from deskpulse.sources.versioned import SnapshotTable, publish
from tests.comparing import assert_same_rows, data_files, collect_rows
from tests.tables import at, append_input_file


@pytest.mark.parametrize(
    "job",
    [
        "memory_status",
        "config_bindings",
        "status_records",
        "bandwidth_status",
        "status_bar",
    ],
)
def test_rerun_is_idempotent(spark, awkward_dir, output_dir, job):
    first_result = jobs()[job](spark, awkward_dir, output_dir).toArrow()
    files = data_files(output_dir)
    assert first_result.num_rows and files
    assert_same_rows(jobs()[job](spark, awkward_dir, output_dir), first_result)
    assert data_files(output_dir) == files


def test_reruns_append_late_captures_and_reject_changed_thresholds(
    spark, tables, output_dir
):
    capture = {"source": "mpstat", "payload": "all 90.0"}
    data_dir = tables(captures=[{**capture, "ts": 86_399}, {**capture, "ts": 86_400}])
    cpu_status(spark, data_dir, output_dir)
    append_input_file(Path(data_dir), "captures", [{**capture, "seq": 3, "ts": 5}])
    cpu_status(spark, data_dir, output_dir, warning=50)
    stored_df = spark.read.parquet(f"{output_dir}/cpu_status")
    assert [day.day for day in collect_rows(stored_df, "day")] == [28, 29, 28]
    with pytest.raises(ValueError, match="warning=50"):
        cpu_status(spark, data_dir, output_dir, warning=5)


def test_incremental_run_parses_only_captures_received_since_date(
    spark, tables, output_dir
):
    capture = {"source": "mpstat", "payload": "all 90.0", "ts": 0}
    data_dir = tables(captures=[capture, {**capture, "received_at": 86_400}])
    cpu_status(spark, data_dir, output_dir)
    append_input_file(
        Path(data_dir),
        "captures",
        [{**capture, "seq": 4 + n, "received_at": 86_400 + n} for n in (-1, 0)],
    )
    assert collect_rows(
        cpu_status(spark, data_dir, output_dir, since=date(2025, 3, 29)), "seq"
    ) == [1, 2, 4]
    assert collect_rows(cpu_status(spark, data_dir, output_dir), "seq") == [1, 2, 3, 4]


@pytest.mark.parametrize(
    "job",
    [
        name
        for name, job in jobs().items()
        if "since" in inspect.signature(job).parameters
    ],
)
def test_skips_captures_received_before_since_date(spark, samples, job):
    assert jobs()[job](
        spark, str(samples / "sf0.001"), since=date(2030, 1, 1)
    ).isEmpty()


def test_ignores_uncommitted_files_from_killed_run(spark, tables, tmp_path, output_dir):
    data_dir = tables(captures=[{"source": "mpstat", "payload": "all 90.0"}])
    cpu_status(spark, data_dir, str(tmp_path / "elsewhere"))
    # Completed task output is staged here until the job commits.
    staging_dir = (
        Path(output_dir) / "cpu_status/_temporary/0/task_1_0001_m_000000/day=2025-03-28"
    )
    shutil.copytree(tmp_path / "elsewhere/cpu_status/day=2025-03-28", staging_dir)
    assert cpu_status(spark, data_dir, output_dir).count() == 1


def test_status_records_round_trip_through_parquet_and_json(spark, samples, output_dir):
    result_df = status_records(spark, str(samples / "sf0.001"), output_dir)
    folder = Path(output_dir) / "status_records"
    assert list(folder.glob("records/metric=cpu/day=*"))
    exported_df = spark.read.options(**JSON_OPTIONS).json(
        str(folder / "export"), result_df.schema
    )
    for stored_df in (spark.read.parquet(str(folder / "records")), exported_df):
        assert_same_rows(stored_df.select(*result_df.columns), result_df.toArrow())


def test_interrupted_overwrite_preserves_previous_snapshot(spark, output_dir):
    folder = Folder(spark, output_dir)
    publish(spark.range(2), folder)
    table = SnapshotTable(folder, "id bigint")
    with pytest.raises(KeyboardInterrupt), table.versions.writing(1) as attempt:
        spark.range(5).write.parquet(attempt.path)
        raise KeyboardInterrupt
    assert collect_rows(table.read(), "id", by="id") == [0, 1]
    assert collect_rows(publish(spark.range(3), folder), "id", by="id") == [0, 1, 2]


def test_only_versions_not_needed_for_replay_are_superseded(spark, output_dir):
    table = SnapshotTable(Folder(spark, output_dir), "id bigint")
    for version in range(3):
        table.commit(version, spark.range(version))
    assert table.superseded() == [table.versions.find(0).path]


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(9)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        create_scratch_folder(SimpleNamespace(conf={}, sparkContext=context), "stage")


def make_capture_json(seq, ts=0.000001, **overrides):
    capture = {
        "seq": seq,
        "host": 1,
        "ts": at(ts).isoformat(),
        "received_at": at(0).isoformat(),
    }
    return json.dumps({**capture, "source": "df", "payload": " é\r\n\x00", **overrides})


def test_ingest_quarantines_invalid_records_and_deduplicates(
    spark, tables, tmp_path, output_dir
):
    data_dir = tables(hosts=[{}])
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    # The invalid and malformed lines are synthetic.
    invalid_lines = [
        make_capture_json(3, source="DF"),
        make_capture_json(4, payload=None),
        make_capture_json(5, host=2),
        make_capture_json(6, ts=300.000001),
    ]
    malformed_lines = [
        make_capture_json(7)[:-9],
        "not json",
        make_capture_json(8, host=None),
    ]
    (landing_dir / "a.json").write_text(
        "\n".join(
            [
                make_capture_json(1),
                make_capture_json(1),
                make_capture_json(2, ts=300, payload=""),
                *invalid_lines,
                *malformed_lines,
            ]
        )
    )
    counts_df = capture_ingest(
        spark, data_dir, output_dir, landing_dir=str(landing_dir)
    )
    assert collect_rows(
        counts_df, "outcome n_captures n_copies payload_bytes", by="outcome"
    )[0] == ("accepted", 2, 1, 6)

    (landing_dir / "b.json").write_text(
        "\n".join(
            [
                make_capture_json(1),
                make_capture_json(9),
                *invalid_lines,
                *malformed_lines,
            ]
        )
    )
    capture_ingest(spark, data_dir, output_dir, landing_dir=str(landing_dir))
    stored_df = spark.read.parquet(
        f"{output_dir}/capture_ingest/captures/source=df/day=2025-03-28"
    )
    assert collect_rows(stored_df, "seq ts payload") == [
        (1, at(1e-6), " é\r\n\x00"),
        (2, at(300), ""),
        (9, at(1e-6), " é\r\n\x00"),
    ]
    quarantine_df = spark.read.parquet(f"{output_dir}/capture_ingest/quarantine")
    expected_reasons = [
        "clock_ahead",
        "no_payload",
        "unknown_host",
        "unknown_source",
        *["unreadable"] * 3,
    ]
    assert collect_rows(quarantine_df, "reason", by="reason") == expected_reasons
    assert quarantine_df.where(col("raw_line") == "not json").count() == 1
