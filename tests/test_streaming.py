"""Test that streaming jobs match their batch results across micro-batches, crashes and restarts."""

import itertools
import time
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest
from deskpulse.parsers.battery import battery_readings
from deskpulse.parsers.devices import device_state
from deskpulse.parsers.network import net_counters
from deskpulse.parsers.system import memory_usage
from deskpulse.sources import versioned
from deskpulse.sources.schemas import SERIES_KEYS
from deskpulse.sources.storage import Folder
from deskpulse.sources.tables import BATCH_BYTES_SETTING, read_table, stream_table
from deskpulse.sources.versioned import KeyedTable, LogTable, OpenClosedTable
from deskpulse.streaming.activity import (
    host_sessions_stream,
    hot_while_idle_stream,
    resample_last_stream,
)
from deskpulse.streaming.network import counter_rate_stream
from deskpulse.streaming.status import capture_readings_stream, latest_status_stream
from tests.comparing import assert_same_rows, collect_rows
from tests.tables import at, append_input_file


@pytest.fixture
def deliver(spark, tmp_path, output_dir):
    """Append one file to an input table and run a streaming job over the available data."""

    def append_and_run(job, table_name, *rows):
        append_input_file(tmp_path / "input", table_name, rows)
        return job(spark, str(tmp_path / "input"), output_dir)

    return append_and_run


def make_reading(seq, ts, received_at=None, metric="cpu", value=10):
    return {
        "seq": seq,
        "ts": ts,
        "received_at": received_at or ts,
        "metric": metric,
        "value": value,
    }


@pytest.mark.parametrize(
    "parse", [battery_readings, device_state, memory_usage, net_counters]
)
def test_streaming_parser_output_matches_batch(spark, awkward_dir, tmp_path, parse):
    parsed_df = parse(stream_table(spark, awkward_dir, "captures"))
    writer = parsed_df.writeStream.trigger(availableNow=True).option(
        "checkpointLocation", str(tmp_path / "checkpoint")
    )
    writer.start(str(tmp_path / "rows")).awaitTermination()
    expected = parse(read_table(spark, awkward_dir, "captures")).toArrow()
    assert_same_rows(spark.read.parquet(str(tmp_path / "rows")), expected)


def test_deduplicates_captures_regardless_of_lateness(spark, deliver, output_dir):
    # Both the valid and invalid probe outputs are synthetic.
    valid, invalid = (
        {"source": "mpstat", "payload": payload}
        for payload in ("all 75.0", "timed out")
    )
    deliver(capture_readings_stream, "captures", valid, invalid)
    deliver(
        capture_readings_stream, "captures", {**valid, "seq": 3, "ts": 400 * 86_400}
    )
    result_df = deliver(
        capture_readings_stream, "captures", valid, invalid, {**valid, "seq": 4}
    )
    assert collect_rows(result_df, "seq metric value") == [
        (1, "cpu", 25),
        (3, "cpu", 25),
        (4, "cpu", 25),
    ]
    assert (
        Path(output_dir) / "capture_readings_stream/readings/metric=cpu/day=2025-03-28"
    ).is_dir()
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/capture_readings_stream/quarantine"),
        "payload",
    ) == ["timed out"]


def test_late_samples_are_quarantined_and_baselines_never_expire(
    spark, deliver, output_dir
):
    def make_sample(seq, ts):
        return {
            "seq": seq,
            "iface": "e",
            "ts": ts,
            "received_at": seq,
            "rx_bytes": ts * 2**20,
            "tx_bytes": 0,
        }

    deliver(counter_rate_stream, "counters", make_sample(1, 10))
    result_df = deliver(
        counter_rate_stream, "counters", make_sample(2, 5), make_sample(3, 90 * 86_400)
    )
    assert collect_rows(result_df, "seq rx_rate") == [(3, 1)]
    assert collect_rows(
        LogTable(
            Folder(spark, f"{output_dir}/counter_rate_stream/late_samples")
        ).read(),
        "seq",
    ) == [2]


def test_on_time_bounds_are_inclusive(spark, deliver, output_dir):
    deliver(resample_last_stream, "readings", make_reading(1, 1_600, 1_000))
    deliver(resample_last_stream, "readings", make_reading(2, 1_601, 1_000))
    result_df = deliver(
        resample_last_stream,
        "readings",
        make_reading(3, 400, 1_000),
        make_reading(4, 399, 1_000),
    )
    assert collect_rows(result_df, "seq") == [1, 3]
    assert collect_rows(
        spark.read.parquet(f"{output_dir}/resample_last_stream/set_aside"), "seq"
    ) == [2, 4]


def test_delayed_reading_merges_sessions_and_old_sessions_are_finalized(
    spark, deliver, output_dir
):
    assert (
        deliver(
            host_sessions_stream, "readings", make_reading(1, 0), make_reading(2, 900)
        ).count()
        == 2
    )
    deliver(
        host_sessions_stream,
        "readings",
        make_reading(3, 450, 1_000),
        make_reading(4, 9_000),
    )
    result_df = deliver(host_sessions_stream, "readings", make_reading(5, 9_001))
    assert collect_rows(result_df, "ended_at n_readings", by="started_at") == [
        (at(900), 3),
        (at(9_001), 2),
    ]
    assert (
        OpenClosedTable(Folder(spark, f"{output_dir}/host_sessions_stream/sessions"))
        .unsettled(before=3)
        .count()
        == 1
    )


def test_out_of_order_file_merges_finalized_sessions(deliver):
    deliver(
        host_sessions_stream,
        "readings",
        make_reading(1, 10),
        make_reading(3, 1_000),
        make_reading(4, 9_000),
    )
    for _ in range(2):
        result_df = deliver(
            host_sessions_stream, "readings", make_reading(1, 10), make_reading(2, 500)
        )
        assert collect_rows(result_df, "ended_at n_readings", by="started_at") == [
            (at(1_000), 3),
            (at(9_000), 1),
        ]


def test_micro_batch_writes_only_updated_keys(spark, deliver, output_dir, monkeypatch):
    monkeypatch.setattr(versioned, "FULL_EVERY", 2)
    deliver(
        latest_status_stream,
        "readings",
        *(make_reading(host, 1) | {"host": host} for host in (1, 2, 3)),
    )
    for seq in (4, 5, 6):
        result_df = deliver(latest_status_stream, "readings", make_reading(seq, seq))
    assert collect_rows(result_df, "seq", by="host") == [6, 2, 3]
    table = KeyedTable(
        Folder(spark, f"{output_dir}/latest_status_stream/current"), SERIES_KEYS
    )
    version_paths = [folder.path for folder in table.versions.complete().values()]
    assert [spark.read.parquet(path).count() for path in version_paths] == [3, 1, 3, 1]
    assert table.superseded() == version_paths[:2]


def test_backlog_is_processed_in_bounded_batches(
    spark, deliver, tmp_path, output_dir, setting
):
    setting(BATCH_BYTES_SETTING, 1)
    append_input_file(tmp_path / "input", "readings", [make_reading(1, 1)])
    assert collect_rows(
        deliver(latest_status_stream, "readings", make_reading(2, 2)), "seq"
    ) == [2]
    assert KeyedTable(
        Folder(spark, f"{output_dir}/latest_status_stream/current"), SERIES_KEYS
    ).has(1)


def test_restart_rejects_changed_unit(spark, deliver, tmp_path, output_dir):
    deliver(counter_rate_stream, "counters")
    with pytest.raises(ValueError, match="unit=MB"):
        counter_rate_stream(spark, str(tmp_path / "input"), output_dir, unit="KB")


def test_late_cpu_reading_retracts_finding(deliver):
    high_temp_reading = make_reading(2, 100, metric="temperature", value=70)
    assert collect_rows(
        deliver(
            hot_while_idle_stream, "readings", make_reading(1, 40), high_temp_reading
        ),
        "n_cpu",
    ) == [1]
    assert deliver(
        hot_while_idle_stream, "readings", make_reading(3, 100, 700, value=50)
    ).isEmpty()


def test_polling_job_updates_table_until_stopped(spark, tmp_path, output_dir):
    table = KeyedTable(
        Folder(spark, f"{output_dir}/latest_status_stream/current"), SERIES_KEYS
    )
    append_input_file(tmp_path, "readings", [make_reading(1, 1)])

    def wait_for_version(version):
        deadline = time.monotonic() + 120
        while not table.has(version):
            assert time.monotonic() < deadline and not future.done()
            time.sleep(0.1)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(
            latest_status_stream, spark, str(tmp_path), output_dir, poll_s=0.2
        )
        try:
            wait_for_version(0)
            append_input_file(tmp_path, "readings", [make_reading(2, 2)])
            wait_for_version(1)
        finally:
            for query in spark.streams.active:
                query.processAllAvailable()
                query.stop()
    assert collect_rows(future.result(), "seq") == [2]
