"""Tests for throughput computed from counters and raw captures, using synthetic probe output."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from deskpulse.operators.bandwidth import Meter
from deskpulse.operators.joins import BROADCAST_BYTES_SETTING
from deskpulse.operators.rates import counter_rate
from deskpulse.plans.network import bandwidth_status
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.streaming.network import bandwidth_status_stream
from tests.comparing import data_files, collect_rows
from tests.tables import append_input_file

MB = 2**20
DAY = 86_400


@pytest.fixture
def counters(frame):
    samples = [(0, 0, 0), (3, 6, 3), (6, 1, 4), (12, 7, 4), (12, 8, 4)]
    return frame(
        "counters",
        [
            {"iface": "eth0", "ts": ts, "rx_bytes": rx * MB, "tx_bytes": tx * MB}
            for ts, rx, tx in samples
        ],
    )


def make_net_dev_capture(ts, megabytes, host=1):
    lines = (
        f"{iface}: {megabytes * scale} 0 0 0 0 0 0 0 0"
        for iface, scale in (("eth0", MB), ("wlan0", 2 * MB))
    )
    return {"host": host, "ts": ts, "source": "net_dev", "payload": "\n".join(lines)}


def route(iface, host=1):
    return {
        "host": host,
        "source": "ip_route",
        "payload": f"default via 10.0.0.1 dev {iface}",
    }


def test_counter_reset_emits_no_rate_and_becomes_baseline(counters):
    assert collect_rows(counter_rate(counters), "seq rx_rate tx_rate total_rate") == [
        (2, 2, 1, 3),
        (4, 1, 0, 1),
    ]


def test_counter_rate_applies_unit_and_nominal_period(counters):
    assert collect_rows(counter_rate(counters, "Kbits", period_s=3), "rx_rate") == [
        16_384,
        16_384,
    ]


@pytest.mark.parametrize("options", [{"unit": "mb"}, {"unit": "MBit"}, {"period_s": 0}])
def test_counter_rate_rejects_invalid_options(counters, options):
    with pytest.raises(ValueError):
        counter_rate(counters, **options)


def test_reports_hosts_that_cannot_be_metered(spark, tables, output_dir):
    captures = [
        make_net_dev_capture(ts, ts, host) for host in (1, 2, 3, 4) for ts in (0, 3)
    ]
    data_dir = tables(
        captures=[
            *captures,
            route("wlan0"),
            route("eth0"),
            route("eth0", host=2),
            route("eth9", host=3),
        ],
        host_settings=[
            {"host": 2, "name": "unit", "precedence": 1, "value": "furlongs"}
        ],
    )
    assert collect_rows(
        bandwidth_status(spark, data_dir, output_dir), "host iface full_text"
    ) == [(1, "wlan0", "2/0 MB/s")]
    problems_df = SnapshotTable(
        Folder(spark, f"{output_dir}/bandwidth_status/problems")
    ).read()
    assert collect_rows(problems_df, "problem", by="host") == [
        "bad_unit",
        "interface_not_reported",
        "no_interface",
    ]


def test_late_capture_rewrites_only_affected_partition(spark, tables, output_dir):
    data_dir = tables(
        captures=[
            route("eth0"),
            make_net_dev_capture(0, 0),
            make_net_dev_capture(4, 8),
            make_net_dev_capture(DAY + 4, 8),
        ]
    )
    bandwidth_status(spark, data_dir, output_dir)
    files_before = data_files(output_dir)
    append_input_file(
        Path(data_dir), "captures", [{"seq": 9, **make_net_dev_capture(2, 2)}]
    )
    assert collect_rows(
        bandwidth_status(spark, data_dir, output_dir), "rx_rate", by="ts"
    ) == [1, 3, 0]
    assert {path.parent.name for path in data_files(output_dir) - files_before} == {
        "day=2025-03-28"
    }


@pytest.mark.parametrize("broadcast_bytes", [2**20, 0], ids=["broadcast", "shuffled"])
def test_incremental_run_parses_only_affected_host_days(
    spark, tables, output_dir, monkeypatch, setting, broadcast_bytes
):
    setting(BROADCAST_BYTES_SETTING, broadcast_bytes)
    constant_rate_captures = [
        make_net_dev_capture(ts, ts, host)
        for host in (1, 2, 3)
        for ts in (0, 2, 2 * DAY)
    ]
    truncated_capture = {**make_net_dev_capture(5, 5), "payload": "eth0: 5"}
    data_dir = tables(
        captures=[
            *constant_rate_captures,
            truncated_capture,
            *(route("eth0", host) for host in (1, 2, 3)),
            make_net_dev_capture(0, 0, 4),
        ]
    )
    bandwidth_status(spark, data_dir, output_dir)

    append_input_file(
        Path(data_dir),
        "captures",
        [{"seq": 20, **make_net_dev_capture(DAY + 2, 2 + DAY // 2)}],
    )
    append_input_file(
        Path(data_dir),
        "host_settings",
        [{"host": 3, "name": "iface", "precedence": 1, "value": "wlan0"}],
    )
    parsed_seqs, parse_samples = [], Meter.samples
    monkeypatch.setattr(
        Meter,
        "samples",
        lambda meter, df: parsed_seqs.append(collect_rows(df, "seq"))
        or parse_samples(meter, df),
    )
    assert collect_rows(
        bandwidth_status(spark, data_dir, output_dir), "seq rx_rate"
    ) == [
        (2, 1),
        (3, pytest.approx(129_598 / 86_398)),
        (5, 1),
        (6, 1),
        (8, 2),
        (9, 2),
        (20, 0.5),
    ]
    assert parsed_seqs == [[3, 7, 8, 9, 20]]
    problems_df = SnapshotTable(
        Folder(spark, f"{output_dir}/bandwidth_status/problems")
    ).read()
    assert collect_rows(problems_df, "host problem", by="host") == [(4, "no_interface")]


def test_removes_rates_when_host_can_no_longer_be_metered(spark, tables, output_dir):
    data_dir = tables(
        captures=[route("eth0"), make_net_dev_capture(0, 0), make_net_dev_capture(4, 8)]
    )
    assert collect_rows(bandwidth_status(spark, data_dir, output_dir), "rx_rate") == [2]
    append_input_file(
        Path(data_dir),
        "host_settings",
        [{"name": "unit", "precedence": 1, "value": "furlongs"}],
    )
    assert bandwidth_status(spark, data_dir, output_dir).isEmpty()


def test_rates_from_interrupted_run_are_not_reused(
    spark, tables, output_dir, monkeypatch
):
    data_dir = tables(
        captures=[route("eth0"), make_net_dev_capture(0, 0), make_net_dev_capture(4, 8)]
    )
    bandwidth_status(spark, data_dir, output_dir)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Meter, "metered_days", Mock(side_effect=InterruptedError))
        bandwidth_status(spark, data_dir, output_dir, unit="KB")
    assert collect_rows(bandwidth_status(spark, data_dir, output_dir), "full_text") == [
        "2/0 MB/s"
    ]


@pytest.mark.parametrize("job", [bandwidth_status, bandwidth_status_stream])
def test_job_options_override_host_settings(spark, tables, job):
    data_dir = tables(
        captures=[route("eth0"), make_net_dev_capture(0, 0), make_net_dev_capture(1, 1)]
    )
    result = job(spark, data_dir, iface="wlan0", unit="KByte", period_s=4)
    assert collect_rows(result, "iface full_text") == [("wlan0", "512/0 KByte/s")]
