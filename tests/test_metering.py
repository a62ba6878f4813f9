"""Tests for the bandwidth stream that waits for a default route, using synthetic probe output."""

import pytest

from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import KeyedTable
from deskpulse.streaming.metering import route_waiting_bandwidth_stream
from tests.comparing import collect_rows
from tests.interruptions import interrupted
from tests.tables import append_input_file


def sample(ts, megabytes, host=1):
    payload = (
        f"lo: 0 0 0 0 0 0 0 0 0\neth0: short\n eth0:{megabytes * 2**20} 0 0 0 0 0 0 0 0"
    )
    return {"host": host, "ts": ts, "source": "net_dev", "payload": payload}


def route(payload):
    return {"host": 1, "ts": 0, "source": "ip_route", "payload": payload}


# (capture, expected receive rate or None) pairs in arrival order. Host 1 has a 10-second sampling interval.
CAPTURES = [
    (sample(0, 0), None),
    (route("default via 10.0.0.1 dev"), None),
    (sample(90, 0), None),
    (sample(0, 0, host=2), None),
    (route("default via 10.0.0.1\ndefault via 10.0.0.1 dev eth0"), None),
    (sample(15, 10), None),
    (route("default via 10.0.0.1 dev lo"), None),
    (sample(19, 99), None),
    (sample(11, 5), None),
    (sample(20, 20), 2),
    (sample(12, 500), None),
    (sample(3, 21, host=2), 7),
    (sample(30, 1), None),
    (sample(55, 101), 4),
    (sample(0, 0, host=3), None),
]
SETTINGS = [
    (1, "dt", 1, "10"),
    (1, "dt", 2, "0"),
    (1, "dt", 3, "1.5"),
    (2, "iface", 1, "eth0"),
    (3, "unit", 1, "ell"),
]


@pytest.mark.parametrize("cut", [None, 8], ids=["one batch", "restarted"])
def test_metering_waits_for_route_and_uses_per_host_interval(
    spark, tmp_path, output_dir, cut
):
    def run_stream():
        return route_waiting_bandwidth_stream(spark, str(tmp_path), output_dir)

    append_input_file(
        tmp_path,
        "host_settings",
        [dict(zip(("host", "name", "precedence", "value"), row)) for row in SETTINGS],
    )
    rows = [
        row | {"seq": seq, "received_at": 100 + seq // 2}
        for seq, (row, _) in enumerate(CAPTURES)
    ]
    append_input_file(tmp_path, "captures", rows[:cut] * 2)
    if cut:
        run_stream()
        append_input_file(tmp_path, "captures", rows[2:])
        with interrupted(at_write=3):
            run_stream()
    assert collect_rows(run_stream(), "seq rx_rate") == [
        (seq, rate) for seq, (_, rate) in enumerate(CAPTURES) if rate
    ]
    hosts_df = KeyedTable(
        Folder(spark, f"{output_dir}/route_waiting_bandwidth_stream/hosts"), ["host"]
    ).read()
    assert collect_rows(hosts_df, "dt_s is_waiting has_bad_unit", by="host") == [
        (10, False, False),
        (3, False, False),
        (3, True, True),
    ]
