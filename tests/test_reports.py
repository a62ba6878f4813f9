"""Test fleet, network, binding and weather reports against hand-computed results. All probe output is synthetic."""

import json

import pytest

from deskpulse.plans import bar, configs, devices, fleet, network
from tests.comparing import collect_rows
from tests.tables import at

SECONDS_PER_DAY = 86_400


def samples(*points, host=1, iface="eth0"):
    return [
        {"host": host, "iface": iface, "ts": ts, "rx_bytes": rx, "tx_bytes": tx}
        for ts, rx, tx in points
    ]


def test_poll_compliance_uses_subsecond_precision(spark, tables):
    gaps = dict(enumerate([1.4, 0.6, 1.25, 0.75]))
    data_dir = tables(
        readings=[
            {"host": host, "metric": "volume", "ts": n * gap}
            for host, gap in gaps.items()
            for n in range(9)
        ],
        config_files=[
            {"host": host, "kind": "bar", "text": "[volume]\ninterval=1"}
            for host in gaps
        ],
    )
    findings = collect_rows(
        bar.bar_poll_compliance(spark, data_dir), "median_gap_s finding", by="host"
    )
    assert findings == [
        (1.4, "too_seldom"),
        (0.6, "too_often"),
        (1.25, "ok"),
        (0.75, "ok"),
    ]


def test_flags_clock_offsets_over_one_minute(spark, tables):
    readings = [
        {"host": host, "ts": 100 + offset_s, "received_at": 100}
        for host, offset_s in enumerate([60.9, 60, -60.5])
    ]
    offsets_df = fleet.clock_offsets(spark, tables(readings=readings))
    assert collect_rows(offsets_df, "ahead_s off", by="host") == [
        (60.9, True),
        (60, False),
        (-60.5, True),
    ]


def test_flags_hosts_inactive_for_over_one_day(spark, tables):
    data_dir = tables(
        readings=[{"host": 1, "ts": 0}],
        counters=[{"host": 2, "ts": 1}],
        captures=[{"host": 9, "ts": SECONDS_PER_DAY + 1}],
        hosts=[{"host": host} for host in (1, 2, 3)],
    )
    findings = collect_rows(
        fleet.silent_hosts(spark, data_dir), "host finding", by="host"
    )
    assert findings == [(1, "quiet"), (3, "never_reported"), (9, "unlisted")]


def test_delivery_issues_are_counted_once_per_reading(spark, tables):
    deliveries = [
        (1, 100, 100, 1),
        (1, 100, 100, 1),
        (2, 100, 700, None),
        (3, 99, 700, 1),
        (4, 700.5, 700, 1),
    ]
    readings = [
        dict(zip(("seq", "ts", "received_at", "value"), row), metric="cpu")
        for row in deliveries
    ]
    columns = "n_readings n_copies n_missing n_late n_ahead n_out_of_order max_lag_s"
    quality_df = fleet.delivery_quality(spark, tables(readings=readings))
    assert collect_rows(quality_df, columns, by="day") == [(4, 1, 1, 1, 1, 1, 601)]


def test_interfaces_are_listed_and_host_setting_overrides_first_route(spark, tables):
    routes = "default via 10.0.0.1 dev wlan0\ndefault via 10.0.0.1 dev eth0"
    data_dir = tables(
        captures=[
            *(
                {"source": "net_dev", "payload": payload}
                for payload in (" lo: 1\nlo: 2\neth0:", "lo:\n: 3")
            ),
            *(
                {"source": "ip_route", "payload": routes, "host": host}
                for host in (1, 2)
            ),
        ],
        counters=[
            {"host": host, "iface": iface}
            for host in (1, 2, 3)
            for iface in ("eth0", "wlan0")
        ],
        host_settings=[{"host": 2, "name": "iface", "precedence": 1, "value": "eth0"}],
    )
    inventory = collect_rows(
        network.interface_inventory(spark, data_dir),
        "iface n_captures last_seen",
        by="iface",
    )
    assert inventory == [("eth0", 1, at(1)), ("lo", 2, at(2))]
    primary_interfaces = collect_rows(
        network.primary_interface(spark, data_dir), "host iface chosen_by"
    )
    assert primary_interfaces == [(1, "wlan0", "route"), (2, "eth0", "setting")]


def test_traffic_reports_handle_counter_resets(spark, tables):
    reset_samples = samples(
        (0, 5, 5),
        (300, 25, 15),
        (601, 55, 15),
        (602, 1, 15),
        (604.5, 0, 0),
        (605, 0, 0),
    )
    other_samples = [
        *samples((0, 0, 0), (1, 10, 10), host=2),
        *samples((0, 0, 0), (1, 999, 0), iface="lo"),
    ]
    data_dir = tables(counters=[*reset_samples, *other_samples])
    resets = collect_rows(
        network.counter_resets(spark, data_dir), "fallen reset_no since_reset_s"
    )
    assert resets == [("rx", 1, None), ("both", 2, 2.5)]
    top_talkers = collect_rows(
        network.top_talkers(spark, data_dir), "host total_bytes share", by="place"
    )
    assert top_talkers == [(1, 60, 0.75), (2, 20, 0.25)]
    traffic_by_state = collect_rows(
        network.traffic_by_vpn_state(spark, data_dir),
        "vpn_state n_pairs rx_total",
        by="host",
    )
    assert traffic_by_state == [("unknown", 2, 20), ("unknown", 1, 10)]
    peaks = collect_rows(
        network.site_peak_bandwidth(spark, data_dir),
        "p95_rate peak_rate peak_start",
        by="day",
    )
    assert peaks == [(0, pytest.approx(30 / 131_072 / 300), at(300))]


def test_power_profile_options_and_vpn_outages(spark, tables):
    states = [
        "Status: Disconnected",
        "Status: Connected",
        "Status: Disconnected",
        None,
        "a/b",
        "Status: Connected",
    ]
    captures = [{"source": "vpn", "payload": state} for state in states]
    data_dir = tables(
        captures=[
            *captures,
            {"source": "profile_list", "payload": "balanced power-saver"},
        ]
    )
    options = collect_rows(
        devices.power_profile_options(spark, data_dir), "option_name", by="option_name"
    )
    assert options == ["Balanced", "Cancel", "Power Saver"]
    outages = collect_rows(
        devices.vpn_outages(spark, data_dir),
        "first_seq restored_at n_captures n_errors",
        by="host",
    )
    assert outages == [(3, at(6), 2, 1)]


def test_binding_conflicts_drift_and_changes(spark, tables):
    host_configs = [
        (1, "bindsym a kill\nbindsym b nop"),
        (
            1,
            "bindsym a kill\nbindsym a zoom\nbindsym X+c nop\nbindsym --release c+x nop",
        ),
        (2, 'bindsym a kill\nmode "m" {\n bindsym a nop\n}'),
    ]
    data_dir = tables(
        config_files=[
            {"kind": "wm", "host": host, "text": text} for host, text in host_configs
        ]
    )
    conflicts = collect_rows(
        configs.binding_conflicts(spark, data_dir),
        "host key_combo last_line",
        by="key_combo",
    )
    assert conflicts == [(1, "a", 2), (1, "c+x", 4)]
    drift = collect_rows(
        configs.binding_drift(spark, data_dir),
        "host action usual_action n_usual n_hosts",
        by="host",
    )
    assert drift == [(1, "zoom", "kill", 1, 2)]
    changes = collect_rows(
        configs.binding_changes(spark, data_dir),
        "key_combo change_type",
        by="key_combo",
    )
    assert changes == [
        ("X+c", "added"),
        ("a", "rebound"),
        ("b", "removed"),
        ("c+x", "added"),
    ]
