"""Boundary tests for alerts and gauge reports, with hand-computed expected values."""

import math

from deskpulse.plans import alerts, gauges
from tests.comparing import collect_rows
from tests.tables import at

DAY = 86_400


def make_series(metric, *points, host=1):
    return [
        {"host": host, "metric": metric, "ts": ts, "value": value}
        for ts, value in points
    ]


def test_standard_policy_severity_at_each_threshold(spark, tables):
    cases = {
        ("cpu", None): [
            (49.99, "ok"),
            (50, "warning"),
            (79.9, "warning"),
            (80, "critical!"),
            (math.nan, None),
        ],
        ("temperature", None): [
            (69.9, "ok"),
            (70, "warning"),
            (89.9, "warning"),
            (90, "critical!"),
        ],
        ("memory", None): [
            (70, "ok"),
            (71, "warning"),
            (80, "warning"),
            (81, "high"),
            (90, "high"),
            (91, "critical"),
        ],
        ("disk_free", None): [(10, "ok"), (9.9, "critical")],
        ("battery", "charging"): [(4, "ok")],
        ("battery", "discharging"): [
            *zip(
                (85, 84, 60, 59, 40), ("ok", "notice", "notice", "warning", "warning")
            ),
            *zip(
                (39, 20, 19, 5, 4),
                ("high", "high", "critical", "critical", "critical!"),
            ),
        ],
        ("battery_pack", "charging"): [(10, "ok"), (9, "critical!")],
        ("CPU", None): [(99, "ok")],
    }
    readings = [
        {"metric": m, "state": s, "value": value}
        for (m, s), metric_cases in cases.items()
        for value, _ in metric_cases
    ]
    actual = collect_rows(
        alerts.threshold_alerts(spark, tables(readings=readings)), "severity urgent"
    )
    expected = [
        severity for metric_cases in cases.values() for _, severity in metric_cases
    ]
    assert [
        severity and severity + "!" * urgent for severity, urgent in actual
    ] == expected


def test_boundary_value_maps_to_band_with_inclusive_bound(spark, tables):
    ranges = [
        ("level", 1, None, 20, False, False),
        ("level", 2, 20, None, True, False),
        ("fifths", 1, 0, 20, True, True),
        ("fifths", 2, 20, 40, False, True),
    ]
    columns = ("scale_name", "band", "lo", "hi", "lo_closed", "hi_closed")
    data_dir = tables(
        readings=[
            *make_series("volume", (1, 20), (2, 41)),
            {"metric": "volume", "value": 41, "state": "muted"},
        ],
        metric_bands=[dict(zip(columns, row), metric="volume") for row in ranges],
    )
    assert collect_rows(
        alerts.band_lookup(spark, data_dir), "band", by="seq scale_name"
    ) == [1, 2, None, 2, 1, 1]


def test_episodes_end_on_recovery_or_gap_over_ten_minutes(spark, tables):
    data_dir = tables(
        readings=make_series(
            "cpu", (1_801, 79), (1_201, 85), (600, 95), (5, math.nan), (0, 80)
        )
    )
    assert collect_rows(
        alerts.first_critical_reading(spark, data_dir), "seq value"
    ) == [(5, 80)]
    episodes = collect_rows(
        alerts.alert_episodes(spark, data_dir),
        "n_readings worst_value recovered",
        by="started_at",
    )
    assert episodes == [(2, 95, False), (1, 85, True)]


def test_hysteresis_keeps_alert_active_until_below_warning_threshold(spark, tables):
    flapping = alerts.alert_flapping(
        spark,
        tables(readings=make_series("cpu", *enumerate([79, 80, 50, 80, 49, 80, 60]))),
    )
    assert collect_rows(
        flapping, "plain_raises damped_raises damped_on", by="host"
    ) == [(3, 2, True)]


def test_custom_thresholds_apply_from_effective_timestamp(spark, tables):
    settings = [("cpu_crit", "30"), ("temp_warn", "0")]
    data_dir = tables(
        readings=[
            *make_series("cpu", (9, 30), (10, 30), (11, 29)),
            *make_series("temperature", (11, 69), (12, 70)),
        ],
        host_settings=[
            {"name": name, "value": value, "precedence": 1, "set_at": 10}
            for name, value in settings
        ],
    )
    assert collect_rows(
        alerts.custom_threshold_alerts(spark, data_dir), "seq severity"
    ) == [(2, "critical"), (5, "warning")]


def test_incident_requires_two_hosts_and_one_third_of_reporting_hosts(spark, tables):
    host_counts_by_ts = {0: (2, 6), 599: (3, 3), 600: (2, 7), 900: (1, 1)}
    readings = [
        {
            "host": host,
            "metric": "cpu",
            "ts": ts,
            "value": 80 if host < n_critical else 79,
        }
        for ts, (n_critical, n_hosts) in host_counts_by_ts.items()
        for host in range(n_hosts)
    ]
    data_dir = tables(
        readings=readings, hosts=[{"host": host, "site": "a"} for host in range(7)]
    )
    incidents = alerts.site_incidents(spark, data_dir)
    assert collect_rows(incidents, "started_at ended_at peak_hosts", by="site") == [
        (at(0), at(600), 3)
    ]


def test_selects_latest_reading_overall_and_per_window(spark, tables):
    data_dir = tables(readings=make_series("cpu", (20, 3), (19, 2), (0, 1)))
    assert collect_rows(gauges.latest_status(spark, data_dir), "value") == [3]
    assert collect_rows(
        gauges.resample_last(spark, data_dir), "window_start value"
    ) == [(at(20), 3), (at(0), 2)]


def test_gap_and_staleness_checks_tolerate_three_polling_intervals(spark, tables):
    data_dir = tables(readings=make_series("cpu", (0, 1), (60, None), (120.5, 2)))
    assert collect_rows(gauges.polling_gaps(spark, data_dir), "seq missed_polls") == [
        (3, 2)
    ]
    snapshots = collect_rows(
        gauges.minute_snapshots(spark, data_dir), "minute_ts cpu", by="minute_ts"
    )
    assert snapshots == [(at(0), 1), (at(60), 1), (at(180), 2)]


def test_time_in_band_is_capped_at_ninety_seconds_and_split_at_midnight(spark, tables):
    data_dir = tables(
        readings=make_series(
            "temperature", (DAY - 30, 45), (DAY + 500, 44.9), (DAY + 520, 99)
        )
    )
    bands = collect_rows(
        gauges.time_in_band(spark, data_dir), "band held_s share", by="day band"
    )
    assert bands == [(2, 30, 1), (1, 20, 0.25), (2, 60, 0.75)]


def test_sustained_overload_requires_five_readings_in_left_open_window(spark, tables):
    data_dir = tables(
        readings=make_series(
            "cpu", (0, 79), (1, 80), (2, 80), (3, 80), (299, 80), (300, 80), (302, 80)
        )
    )
    loads = collect_rows(
        gauges.rolling_cpu_load(spark, data_dir), "n_readings sustained"
    )
    assert loads[4:] == [(5, False), (5, True), (4, False)]
