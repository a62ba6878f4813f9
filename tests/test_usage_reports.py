"""Tests for battery, load, window and hardware reports, using synthetic inputs and hand-calculated expected values."""

import json

import pytest

from deskpulse.models import normals
from deskpulse.plans import (
    bar,
    battery,
    configs,
    fleet,
    gauges,
    system,
    window_rules,
    windows,
)
from tests.comparing import collect_rows

SECONDS_PER_DAY = 86_400


def make_gauge_rows(metric, *points, **extra_fields):
    return [
        {"metric": metric, "ts": ts, "value": value, **extra_fields}
        for ts, value in points
    ]


def window(window_id, app=None, **extra_fields):
    return {"window": window_id, "window_properties": {"class": app}, **extra_fields}


def make_snapshot(ts, workspaces):
    nodes = [
        {"type": "workspace", "name": name, "nodes": children}
        for name, children in workspaces.items()
    ]
    return {"ts": ts, "payload": json.dumps({"nodes": nodes})}


def approx_rows(rows):
    return [pytest.approx(row) for row in rows]


def test_blocks_inherit_global_properties_and_the_last_value_wins(spark, tables):
    text = (
        "command=run\ninterval=5\n[cpu]\nlabel=C\n#label=D\ninterval=10\ninterval=20\n[cpu]\ncommand=\n"
        "[net]\ninterval=persist\ninstance=a=b\n[disk]\ninterval= 3\n [indented]"
    )
    blocks_df = bar.bar_blocks(
        spark,
        tables(config_files=[{"kind": kind, "text": text} for kind in ("bar", "wm")]),
    )
    assert collect_rows(
        blocks_df,
        "block_name command label instance interval_s persistent",
        by="block_no",
    ) == [
        ("cpu", "run", "C", None, 20, False),
        ("cpu", "", None, None, 5, False),
        ("net", "run", None, "a=b", None, True),
        ("disk", "run", None, None, None, False),
    ]


def test_window_rule_requires_criterion_and_action(spark, tables):
    valid_rules = [
        'assign [class="a ]b" floating] 2',
        "  for_window [title=x] move left  ",
    ]
    text = "\n".join(
        ['assign [class="a"]', "assign [] 3", "Assign [class=a] 1", *valid_rules]
    )
    rules_df = configs.config_window_rules(
        spark, tables(config_files=[{"kind": "wm", "text": text}])
    )
    assert collect_rows(
        rules_df,
        "line_no directive criterion pattern action",
        by="line_no criterion_no",
    ) == [
        (4, "assign", "class", "a ]b", "2"),
        (4, "assign", "floating", None, "2"),
        (5, "for_window", "title", "x", "move left"),
    ]


def test_discharge_run_has_ten_minute_max_gap_and_five_minute_min_duration(
    spark, tables
):
    points = [(0, 90), (600, 80), (1201, 70), (1501, 75), (1503, 75), (1802, 70)]
    readings = make_gauge_rows(
        "battery", *points, state="discharging"
    ) + make_gauge_rows("battery", (1502, 75))
    runs_df = battery.battery_discharge_runs(spark, tables(readings=readings))
    actual = collect_rows(
        runs_df, "first_seq start_pct end_pct n_readings drain_per_hour", by="first_seq"
    )
    assert actual == approx_rows([(1, 90, 80, 2, 60), (3, 70, 75, 2, -60)])


def test_drain_is_attributed_to_power_profile_at_interval_start(spark, tables):
    data_dir = tables(
        readings=make_gauge_rows(
            "battery",
            (0, 90),
            (600, 80),
            (1200, 75),
            (1200, 60),
            (1801, 10),
            state="discharging",
        ),
        captures=[
            {"source": "power_profile", "ts": 600, "payload": profile}
            for profile in (" balanced\n", "turbo")
        ],
        hosts=[{"model": "A"}],
    )
    actual = collect_rows(
        battery.drain_by_power_profile(spark, data_dir),
        "model profile hours drain_per_hour",
        by="profile",
    )
    assert actual == approx_rows(
        [("A", "balanced", 1 / 6, 30), ("A", "unknown", 1 / 6, 60)]
    )


def test_critical_host_counts_roll_up_by_model_site_and_fleet(spark, tables):
    boundary_values = {
        "cpu": (80, 79.9),
        "temperature": (90, 89.9),
        "memory": (90.1, 90),
        "disk_free": (9.9, 10),
    }
    readings = [
        {"metric": metric, "host": host, "value": value}
        for metric, (critical, non_critical) in boundary_values.items()
        for host, value in [
            (1, critical),
            (1, non_critical),
            (2, non_critical),
            (3, critical),
        ]
    ]
    data_dir = tables(
        readings=readings, hosts=[{"site": "port", "model": model} for model in "AB"]
    )
    columns = "level site model n_readings n_hosts n_critical_hosts"
    assert collect_rows(
        fleet.fleet_health_rollup(spark, data_dir),
        columns,
        by="metric level site model",
    ) == len(boundary_values) * [
        ("fleet", "*", "*", 4, 3, 2),
        ("model", "port", "A", 2, 1, 1),
        ("model", "port", "B", 1, 1, 0),
        ("model", "unknown", "unknown", 1, 1, 1),
        ("site", "port", "*", 3, 2, 1),
        ("site", "unknown", "*", 1, 1, 1),
    ]


def test_local_hour_load_handles_dst_and_weights_hosts_equally(spark, tables):
    dst_start_ts = 2 * SECONDS_PER_DAY + 3600
    data_dir = tables(
        readings=make_gauge_rows(
            "cpu", (dst_start_ts - 1, 50), (dst_start_ts, 10), (dst_start_ts + 1, 20)
        )
        + make_gauge_rows("cpu", (dst_start_ts, 45), host=2)
        + make_gauge_rows("cpu", (dst_start_ts, 30), host=3),
        hosts=[
            {"site": "port", "time_zone": zone}
            for zone in ("Europe/Berlin", "Europe/Berlin", "europe/berlin")
        ],
    )
    load_df = gauges.local_hour_load(spark, data_dir)
    actual = collect_rows(
        load_df, "weekday local_hour n_readings n_hosts mean_pct", by="local_hour"
    )
    assert actual == [(7, 1, 2, 2, 40), (7, 3, 3, 2, 30)]


def test_misplaced_windows_uses_first_assign_rule_and_latest_valid_snapshot(
    spark, tables
):
    layout = {
        "1": [window(1, "Mail"), window(2, "Shell")],
        "2": [window(3, "Mail")],
        "__i3": [window(4, "Mail")],
    }
    data_dir = tables(
        window_trees=[
            make_snapshot(0, {"3": [window(9, "Mail")]}),
            make_snapshot(1, layout),
            {"ts": 2, "payload": "{"},
        ],
        window_rules=[
            {"class_pattern": "ail$", "action": action}
            for action in ("focus", "assign 2", "assign 1")
        ],
    )
    misplaced_df = window_rules.misplaced_windows(spark, data_dir)
    assert collect_rows(
        misplaced_df, "window_id rule_id workspace wanted_workspace", by="path"
    ) == [(1, 2, "1", "2")]


def test_window_changes_compares_snapshots_at_most_thirty_minutes_apart(spark, tables):
    snapshots = [
        make_snapshot(0, {"1": [window(1), window(2), window(4)]}),
        {"ts": 5, "payload": None},
        make_snapshot(1800, {"1": [window(3), window(4)], "2": [window(2), window(4)]}),
        make_snapshot(3601, {"1": [window(9)]}),
    ]
    changes_df = windows.window_changes(spark, tables(window_trees=snapshots))
    assert collect_rows(
        changes_df, "window_id change_type old_workspace new_workspace", by="window_id"
    ) == [
        (1, "closed", "1", None),
        (2, "moved", "1", "2"),
        (3, "opened", None, "1"),
    ]


def test_focus_time_ends_at_next_snapshot_and_is_capped_at_five_minutes(spark, tables):
    focus_states = [
        (0, "Mail", True),
        (10.5, "MAIL", True),
        (400, "", True),
        (410, "Mail", False),
        (420, "Mail", True),
    ]
    snapshots = [
        make_snapshot(ts, {"1": [window(1, app, focused=focused)]})
        for ts, app, focused in focus_states
    ]
    focus_time_df = windows.app_focus_time(spark, tables(window_trees=snapshots))
    assert collect_rows(focus_time_df, "app n_snapshots n_hosts focus_s", by="app") == [
        ("mail", 3, 1, 310.5),
        ("unknown", 1, 1, 10),
    ]


def test_frequent_titles_require_at_least_one_percent_of_occurrences(spark, tables):
    titles = (
        ["inbox"] * 10
        + ["Inbox"] * 4
        + [f"note {n}" for n in range(986)]
        + ["", None] * 20
    )
    layout = {
        "1": [window(1, name=title) for title in titles],
        "__i3": [window(2, name="hidden")] * 50,
    }
    frequent_titles_df = windows.frequent_titles_approx(
        spark, tables(window_trees=[make_snapshot(0, layout)])
    )
    assert collect_rows(frequent_titles_df, "title sightings", by="title") == [
        ("inbox", 10)
    ]


def test_anomaly_requires_thirty_readings_and_robust_z_score_of_five(spark, tables):
    values_by_host = {
        1: [50] * 28 + [57.5, 57.4, 42.5],
        2: [50] * 28 + [99],
        3: [50] * 29 + [99],
    }
    readings = [
        {"metric": "cpu", "host": host, "value": value}
        for host in values_by_host
        for value in values_by_host[host]
    ]
    actual = collect_rows(
        normals.reading_anomalies(spark, tables(readings=readings)),
        "host median_value mad score",
    )
    assert actual == approx_rows(
        [(1, 50, 0, 7.5 / 1.4826), (1, 50, 0, -7.5 / 1.4826), (3, 50, 0, 49 / 1.4826)]
    )


def test_thermal_model_flags_hosts_over_eight_degrees_above_expected(spark, tables):
    readings = []
    for host, idle_c in enumerate([30, 47, 30, 45], start=1):
        readings += make_gauge_rows("cpu", (0, 0), (100, 100), host=host)
        readings += make_gauge_rows(
            "temperature",
            (60, idle_c),
            (61, 99),
            (100, idle_c + 50),
            (101, 120),
            (102, 0),
            host=host,
        )
    fitted_df = normals.thermal_model(
        spark, tables(readings=readings, hosts=[{"model": model} for model in "AABB"])
    )
    assert collect_rows(
        fitted_df, "idle_c c_per_pct n_pairs mean_c expected_c", by="host"
    ) == approx_rows(
        [
            (38.5, 0.5, 2, 55, 63.5),
            (38.5, 0.5, 2, 72, 63.5),
            (37.5, 0.5, 2, 55, 62.5),
            (37.5, 0.5, 2, 70, 62.5),
        ]
    )
    assert collect_rows(fitted_df, "runs_hot", by="host") == [False, True, False, False]


def test_disk_usage_and_sensor_temperature_deduplicate_captures(spark, tables):
    disk_capture = {
        "seq": 1,
        "source": "df",
        "payload": "Filesystem Size Used Avail Use%\n/dev/a 99G 90G 9.4G 91% /",
    }
    sensor_capture = {
        "seq": 2,
        "source": "sensors",
        "payload": "  temp10_input: 5.0\n  temp1_input: -3.750",
    }
    data_dir = tables(
        captures=[capture | {"ts": 0} for capture in (disk_capture, sensor_capture)] * 2
    )
    assert collect_rows(
        system.disk_usage(spark, data_dir), "available used_pct free_pct"
    ) == [("9.4G", 91, 9)]
    assert collect_rows(system.sensor_temperature(spark, data_dir), "celsius") == [-3.7]
