"""Test rendered status lines and per-host limits against hand-computed results. All probe output is synthetic."""

import json
from deskpulse.plans.system import disk_limit_alerts
from deskpulse.plans.windows import first_free_workspace
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from tests.comparing import collect_rows


def captures(cases) -> list[dict]:
    return [{"source": source, "payload": payload} for source, payload, *_ in cases]


def test_disk_limits_apply_from_their_effective_time(spark, tables, output_dir):
    disk_captures = [
        {"source": "df", "payload": "/dev/a 9G 8G 1G 90% /", "ts": ts}
        for ts in (9, 10, 20, 40)
    ]
    limits = [(1, 10, "10.5"), (2, 20, "0"), (1, 30, "99"), (3, 30, " 50")]
    settings = [
        {"name": "disk_low", "precedence": rank, "set_at": ts, "value": value}
        for rank, ts, value in limits
    ]
    data_dir = tables(
        captures=[*disk_captures, {"source": "df", "payload": "failed"}],
        host_settings=settings,
    )
    assert collect_rows(
        disk_limit_alerts(spark, data_dir, output_dir), "limit_pct setting_id severity"
    ) == [
        (10, None, "ok"),
        (10.5, 1, "critical"),
        (0, 2, "ok"),
        (0, 2, "ok"),
    ]
    reports_folder = Folder(spark, f"{output_dir}/disk_limit_alerts")
    assert collect_rows(SnapshotTable(reports_folder / "unreadable").read(), "seq") == [
        5
    ]
    assert collect_rows(
        SnapshotTable(reports_folder / "unusable_limits").read(), "value", by="value"
    ) == [" 50"]
