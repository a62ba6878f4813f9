"""Tests that incremental daily batch jobs produce the same tables regardless of interruptions and reruns."""

import shutil
from datetime import date
from pathlib import Path

import pytest

from deskpulse.catalog import get_equivalent_sql, jobs
from deskpulse.plans.histories import device_state_history, traffic_ledger
from deskpulse.plans.incremental import hourly_rollup_backfill, latest_status_merge
from deskpulse.plans.retention import readings_retention
from deskpulse.sources import deliveries, versioned
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import DailyTable, SnapshotTable
from tests.comparing import assert_same_rows, data_files, collect_rows, run_sql
from tests.interruptions import interrupted
from tests.tables import at, append_input_file, write_tables

DAY = 86_400

DELIVERY_JOBS = [
    ("latest_status_merge", "readings"),
    ("hourly_rollup_backfill", "readings"),
    ("traffic_ledger", "counters"),
    ("device_state_history", "captures"),
]
parametrize_daily_jobs = pytest.mark.parametrize(
    ("name", "feed"), [*DELIVERY_JOBS, ("readings_retention", "readings")]
)


@parametrize_daily_jobs
def test_rerun_includes_new_rows_with_same_arrival_timestamp(
    spark, awkward, tmp_path, output_dir, name, feed
):
    rows = sorted(awkward[feed], key=lambda row: row["received_at"])
    rows = [
        row | {"received_at": min(row["received_at"], DAY + 5)}
        for row in rows
        if row["received_at"] < 2 * DAY
    ]
    split_index = len(rows) - sum(row["received_at"] == DAY + 5 for row in rows) // 2
    job = jobs()[name]
    data_dir = write_tables(tmp_path / "input", **{feed: rows[:split_index]})
    initial_rows = job(spark, data_dir, output_dir).collect()
    append_input_file(Path(data_dir), feed, rows[split_index - 3 :])
    result_df = job(spark, data_dir, output_dir)
    assert_same_rows(result_df, run_sql(get_equivalent_sql(name), data_dir))
    assert set(result_df.collect()) != set(initial_rows)


@parametrize_daily_jobs
def test_resume_requires_only_uncommitted_batches(
    spark, awkward, awkward_dir, tmp_path, output_dir, name, feed
):
    job = jobs()[name]
    early_dir = write_tables(
        tmp_path / "early",
        **{feed: [row for row in awkward[feed] if row["received_at"] < 2 * DAY]},
    )
    late_dir = write_tables(
        tmp_path / "late",
        **{feed: [row for row in awkward[feed] if row["received_at"] >= 2 * DAY]},
    )
    assert_same_rows(
        job(spark, early_dir, output_dir), run_sql(get_equivalent_sql(name), early_dir)
    )
    with interrupted(at_write=2):
        job(spark, late_dir, output_dir)
    job(spark, late_dir, output_dir)
    files_before = data_files(output_dir)
    assert_same_rows(
        job(spark, awkward_dir, output_dir),
        run_sql(get_equivalent_sql(name), awkward_dir),
    )
    assert data_files(output_dir) == files_before


@pytest.mark.parametrize(("name", "feed"), DELIVERY_JOBS)
def test_includes_late_rows_for_earlier_batch(
    spark, awkward, tmp_path, output_dir, name, feed
):
    rows = [row for row in awkward[feed] if row["received_at"] < 2 * DAY]
    late_rows = [row for row in rows if row["received_at"] < DAY and row["seq"] % 2]
    job = jobs()[name]
    data_dir = write_tables(
        tmp_path / "input", **{feed: [r for r in rows if r not in late_rows]}
    )
    initial_rows = job(spark, data_dir, output_dir).collect()
    append_input_file(Path(data_dir), feed, late_rows)
    with interrupted(at_write=2):
        job(spark, data_dir, output_dir)
    result_df = job(spark, data_dir, output_dir)
    assert_same_rows(result_df, run_sql(get_equivalent_sql(name), data_dir))
    assert set(result_df.collect()) != set(initial_rows)


def test_cleanup_preserves_open_batches_and_closed_batches_reject_rows(
    spark, tables, output_dir, monkeypatch
):
    for module in (deliveries, versioned):
        monkeypatch.setattr(module, "REVISABLE_VERSIONS", 2)

    def reading(seq: int, day: int) -> dict:
        return {
            "seq": seq,
            "metric": "cpu",
            "value": 1,
            "ts": 100 - seq,
            "received_at": day * DAY,
        }

    data_dir = tables(readings=[reading(day, day) for day in range(4)])
    hourly_rollup_backfill(spark, data_dir, output_dir)
    latest_status_merge(spark, data_dir, output_dir)
    folder = Folder(spark, output_dir)
    for table in (
        DailyTable(folder / "hourly_rollup_backfill"),
        SnapshotTable(folder / "latest_status_merge/current"),
    ):
        (superseded_path,) = table.superseded()
        shutil.rmtree(superseded_path)

    append_input_file(Path(data_dir), "readings", [reading(8, day=2)])
    assert collect_rows(
        hourly_rollup_backfill(spark, data_dir, output_dir),
        "n_readings n_batches",
        by="host",
    ) == [(5, 4)]
    assert (
        collect_rows(
            latest_status_merge(spark, data_dir, output_dir), "seq", by="batch_day"
        )
        == [0] * 4
    )
    append_input_file(Path(data_dir), "readings", [reading(9, day=1)])
    with pytest.raises(ValueError, match="2025-03-29, which is closed"):
        hourly_rollup_backfill(spark, data_dir, output_dir)


def test_reprocessing_fails_when_later_batches_are_missing(
    spark, tables, tmp_path, output_dir
):
    first_row, second_row, late_row = (
        {"metric": "cpu", "value": 1, "ts": ts} for ts in (0, DAY, 1)
    )
    hourly_rollup_backfill(spark, tables(readings=[first_row, second_row]), output_dir)
    with pytest.raises(ValueError, match="lacks later rows"):
        hourly_rollup_backfill(
            spark,
            write_tables(tmp_path / "partial", readings=[first_row, late_row]),
            output_dir,
        )


def test_batch_rewrites_only_affected_partitions(spark, tables, output_dir):
    reading = {"metric": "cpu", "value": 1}
    data_dir = tables(
        readings=[
            {**reading, "ts": 0},
            {**reading, "ts": DAY},
            {**reading, "ts": 9, "received_at": 2 * DAY},
        ]
    )
    hourly_rollup_backfill(spark, data_dir, output_dir, through=date(2025, 3, 29))
    files_before = data_files(output_dir)
    assert collect_rows(
        hourly_rollup_backfill(spark, data_dir, output_dir),
        "n_batches",
        by="hour_start",
    ) == [2, 1]
    assert {path.parent.name for path in data_files(output_dir) - files_before} == {
        "day=2025-03-28"
    }


def test_late_sample_reallocates_bytes_between_days(spark, tables):
    samples = [(0, 0, 0), (2 * DAY, 2 * DAY, 100), (DAY, 3 * DAY, 30)]
    rows = [
        {"iface": "e", "ts": ts, "received_at": arrival, "rx_bytes": rx, "tx_bytes": 0}
        for ts, arrival, rx in samples
    ]
    assert collect_rows(
        traffic_ledger(spark, tables(counters=rows)), "rx_total n_pairs", by="day"
    ) == [(30, 1), (70, 1)]


def test_late_capture_splits_validity_interval(spark, tables):
    captures = [
        {"source": "layout", "payload": "de", "ts": ts} for ts in (0, 10, 30, 40)
    ]
    captures.append({"source": "layout", "payload": "us", "ts": 20, "received_at": DAY})
    history_df = device_state_history(spark, tables(captures=captures))
    assert collect_rows(history_df, "value valid_to n_captures", by="valid_from") == [
        ("de", at(20), 2),
        ("us", at(30), 1),
        ("de", None, 2),
    ]


def test_retention_rewrites_each_old_partition_once(spark, tables, output_dir):
    times = [DAY, DAY + 1, 2 * DAY, 2 * DAY + 1, 4 * DAY]
    data_dir = tables(
        readings=[
            {"metric": "cpu", "ts": 0},
            *({"metric": "cpu", "value": 1, "ts": ts} for ts in times),
        ]
    )
    assert collect_rows(
        readings_retention(spark, data_dir, output_dir), "stands_for"
    ) == [2, 1, 1, 1]
    table = DailyTable(Folder(spark, f"{output_dir}/readings_retention"))
    assert [Path(path).name for path in table.superseded()] == [
        "day=2025-03-28",
        "day=2025-03-29",
    ]

    files_before = data_files(output_dir)
    append_input_file(
        Path(data_dir), "readings", [{"seq": 9, "metric": "cpu", "ts": 5 * DAY}]
    )
    assert collect_rows(
        readings_retention(spark, data_dir, output_dir), "stands_for"
    ) == [2, 2, 1, 1]
    new_files = (
        data_files(output_dir)
        - files_before
        - data_files(f"{output_dir}/readings_retention/_last_arrivals")
    )
    assert {path.parent.name for path in new_files} == {
        "day=2025-03-30",
        "day=2025-04-02",
    }
