"""Test query plan properties that results on small inputs would not reveal."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameReader, DataFrameWriter

from deskpulse.catalog import jobs
from deskpulse.operators.joins import BROADCAST_BYTES_SETTING, Dimension, salted_join
from deskpulse.operators.slicing import SLICE_ROWS_SETTING
from deskpulse.plans import window_rules
from deskpulse.plans.histories import traffic_ledger
from deskpulse.sources.sinks import JSON_OPTIONS
from deskpulse.sources.tables import read_table
from tests.comparing import collect_rows
from tests.tables import append_input_file


@pytest.fixture
def plan_of(spark, samples, capsys):
    def explain(job: str) -> str:
        jobs()[job](spark, str(samples / "sf0.001")).explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def plans_at_scale(spark, samples, capsys, monkeypatch, setting):
    """Run a job with sliced timelines and salted joins. Return the plan for each write, then for the result."""
    setting(SLICE_ROWS_SETTING, 20)
    setting(BROADCAST_BYTES_SETTING, 0)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    plans = []

    def record_plan(df) -> None:
        df.explain("formatted")
        plans.append(capsys.readouterr().out)

    def with_plan_recording(write):
        return lambda writer, *args, **kwargs: record_plan(writer._df) or write(
            writer, *args, **kwargs
        )

    def run_job(job: str, *args, **kwargs) -> list[str]:
        plans.clear()
        record_plan(jobs()[job](spark, str(samples / "sf0.001"), *args, **kwargs))
        return list(plans)

    for method in ("parquet", "save"):
        monkeypatch.setattr(
            DataFrameWriter,
            method,
            with_plan_recording(getattr(DataFrameWriter, method)),
        )
    return run_job


def count_plan_operators(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}\b", plan, re.MULTILINE))


def count_payload_scans(plan: str) -> int:
    return len(re.findall(r"ReadSchema: .*\bpayload:", plan))


def payload_shuffles(plan: str) -> int:
    return len(re.findall(r"\) Exchange\nInput .*\bpayload#", plan))


@pytest.mark.parametrize("job", ["counter_rate", "polling_gaps"])
def test_adjacent_row_comparison_uses_one_scan_and_one_shuffle(plan_of, sliced, job):
    plan = plan_of(job)
    assert [
        count_plan_operators(plan, name)
        for name in ("Scan parquet", "Exchange", "Sort")
    ] == [1, 1, 1]
    assert ("_slice" in plan) == sliced
    assert "received_at" not in plan


@pytest.mark.parametrize(
    ("job", "pushed"),
    [
        ("cpu_usage", "EqualTo(source,mpstat)"),
        ("disk_full_forecast", "EqualTo(metric,disk_free)"),
    ],
)
def test_filters_are_pushed_down(plan_of, job, pushed):
    assert pushed in plan_of(job)


@pytest.mark.parametrize(
    "job", ["flatten_tree", "cyclic_neighbor", "subtree_rollup", "match_rules"]
)
def test_layouts_are_parsed_once(plan_of, monkeypatch, job):
    # Stub out publish so the job returns the plan that computes its rows rather than a scan of the stored output.
    monkeypatch.setattr(window_rules, "publish", lambda df, folder: df)
    assert count_plan_operators(plan_of(job), "ArrowEvalPython") == 1


@pytest.mark.parametrize(
    "job", ["band_lookup", "match_rules", "resolve_settings", "silent_hosts"]
)
def test_avoids_cartesian_and_nested_loop_joins(plan_of, job):
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan_of(job)
    )


def test_top_n_limit_is_applied_before_shuffle(plan_of):
    assert count_plan_operators(plan_of("top_talkers"), "WindowGroupLimit") == 2


@pytest.mark.parametrize(
    ("limit", "method"),
    [(1_000, r"BroadcastHashJoin \[key"), (10, "SortMergeJoin .*_salt")],
)
def test_dimension_is_broadcast_only_within_size_limit(
    spark, setting, capsys, limit, method
):
    setting(BROADCAST_BYTES_SETTING, limit)
    setting(SLICE_ROWS_SETTING, 10)
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    squares = Dimension.of(
        spark.range(2, 4).selectExpr("id AS key", "id * id AS square"), ["key"]
    )
    joined_df = squares.join(
        spark.range(100).selectExpr("id", "nullif(id % 4, 0) AS key"), "left"
    )
    assert collect_rows(joined_df, "square", by="id") == [None, None, 4, 9] * 25
    joined_df.explain()
    assert re.match(method, re.search(r"\w+Join .*", capsys.readouterr().out)[0])


def test_join_is_not_salted_without_hot_keys(spark, capsys):
    salted_join(spark.range(100), spark.range(5), ["id"]).explain()
    assert "_salt" not in capsys.readouterr().out


def test_media_levels_share_one_scan_and_one_summary(plan_of, sliced):
    plan = plan_of("volume_brightness_levels")
    counts = [
        count_plan_operators(plan, name)
        for name in ("Scan parquet", "Exchange", "MapInArrow")
    ]
    # Slicing adds a scan and a shuffle for the hot keys' rows, plus three shuffles of one row per slice.
    assert counts == ([2, 5, 3] if sliced else [1, 1, 1])


def test_per_message_rollups_avoid_regrouping(plan_of):
    assert count_plan_operators(plan_of("battery_rollup"), "Exchange") == 1
    assert count_plan_operators(plan_of("subtree_rollup"), "Generate") == 1


def test_rolling_cpu_load_avoids_redundant_scans(plan_of, sliced):
    # When sliced, each of the two running aggregates also needs a summary of the hot keys' rows.
    assert count_plan_operators(plan_of("rolling_cpu_load"), "Scan parquet") <= (
        4 if sliced else 1
    )


def test_bandwidth_scans_each_probe_once_and_only_routes_on_rerun(
    plans_at_scale, output_dir
):
    initial_plans, rerun_plans = (
        "".join(plans_at_scale("bandwidth_status", output_dir)) for _ in range(2)
    )
    assert "_salt" in initial_plans and "_slice" in initial_plans
    assert [
        count_payload_scans(initial_plans),
        payload_shuffles(initial_plans),
        count_plan_operators(initial_plans, "Window"),
    ] == [2, 1, 1]
    assert [count_payload_scans(rerun_plans), payload_shuffles(rerun_plans)] == [1, 0]
    assert not re.search("Python|InArrow", initial_plans + rerun_plans)


def test_ingest_shuffles_payloads_once_per_table(
    spark, samples, plans_at_scale, setting, tmp_path
):
    setting(BROADCAST_BYTES_SETTING, 2**20)
    landing_dir = str(tmp_path / "landing")
    read_table(spark, str(samples / "sf0.001"), "captures").write.options(
        **JSON_OPTIONS
    ).json(landing_dir)
    shuffle_counts = map(
        payload_shuffles, plans_at_scale("capture_ingest", landing_dir=landing_dir)
    )
    assert [count for count in shuffle_counts if count] == [1, 1]


def test_on_time_data_skips_earlier_ledger_partitions(
    spark, tables, output_dir, monkeypatch
):
    daily_counters = [
        {
            "seq": day,
            "iface": "eth0",
            "ts": day * 86_400,
            "rx_bytes": day**2,
            "tx_bytes": 0,
        }
        for day in range(3)
    ]
    data_dir = tables(counters=daily_counters[:2])
    traffic_ledger(spark, data_dir, output_dir)
    append_input_file(Path(data_dir), "counters", daily_counters[2:])
    read_paths = []
    original_read = DataFrameReader.parquet
    monkeypatch.setattr(
        DataFrameReader,
        "parquet",
        lambda reader, *paths: read_paths.append(paths)
        or original_read(reader, *paths),
    )
    assert collect_rows(
        traffic_ledger(spark, data_dir, output_dir), "rx_total", by="day"
    ) == [1, 3]
    # Ignore the last read, which loads the full ledger as the job's return value.
    assert set(re.findall(r"day=([-0-9]+)", str(read_paths[:-1]))) == {"2025-03-30"}
