"""Test the per-key ordered operators against plain Python reference implementations."""

import itertools
import random
import statistics

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from deskpulse.operators import slicing
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.medians import histogram, histogram_median
from deskpulse.operators.runs import summarize_runs
from deskpulse.operators.saturation import with_capped_running_total
from deskpulse.operators.spans import add_trailing_aggregates
from deskpulse.operators.timeline import (
    Timeline,
    max_aggregate,
    min_aggregate,
    nearest,
    total,
)
from deskpulse.sources.schemas import EVENT_ORDER
from tests.comparing import collect_rows
from tests.tables import at


def make_rows(seed: int) -> list[dict]:
    """Generate rows for a hot key, a sparse key and a null key, with many timestamp ties and some null values."""
    rng = random.Random(seed)
    hosts = (1, 1, 1, 1, 1, 2, None, None)
    values = (None, -9, 1, 1, 1, 4, 4, 7)
    return [
        {
            "seq": seq,
            "host": rng.choice(hosts),
            "ts": rng.randrange(90),
            "value": rng.choice(values),
        }
        for seq in range(240)
    ]


ROWS = make_rows(seed=1)


def position(row: dict) -> tuple:
    return row["ts"], row["seq"]


def history(host: int | None, rows: list[dict] = ROWS) -> list[dict]:
    return sorted((row for row in rows if row["host"] == host), key=position)


def earlier(row: dict) -> list[dict]:
    return [other for other in history(row["host"]) if position(other) < position(row)]


def get_later_rows(row: dict) -> list[dict]:
    return [other for other in history(row["host"]) if position(other) > position(row)]


def compute_expected_aggregates(rows_nearest_last: list[dict]) -> tuple:
    values = [row["value"] for row in rows_nearest_last if row["value"] is not None]
    return (
        (values[-1], max(values), min(values), sum(values)) if values else (None,) * 4
    )


@pytest.fixture
def readings(frame, sliced):
    return frame("readings", ROWS + ROWS[::9]).repartition(3)


def test_previous_and_next_rows(readings, sliced):
    lag_timeline = Timeline.with_previous(readings, ["host"], EVENT_ORDER)
    lead_timeline = Timeline.with_next(readings, ["host"], EVENT_ORDER)
    assert lag_timeline.sliced == sliced
    assert collect_rows(lag_timeline.rows, "previous.seq") == [
        earlier(r)[-1]["seq"] if earlier(r) else None for r in ROWS
    ]
    assert collect_rows(lead_timeline.rows, "next.seq") == [
        get_later_rows(r)[0]["seq"] if get_later_rows(r) else None for r in ROWS
    ]


@pytest.mark.parametrize(
    ("method", "reach"),
    [
        ("before", earlier),
        ("through", lambda row: [*earlier(row), row]),
        ("after", lambda row: get_later_rows(row)[::-1]),
    ],
)
def test_running_aggregates(readings, method, reach):
    aggregate = getattr(Timeline.of(readings, ["host"], EVENT_ORDER), method)
    expected = [compute_expected_aggregates(reach(row)) for row in ROWS]
    aggregated = aggregate(
        near=nearest(col("value")),
        high=max_aggregate(col("value")),
        low=min_aggregate(col("value")),
    )
    assert collect_rows(aggregated.rows, "near high low") == [
        row[:3] for row in expected
    ]
    assert collect_rows(aggregate(summed=total(col("value"))).rows, "summed") == [
        row[3] for row in expected
    ]


def test_summarize_runs(readings):
    expected = []
    for host in (1, 2, None):
        runs = []
        for row in history(host):
            if (
                runs
                and runs[-1][-1]["value"] == row["value"]
                and row["ts"] - runs[-1][-1]["ts"] <= 2
            ):
                runs[-1].append(row)
            else:
                runs.append([row])
        for previous_run, run, next_run in zip([None, *runs], runs, [*runs[1:], None]):
            if run[0]["value"] is not None:
                adjacent_timestamps = previous_run and at(
                    previous_run[-1]["ts"]
                ), next_run and at(next_run[0]["ts"])
                expected.append(
                    (run[0]["seq"], len(run), at(run[-1]["ts"]), *adjacent_timestamps)
                )
    runs_df = summarize_runs(readings, ["host"], "value", max_gap_s=2, n=count("seq"))
    assert collect_rows(
        runs_df, "first_seq n ended_at preceded_at followed_at", by="first_seq"
    ) == sorted(expected)


def test_as_of_join(readings, frame):
    right_rows = make_rows(seed=2)[:80]

    def get_as_of_value(row: dict) -> float | None:
        candidates = [
            r
            for r in history(row["host"], right_rows)
            if r["ts"] <= row["ts"] and r["value"] is not None
        ]
        return (
            candidates[-1]["value"]
            if candidates and row["ts"] - candidates[-1]["ts"] <= 3
            else None
        )

    joined_df = as_of_join(
        readings.drop("value"),
        frame("readings", right_rows * 2),
        ["host"],
        ["value"],
        max_age_s=3,
    )
    assert collect_rows(joined_df, "value") == [get_as_of_value(row) for row in ROWS]


@pytest.mark.parametrize("include_start", [False, True])
def test_trailing_window_aggregates(readings, include_start):
    def get_window_rows(row: dict) -> list[dict]:
        return [
            other
            for other in history(row["host"])
            if 0 <= row["ts"] - other["ts"] < 11 + include_start
        ]

    aggregates = {
        "high": max_aggregate(col("value")),
        "low": min_aggregate(col("value")),
        "summed": total(col("value")),
    }
    result_df = add_trailing_aggregates(
        readings,
        readings if include_start else None,
        ["host"],
        11,
        include_start,
        **aggregates,
    )
    assert collect_rows(result_df, "high low summed") == [
        compute_expected_aggregates(get_window_rows(row))[1:] for row in ROWS
    ]


def test_capped_running_total_across_slices_and_arrow_batches(readings, setting):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 5)

    def compute_expected_level(row: dict) -> int:
        deltas = (event["value"] or 0 for event in [*earlier(row), row])
        *_, level = itertools.accumulate(
            deltas, lambda acc, delta: min(12, max(-3, acc + delta)), initial=5
        )
        return level

    levels = with_capped_running_total(
        Timeline.of(readings, ["host"], EVENT_ORDER),
        5,
        lo=-3,
        hi=12,
        level=col("value"),
    )
    assert collect_rows(levels.rows, "level") == [
        compute_expected_level(row) for row in ROWS
    ]


def test_histogram_median(frame, sliced):
    rng = random.Random(3)
    values_by_host = {
        host: [rng.randrange(60) / 4 for _ in range(n)]
        for host, n in enumerate((1, 2, 7, 150, 151))
    }
    df = frame(
        "readings",
        [
            {"host": host, "value": value}
            for host in values_by_host
            for value in values_by_host[host]
        ],
    )
    medians_df = histogram_median(histogram(df, ["host"], col("value")), ["host"])
    assert collect_rows(medians_df, "median", by="host") == [
        statistics.median(values) for values in values_by_host.values()
    ]


def get_max_group_size(timeline: Timeline) -> int:
    return (
        timeline.frame.groupBy(*timeline.groups).count().agg(F.max("count")).first()[0]
    )


def test_hot_key_with_identical_timestamps_is_sliced(spark, setting):
    setting(slicing.SLICE_ROWS_SETTING, 1_000)
    df = spark.range(90_000).selectExpr(
        "id AS seq", "if(id % 3 = 0, -1, id) AS host", "timestamp_seconds(0) AS ts"
    )
    assert get_max_group_size(Timeline.of(df, ["host"], EVENT_ORDER)) < 2_500


def test_duplicates_are_removed_before_they_skew_a_task(spark, setting):
    setting(slicing.SLICE_ROWS_SETTING, 1_000)
    df = spark.range(90_000).selectExpr(
        "if(id % 3 = 0, 0, id) AS seq", "1 AS host", "timestamp_seconds(seq) AS ts"
    )
    timeline = Timeline.of(df, ["host"], EVENT_ORDER)
    assert get_max_group_size(timeline) < 2_500
    assert timeline.rows.count() == 60_001


def test_slice_boundary_count_is_capped(spark, setting, monkeypatch):
    setting(slicing.SLICE_ROWS_SETTING, 50)
    monkeypatch.setattr(slicing, "MAX_CUTS", 20)
    boundaries = slicing.Cuts.find(
        spark.range(100_000).selectExpr("1 AS host", "id"), ["host"], ["id"]
    )
    assert 15 <= boundaries.most_per_key <= 25


def test_handles_key_with_max_slice_boundaries(spark, setting):
    setting(slicing.SLICE_ROWS_SETTING, 2)
    df = spark.range(2 * slicing.MAX_CUTS).selectExpr(
        "id AS seq", "1 AS host", "timestamp_seconds(id) AS ts"
    )
    running_counts = Timeline.of(df, ["host"], EVENT_ORDER).through(n=total(lit(1)))
    assert running_counts.rows.where("n = seq + 1").count() == 2 * slicing.MAX_CUTS
    runs_df = summarize_runs(
        df.withColumn("label", expr("seq div 100")), ["host"], "label", n=count("seq")
    )
    assert set(collect_rows(runs_df, "n", by="first_seq")) == {100}
