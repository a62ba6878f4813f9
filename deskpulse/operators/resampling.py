"""Select the latest readings overall, per time window, or forward-filled onto a regular grid."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    max_by,
    sequence,
    timestamp_seconds,
    unix_seconds,
    when,
)

from deskpulse.functions.metrics import POLL_INTERVALS, poll_interval_s
from deskpulse.functions.numbers import finite_or_null
from deskpulse.functions.times import ceil_time, floor_time, plus_seconds
from deskpulse.operators.selection import newest
from deskpulse.sources.schemas import EVENT_ORDER
from deskpulse.sources.tables import finite_readings


def latest_status(readings: DataFrame) -> DataFrame:
    """Return the latest reading per host and metric, with non-finite values set to null. Supports streaming."""
    value = finite_or_null(col("value")).alias("value")
    return newest(
        readings.select("host", "metric", "seq", "ts", value, "state"),
        ["host", "metric"],
    )


def resample_last(
    readings: DataFrame, intervals_s: Mapping[str, int] = POLL_INTERVALS
) -> DataFrame:
    """Return the ``seq`` and ``value`` of the last finite reading in each tumbling window.

    ``intervals_s`` maps each metric to its window size in seconds. Empty windows are omitted.
    """
    return last_per_window(readings, intervals_s).drop("ts")


def last_per_window(
    readings: DataFrame, intervals_s: Mapping[str, int] = POLL_INTERVALS
) -> DataFrame:
    """Resample like ``resample_last``, but keep ``ts`` so the result can be resampled again with other readings."""
    gauges = finite_readings(readings, intervals_s).select(
        "host",
        "metric",
        floor_time("ts", poll_interval_s(intervals_s)).alias("window_start"),
        "seq",
        "value",
        "ts",
    )
    return newest(gauges, ["host", "metric", "window_start"])


def forward_fill_to_grid(
    readings: DataFrame, ttl_s: Mapping[str, int], step_s: int
) -> DataFrame:
    """Forward-fill readings onto a time grid, with one row per host and ``tick`` and one column per metric.

    ``ttl_s`` maps each metric to how many seconds a reading stays valid. Ticks with no valid reading are omitted.
    """
    gauges = finite_readings(readings, ttl_s).select(
        "host", "metric", *EVENT_ORDER, "value"
    )
    # Only the last reading at or before a tick can appear in the output, so drop the others before exploding.
    candidates = newest(
        gauges.withColumn("first", ceil_time("ts", step_s)), ["host", "metric", "first"]
    )
    start = unix_seconds("first")
    end = unix_seconds(plus_seconds("ts", poll_interval_s(ttl_s)))
    filled = candidates.where(start <= end).withColumn(
        "second", explode(sequence(start, end, lit(step_s)))
    )
    return filled.groupBy("host", timestamp_seconds("second").alias("tick")).agg(
        *(
            max_by("value", when(col("metric") == name, col("first"))).alias(name)
            for name in ttl_s
        )
    )
