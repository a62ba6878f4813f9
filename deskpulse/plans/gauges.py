"""Time-series jobs over the gauge readings."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    date_add,
    from_utc_timestamp,
    least,
    lit,
    stack,
)

from deskpulse.functions.metrics import (
    POLL_INTERVALS,
    HEALTH_METRICS,
    STALE_AFTER_POLLS,
    PERIODIC_POLL_INTERVALS,
    poll_interval_s,
)
from deskpulse.functions.scales import TEMPERATURE_CUTS, band_by_cuts
from deskpulse.functions.severity import CPU_CRITICAL
from deskpulse.functions.times import (
    MICROS,
    MINUTE,
    micros_between,
    midnight,
    utc_day,
    utc_hour,
    utc_weekday,
)
from deskpulse.functions.zones import timezone_or_utc, local_hour_bucket
from deskpulse.operators import resampling
from deskpulse.operators.inventory import with_inventory
from deskpulse.operators.spans import add_trailing_aggregates
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.operators.timeline import Timeline, max_aggregate, min_aggregate, total
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.tables import read_gauges, read_table

# Minimum number of readings for an overload to count as sustained.
SUSTAINED_READINGS = 5


def latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading for each host and metric. A failed probe has a null value."""
    return resampling.latest_status(read_table(spark, data_dir, "readings"))


def resample_last(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last value in each polling interval, including readings too late for the streaming job."""
    return resampling.resample_last(read_table(spark, data_dir, "readings"))


def minute_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the four health gauges onto a one-minute grid, forward-filling each until it is stale."""
    max_age_s = {
        metric: STALE_AFTER_POLLS * POLL_INTERVALS[metric] for metric in HEALTH_METRICS
    }
    grid = resampling.forward_fill_to_grid(
        read_table(spark, data_dir, "readings"), max_age_s, MINUTE
    )
    return grid.withColumnRenamed("tick", "minute_ts")


def polling_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps longer than three polling intervals in each series and count the missed polls."""
    polls = read_table(spark, data_dir, "readings").where(
        col("metric").isin(*PERIODIC_POLL_INTERVALS)
    )
    gap_us = micros_between("previous.ts", "ts")
    interval_us = poll_interval_s(PERIODIC_POLL_INTERVALS) * MICROS
    return (
        Timeline.with_previous(
            polls.select(*SERIES_KEYS, *EVENT_ORDER), SERIES_KEYS, EVENT_ORDER
        )
        .rows.where(gap_us > STALE_AFTER_POLLS * interval_us)
        .select(
            "seq",
            *SERIES_KEYS,
            col("previous.ts").alias("gap_start"),
            col("ts").alias("gap_end"),
            (call_function("div", gap_us, interval_us) - 1).alias("missed_polls"),
        )
    )


def time_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seconds and share of observed time in each temperature band, per host and day.

    A reading is valid until the next one or until it is stale, so frequent polling doesn't bias the result.
    """
    readings = read_gauges(spark, data_dir, ["temperature"])
    banded = readings.select(
        *MESSAGE_KEYS, band_by_cuts(col("value"), TEMPERATURE_CUTS).alias("band")
    )
    duration_us = least(
        micros_between("ts", "next.ts"),
        lit(STALE_AFTER_POLLS * POLL_INTERVALS["temperature"] * MICROS),
    )
    day = utc_day("ts")
    next_day = date_add(utc_day("ts"), 1)
    same_day_us = least(duration_us, micros_between("ts", midnight(next_day)))
    band_durations = (
        Timeline.with_next(banded, ["host"], EVENT_ORDER)
        .rows.where(col("next").isNotNull())
        .select(
            "host",
            "band",
            stack(lit(2), day, same_day_us, next_day, duration_us - same_day_us).alias(
                "day", "us"
            ),
        )
        .where(col("us") > 0)
        .groupBy("host", "day", "band")
        .agg(F.sum("us").alias("us"))
    )
    daily_total_us = F.sum("us").over(Window.partitionBy("host", "day"))
    return band_durations.select(
        "host",
        "day",
        "band",
        (col("us") / MICROS).alias("held_s"),
        (col("us") / daily_total_us).alias("share"),
    )


def rolling_cpu_load(
    spark: SparkSession, data_dir: str, *, span_s: int = 300
) -> DataFrame:
    """Compute mean and peak CPU load over a trailing window at each reading, and flag sustained overload."""
    cpu_readings = read_gauges(spark, data_dir, ["cpu"])
    value = col("value")
    rolling_stats = add_trailing_aggregates(
        cpu_readings.select(*MESSAGE_KEYS, value),
        samples=None,
        keys=["host"],
        span_s=span_s,
        n_readings=total(lit(1)),
        sum_pct=total(value),
        max_pct=max_aggregate(value),
        min_pct=min_aggregate(value),
    )
    n_readings = col("n_readings")
    return rolling_stats.select(
        *MESSAGE_KEYS,
        n_readings,
        (col("sum_pct") / n_readings).alias("mean_pct"),
        "max_pct",
        ((n_readings >= SUSTAINED_READINGS) & (col("min_pct") >= CPU_CRITICAL)).alias(
            "sustained"
        ),
    )


def local_hour_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average CPU load by site, weekday and hour in each host's local time, weighting hosts equally."""
    sum_exprs = [
        F.sum("n_readings").alias("n_readings"),
        F.sum("sum_pct").alias("sum_pct"),
    ]
    bucket_totals = (
        deduplicate_messages(
            read_gauges(spark, data_dir, ["cpu"]).select(*MESSAGE_KEYS, "value")
        )
        .groupBy("host", local_hour_bucket("ts").alias("period"))
        .agg(count("*").alias("n_readings"), F.sum("value").alias("sum_pct"))
    )
    local_ts = from_utc_timestamp("period", timezone_or_utc(spark, col("time_zone")))
    return (
        with_inventory(
            bucket_totals, read_table(spark, data_dir, "hosts"), "site", "time_zone"
        )
        .groupBy(
            "site",
            utc_weekday(local_ts).alias("weekday"),
            utc_hour(local_ts).alias("local_hour"),
            "host",
        )
        .agg(*sum_exprs)
        .groupBy("site", "weekday", "local_hour")
        .agg(
            sum_exprs[0],
            count("*").alias("n_hosts"),
            avg(col("sum_pct") / col("n_readings")).alias("mean_pct"),
        )
    )
