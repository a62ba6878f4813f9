"""Battery jobs: status from each of the three probes, and wear from the readings."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, struct, try_divide, when

from deskpulse.functions.metrics import BATTERY_METRICS
from deskpulse.functions.scales import (
    BATTERY_LEVEL_CUTS,
    BATTERY_TENS_CUTS,
    band_by_cuts,
    fifths_band,
)
from deskpulse.functions.severity import POLICIES
from deskpulse.functions.times import HOUR, seconds_between, is_within_seconds
from deskpulse.operators import batteries
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.episodes import MAX_GAP_S
from deskpulse.operators.inventory import UNKNOWN, with_inventory
from deskpulse.operators.runs import summarize_runs
from deskpulse.operators.timeline import Timeline
from deskpulse.parsers import battery
from deskpulse.parsers.devices import parse_power_profiles
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.sinks import append_by_day
from deskpulse.sources.storage import materialize
from deskpulse.sources.tables import read_captures, read_gauges, read_table


def battery_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the output of all three battery probes into one row per capture and battery."""
    return battery.battery_readings(read_table(spark, data_dir, "captures")).distinct()


def battery_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each battery capture, from any probe, into a single charge, state and remaining time."""
    return batteries.battery_rollup(
        battery.battery_readings(read_table(spark, data_dir, "captures"))
    )


def battery_pack_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Write the combined charge, state and remaining time of all batteries in every ``acpi`` capture.

    A nearly empty pack is flagged as urgent even while charging.
    """
    packs = batteries.battery_rollup(
        battery.parse_acpi_batteries(read_captures(spark, data_dir, since))
    )
    pct = col("pct")
    status = packs.select(
        *MESSAGE_KEYS,
        "n_batteries",
        pct,
        "state",
        "remaining_s",
        band_by_cuts(pct, BATTERY_TENS_CUTS).alias("band"),
        POLICIES["battery_pack"].urgent(pct).alias("urgent"),
        "error",
    )
    return append_by_day(status, output_dir, "battery_pack_status")


def battery_single_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Write charge and state for every ``upower`` capture. Only a discharging battery raises alerts."""
    policy = POLICIES["battery"]
    pct = col("pct")
    state = col("state")
    status = battery.parse_upower_battery(read_captures(spark, data_dir, since)).select(
        *MESSAGE_KEYS,
        pct,
        state,
        band_by_cuts(pct, BATTERY_LEVEL_CUTS).alias("band"),
        policy.severity(pct, state).alias("severity"),
        policy.urgent(pct, state).alias("urgent"),
        "error",
    )
    return append_by_day(status, output_dir, "battery_single_status")


def battery_gauge_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None
) -> DataFrame:
    """Write charge, state and display band (in 20% steps) for every sysfs battery capture."""
    status = battery.parse_sysfs_battery(read_captures(spark, data_dir, since)).select(
        *MESSAGE_KEYS, "pct", "state", fifths_band(col("pct")).alias("band"), "error"
    )
    return append_by_day(status, output_dir, "battery_gauge_status")


def battery_discharge_runs(
    spark: SparkSession, data_dir: str, *, min_length_s: int = 300
) -> DataFrame:
    """Return continuous discharge runs with their drain in percentage points per hour; worn batteries drain fast."""
    readings = read_gauges(spark, data_dir, BATTERY_METRICS).select(
        *SERIES_KEYS,
        *EVENT_ORDER,
        struct(*EVENT_ORDER, "value").alias("charge"),
        _is_discharging(),
    )
    runs = summarize_runs(
        readings,
        SERIES_KEYS,
        "draining",
        MAX_GAP_S,
        start_pct=F.min("charge")["value"],
        end_pct=F.max("charge")["value"],
        n_readings=count("seq"),
    ).drop("draining", "preceded_at", "followed_at")
    duration_s = seconds_between("started_at", "ended_at")
    drain_per_hour = try_divide(col("start_pct") - col("end_pct"), duration_s / HOUR)
    return runs.where(duration_s >= min_length_s).withColumn(
        "drain_per_hour", drain_per_hour
    )


def drain_by_power_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute battery drain per hour by hardware model and power profile.

    Each interval between consecutive discharging readings is attributed to the profile active at its start.
    """
    readings = read_gauges(spark, data_dir, BATTERY_METRICS).select(
        *SERIES_KEYS, *EVENT_ORDER, "value", _is_discharging()
    )
    discharge_intervals = (
        Timeline.with_previous(readings, SERIES_KEYS, EVENT_ORDER, "value", "draining")
        .rows.where(col("draining") & col("previous.draining"))
        .where(
            (col("previous.ts") < col("ts"))
            & is_within_seconds("previous.ts", "ts", MAX_GAP_S)
        )
        .select(
            "seq",
            "host",
            col("previous.ts").alias("ts"),
            seconds_between("previous.ts", "ts").alias("seconds"),
            (col("previous.value") - col("value")).alias("drained"),
        )
    )
    profiles = parse_power_profiles(read_table(spark, data_dir, "captures"))
    host_profile_totals = (
        as_of_join(materialize(discharge_intervals), profiles, ["host"], ["profile"])
        .groupBy("host", coalesce("profile", lit(UNKNOWN)).alias("profile"))
        .agg(F.sum("seconds").alias("seconds"), F.sum("drained").alias("drained"))
    )
    hours = F.sum("seconds") / HOUR
    return (
        with_inventory(
            host_profile_totals, read_table(spark, data_dir, "hosts"), "model"
        )
        .groupBy("model", "profile")
        .agg(
            count("*").alias("n_hosts"),
            hours.alias("hours"),
            (F.sum("drained") / hours).alias("drain_per_hour"),
        )
    )


def _is_discharging() -> Column:
    """Return the ``draining`` flag: true if the battery is discharging, otherwise null."""
    return when(col("state") == "discharging", True).alias("draining")
