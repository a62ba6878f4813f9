"""Alerting jobs: classify readings by severity and group alerts over time and across hosts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    when,
)

from deskpulse.functions.lookups import lookup
from deskpulse.functions.metrics import HEALTH_METRICS
from deskpulse.functions.severity import (
    CRITICAL,
    OK,
    POLICIES,
    is_critical,
    reading_severity,
    rising_policy,
)
from deskpulse.functions.times import floor_time, plus_seconds
from deskpulse.operators import grading
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.episodes import MAX_GAP_S, find_critical_episodes
from deskpulse.operators.intervals import with_chain_start
from deskpulse.operators.inventory import inner_join_inventory
from deskpulse.operators.selection import get_first_match
from deskpulse.operators.settings import (
    OVERRIDE_ORDER,
    SETTINGS,
    parse_numeric_value,
    filter_overrides_with_value,
)
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.operators.timeline import Timeline, nearest
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.storage import materialize
from deskpulse.sources.tables import read_gauges, read_table

# Settings that hold the warning and critical thresholds of each adjustable metric.
THRESHOLD_SETTINGS = {
    "warn_at": {"cpu": "cpu_warn", "temperature": "temp_warn"},
    "crit_at": {"cpu": "cpu_crit", "temperature": "temp_crit"},
}
ADJUSTABLE_METRICS = ("cpu", "temperature")


def threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the severity and urgency of every reading using the fleet's standard policies."""
    return grading.threshold_alerts(
        deduplicate_messages(
            read_table(spark, data_dir, "readings").drop("received_at")
        )
    )


def band_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the band of every reading on each display scale of its metric."""
    readings = read_table(spark, data_dir, "readings")
    bands = read_table(spark, data_dir, "metric_bands")
    return grading.band_lookup(readings, bands)


def first_critical_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first critical reading for each host and metric."""
    readings = read_gauges(spark, data_dir, POLICIES).select(
        *SERIES_KEYS, "seq", "ts", "value", "state"
    )
    return get_first_match(readings, SERIES_KEYS, EVENT_ORDER, is_critical())


def alert_episodes(
    spark: SparkSession, data_dir: str, *, max_gap_s: int = MAX_GAP_S
) -> DataFrame:
    """Group consecutive critical readings into episodes, with the worst value and whether the host recovered."""
    return find_critical_episodes(
        read_gauges(spark, data_dir, HEALTH_METRICS), max_gap_s=max_gap_s
    )


def alert_flapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often alerts fire for each host and metric, with and without hysteresis.

    The plain alert is active while readings are critical. The damped alert fires with it but stays
    active until a reading is OK again, so a value oscillating around the threshold pages only once.
    """
    readings = read_gauges(spark, data_dir, ADJUSTABLE_METRICS)
    severity = reading_severity(
        {metric: POLICIES[metric] for metric in ADJUSTABLE_METRICS}
    )
    critical = col("severity") == CRITICAL
    ok = col("severity") == OK
    severities = readings.select(*SERIES_KEYS, *EVENT_ORDER, severity.alias("severity"))
    states = Timeline.of(severities, SERIES_KEYS, EVENT_ORDER).before(
        plain=nearest(critical), damped=nearest(when(critical | ok, critical))
    )
    plain_was_active, damped_was_active = (
        col(alert_col).eqNullSafe(True) for alert_col in ("plain", "damped")
    )
    damped_alert_count = count_if(critical & ~damped_was_active)
    return states.rows.groupBy(*SERIES_KEYS).agg(
        count("*").alias("n_readings"),
        count_if(critical & ~plain_was_active).alias("plain_raises"),
        damped_alert_count.alias("damped_raises"),
        (damped_alert_count > count_if(ok & damped_was_active)).alias("damped_on"),
    )


def custom_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return warning and critical readings using each host's own thresholds as of the reading time."""
    setting_name = col("name")
    metric_by_setting = {
        setting: metric
        for by_metric in THRESHOLD_SETTINGS.values()
        for metric, setting in by_metric.items()
    }
    override_value = parse_numeric_value()
    overrides = filter_overrides_with_value(
        read_table(spark, data_dir, "host_settings"),
        {key: SETTINGS[key] for key in metric_by_setting},
    )
    threshold_changes = overrides.select(
        "host",
        lookup(setting_name, metric_by_setting).alias("metric"),
        col("set_at").alias("ts"),
        col("setting_id").alias("seq"),
        *OVERRIDE_ORDER,
        *(
            when(setting_name.isin(*by_metric.values()), override_value).alias(
                threshold
            )
            for threshold, by_metric in THRESHOLD_SETTINGS.items()
        ),
    )

    def coalesce_with_default(threshold: str) -> Column:
        defaults = {
            metric: float(SETTINGS[setting].default)
            for metric, setting in THRESHOLD_SETTINGS[threshold].items()
        }
        return coalesce(threshold, lookup(col("metric"), defaults))

    readings = read_gauges(spark, data_dir, ADJUSTABLE_METRICS).select(
        *MESSAGE_KEYS, "metric", "value"
    )
    return (
        as_of_join(
            readings,
            threshold_changes,
            SERIES_KEYS,
            list(THRESHOLD_SETTINGS),
            rank=OVERRIDE_ORDER,
        )
        .withColumns(
            {
                threshold: coalesce_with_default(threshold)
                for threshold in THRESHOLD_SETTINGS
            }
        )
        .withColumn(
            "severity",
            rising_policy(col("warn_at"), col("crit_at")).severity(col("value")),
        )
        .where(col("severity") != OK)
    )


def site_incidents(
    spark: SparkSession, data_dir: str, *, window_s: int = 300
) -> DataFrame:
    """Detect incidents in which multiple hosts at a site were critical at the same time.

    A time window qualifies if at least two hosts, and at least a third of the reporting hosts, have
    a critical reading in it. Adjacent qualifying windows are merged into one incident.
    """
    host_windows = (
        read_gauges(spark, data_dir, HEALTH_METRICS)
        .groupBy("host", floor_time("ts", window_s).alias("started_at"))
        .agg(bool_or(is_critical()).alias("critical"))
    )
    host_windows = materialize(
        inner_join_inventory(host_windows, read_table(spark, data_dir, "hosts"), "site")
    )
    n_critical = col("n_critical")
    incident_windows = (
        host_windows.groupBy("site", "started_at")
        .agg(count_if("critical").alias("n_critical"), count("*").alias("n_reporting"))
        .where((n_critical >= 2) & (3 * n_critical >= col("n_reporting")))
        .withColumn("ended_at", plus_seconds("started_at", window_s))
    )
    return (
        host_windows.where("critical")
        .join(
            with_chain_start(incident_windows, ["site"], max_gap_us=0),
            ["site", "started_at"],
        )
        .groupBy("site", col("chain_start").alias("started_at"))
        .agg(
            F.max("ended_at").alias("ended_at"),
            count_distinct("host").alias("n_hosts"),
            F.max(n_critical).alias("peak_hosts"),
        )
    )
