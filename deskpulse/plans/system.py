"""CPU, memory, disk and temperature jobs. A capture that fails to parse yields nulls and an ``error``."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, struct

from deskpulse.functions import severity
from deskpulse.functions.display import FORMATS, PERCENT
from deskpulse.functions.scales import TEMPERATURE_CUTS, band_by_cuts
from deskpulse.functions.times import utc_day
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.settings import OVERRIDE_ORDER, parse_numeric_value
from deskpulse.parsers import system
from deskpulse.parsers.captures import drop_parse_errors
from deskpulse.sources.schemas import MESSAGE_KEYS
from deskpulse.sources.sinks import append_by_day
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_captures, read_table
from deskpulse.sources.versioned import publish, publish_days


def cpu_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CPU usage for each capture, without severity."""
    return system.cpu_usage(read_table(spark, data_dir, "captures")).distinct()


def memory_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return memory and swap usage for each capture, without severity."""
    return system.memory_usage(read_table(spark, data_dir, "captures")).distinct()


def disk_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return used and free disk space for each capture, without severity."""
    return system.parse_disk_usage(read_table(spark, data_dir, "captures")).distinct()


def sensor_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first sensor's temperature for each capture, without severity."""
    return (
        system.parse_sensor_temperature(read_table(spark, data_dir, "captures"))
        .drop("as_written")
        .distinct()
    )


def cpu_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warning: float = severity.CPU_WARNING,
    critical: float = severity.CPU_CRITICAL,
    decimals: int = 0,
    since: date | None = None,
) -> DataFrame:
    """Write CPU usage with severity, urgency and status text for each capture.

    Severity is computed before rounding for display, so 79.6 shows as 80% but isn't critical.
    """
    policy = severity.rising_policy(warning, critical)
    usage = col("usage_pct")
    status = system.cpu_usage(read_captures(spark, data_dir, since)).select(
        *MESSAGE_KEYS,
        usage,
        policy.severity(usage).alias("severity"),
        policy.urgent(usage).alias("urgent"),
        replace(FORMATS["cpu"], decimals=decimals).render(usage).alias("full_text"),
        "error",
    )
    return append_by_day(
        status,
        output_dir,
        "cpu_status",
        warning=warning,
        critical=critical,
        decimals=decimals,
    )


def memory_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write memory and swap usage with severity and status text, two rows per capture."""
    used_pct = col("used_pct")
    status = system.memory_usage(read_captures(spark, data_dir, since)).select(
        "seq",
        "kind",
        "host",
        "ts",
        "total_gib",
        "used_gib",
        "free_gib",
        used_pct,
        severity.POLICIES["memory"].severity(used_pct).alias("severity"),
        PERCENT.render(used_pct).alias("full_text"),
        "error",
    )
    return append_by_day(status, output_dir, "memory_status", key=("seq", "kind"))


def disk_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    low_pct: float = severity.DISK_LOW,
    mount: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write available disk space for each capture, marked critical when less than ``low_pct`` is free."""
    status = system.parse_disk_usage(
        read_captures(spark, data_dir, since), mount
    ).select(
        *MESSAGE_KEYS,
        "available",
        "used_pct",
        "free_pct",
        severity.low_space_policy(low_pct).severity(col("free_pct")).alias("severity"),
        "error",
    )
    return append_by_day(
        status, output_dir, "disk_status", low_pct=low_pct, mount=mount
    )


def disk_limit_alerts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the severity of each capture's free disk space, using its host's limit as of the capture time.

    The result is written to the daily table ``alerts``. Captures that fail to parse are written to
    ``unreadable``, and non-numeric limits to ``unusable_limits``.
    """
    folder = get_job_folder(spark, output_dir, "disk_limit_alerts")
    usage = materialize(
        system.parse_disk_usage(read_table(spark, data_dir, "captures"))
    )
    overrides = read_table(spark, data_dir, "host_settings").where(
        col("name") == "disk_low"
    )
    publish(
        usage.dropna(subset="error").select(*MESSAGE_KEYS, "error").distinct(),
        folder / "unreadable",
    )
    publish(overrides.where(parse_numeric_value().isNull()), folder / "unusable_limits")

    limits = overrides.where(parse_numeric_value().isNotNull()).withColumns(
        {
            "ts": col("set_at"),
            "seq": col("setting_id"),
            "own": struct(parse_numeric_value().alias("limit_pct"), "setting_id"),
        }
    )
    limit = coalesce("own.limit_pct", lit(float(severity.DISK_LOW)))
    alerts = as_of_join(
        drop_parse_errors(usage), limits, ["host"], ["own"], rank=OVERRIDE_ORDER
    ).select(
        *MESSAGE_KEYS,
        "available",
        "free_pct",
        limit.alias("limit_pct"),
        "own.setting_id",
        severity.low_space_policy(limit).severity(col("free_pct")).alias("severity"),
    )
    return publish_days(
        alerts.withColumn("day", utc_day("ts")), folder / "alerts"
    ).drop("day")


def temperature_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    warning: float = severity.TEMPERATURE_WARNING,
    critical: float = severity.TEMPERATURE_CRITICAL,
    chip: str | None = None,
    since: date | None = None,
) -> DataFrame:
    """Write the temperature with display band, severity, urgency and status text for each capture."""
    policy = severity.rising_policy(warning, critical)
    celsius = col("celsius")
    status = system.parse_sensor_temperature(
        read_captures(spark, data_dir, since), chip
    ).select(
        *MESSAGE_KEYS,
        celsius,
        band_by_cuts(celsius, TEMPERATURE_CUTS).alias("band"),
        policy.severity(celsius).alias("severity"),
        policy.urgent(celsius).alias("urgent"),
        concat("as_written", lit(FORMATS["temperature"].suffix)).alias("full_text"),
        "error",
    )
    return append_by_day(
        status,
        output_dir,
        "temperature_status",
        warning=warning,
        critical=critical,
        chip=chip,
    )
