"""Combine the output of the polled probes into one readings table."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from deskpulse.operators.batteries import battery_rollup
from deskpulse.parsers.battery import parse_acpi_batteries
from deskpulse.parsers.system import (
    cpu_usage,
    parse_disk_usage,
    memory_usage,
    parse_sensor_temperature,
)
from deskpulse.sources.schemas import MESSAGE_KEYS

POLLED_SOURCES = ("mpstat", "meminfo", "df", "sensors", "acpi")


def parse_capture_readings(captures: DataFrame) -> DataFrame:
    """Parse polled probe captures into deduplicated rows of ``metric``, ``value``, ``state`` and ``error``."""

    def to_readings(
        parsed: DataFrame, metric: str, value_col: str, state: Column | None = None
    ) -> DataFrame:
        return parsed.select(
            *MESSAGE_KEYS,
            lit(metric).alias("metric"),
            col(value_col).cast("double").alias("value"),
            lit(state).cast("string").alias("state"),
            "error",
        )

    gauge_readings = [
        to_readings(cpu_usage(captures), "cpu", "usage_pct"),
        to_readings(memory_usage(captures, kinds=("mem",)), "memory", "used_pct"),
        to_readings(parse_disk_usage(captures), "disk_free", "free_pct"),
        to_readings(parse_sensor_temperature(captures), "temperature", "celsius"),
    ]
    battery_readings = to_readings(
        battery_rollup(parse_acpi_batteries(captures)),
        "battery_pack",
        "pct",
        col("state"),
    )
    return (
        reduce(DataFrame.unionByName, gauge_readings)
        .distinct()
        .unionByName(battery_readings)
    )
