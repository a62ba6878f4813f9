"""Gauge metrics reported by hosts, and their polling intervals."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import col

from deskpulse.functions.lookups import lookup

HEALTH_METRICS = ("cpu", "memory", "temperature", "disk_free")
BATTERY_METRICS = ("battery", "battery_pack")

# Polling intervals in seconds. Volume is only reported in bursts, so it isn't a periodic metric.
PERIODIC_POLL_INTERVALS = {
    "cpu": 20,
    "memory": 20,
    "temperature": 30,
    "battery": 30,
    "battery_pack": 30,
    "disk_free": 300,
}
POLL_INTERVALS = {**PERIODIC_POLL_INTERVALS, "volume": 1}

# A reading is considered stale after this many polling intervals.
STALE_AFTER_POLLS = 3


def poll_interval_s(intervals: Mapping[str, int] = POLL_INTERVALS) -> Column:
    """Return the polling interval of a reading's metric in seconds, or null if it isn't in ``intervals``."""
    return lookup(col("metric"), intervals).cast("bigint")
