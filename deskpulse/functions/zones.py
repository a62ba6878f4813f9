"""Helpers for host-reported time zones, which may be missing or invalid."""

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import array_contains, lit, split, unix_seconds, when

from deskpulse.functions.lookups import lookup
from deskpulse.functions.times import MINUTE, floor_time

# IANA names missing from the JVM's zone list, mapped to supported equivalents.
_ZONE_ALIASES = {
    "EST": "Etc/GMT+5",
    "MST": "Etc/GMT+7",
    "HST": "Etc/GMT+10",
    "ROC": "Asia/Taipei",
}

# Since 1980, every zone's UTC offset has been a multiple of 15 minutes.
_EPOCH_SECONDS_1980 = 315_532_800


def timezone_or_utc(spark: SparkSession, zone_name: Column) -> Column:
    """Resolve an exact IANA zone name, falling back to UTC. Spark itself would also accept ``PST`` or ``+02``."""
    jvm = spark._jvm
    jvm_zones = jvm.java.lang.String.join(
        " ", jvm.java.time.ZoneId.getAvailableZoneIds()
    ).split()
    iana_zones = sorted(zone for zone in jvm_zones if not zone.startswith("SystemV/"))
    is_iana = array_contains(split(lit(" ".join(iana_zones)), " "), zone_name)
    return when(is_iana, zone_name).otherwise(lookup(zone_name, _ZONE_ALIASES, "UTC"))


def local_hour_bucket(ts: Column | str) -> Column:
    """Round a timestamp down to a bucket that preserves its local hour in every time zone.

    Grouping by this bucket pre-aggregates readings before their time zone is known.
    """
    return floor_time(
        ts, when(unix_seconds(ts) >= _EPOCH_SECONDS_1980, 15 * MINUTE).otherwise(1)
    )
