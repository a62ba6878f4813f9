"""UTC timestamp arithmetic with microsecond precision, independent of the session time zone."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    date_from_unix_date,
    element_at,
    floor,
    format_string,
    lit,
    pmod,
    timestamp_micros,
    timestamp_seconds,
    unix_date,
    unix_micros,
    unix_seconds,
    when,
)

MICROS = 1_000_000
MINUTE = 60
HOUR = 3_600
DAY = 86_400

# Short weekday names, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def micros_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of microseconds from ``start`` to ``end``."""
    return unix_micros(end) - unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the number of seconds from ``start`` to ``end``, including the fractional part."""
    return micros_between(start, end) / MICROS


def is_within_seconds(start: str, end: str, seconds: int) -> Column:
    """Return whether both timestamps are non-null and ``end`` is at most ``seconds`` after ``start``."""
    return (micros_between(start, end) <= seconds * MICROS).eqNullSafe(True)


def plus_seconds(ts: Column | str, seconds: Column | int) -> Column:
    """Add an integer number of seconds to a timestamp."""
    return timestamp_micros(unix_micros(ts) + lit(seconds).cast("bigint") * MICROS)


def floor_time(ts: Column | str, window_s: Column | int) -> Column:
    """Round a timestamp down to the start of its epoch-aligned window."""
    seconds = unix_seconds(ts)
    return timestamp_seconds(seconds - pmod(seconds, lit(window_s)))


def ceil_time(ts: Column | str, window_s: int) -> Column:
    """Return the first epoch-aligned window boundary at or after the timestamp."""
    micros = unix_micros(ts)
    return timestamp_micros(micros + pmod(-micros, lit(window_s * MICROS)))


def utc_day(ts: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(ts) / DAY).cast("int"))


def midnight(day: Column | date) -> Column:
    """Return the timestamp at the start of a UTC date."""
    return timestamp_seconds(unix_date(lit(day)).cast("bigint") * DAY)


def utc_weekday(ts: Column | str) -> Column:
    """Return the ISO weekday in UTC, from 1 (Monday) to 7 (Sunday)."""
    return F.weekday(utc_day(ts)) + 1


def utc_hour(ts: Column | str) -> Column:
    """Return the UTC hour of the day, from 0 to 23."""
    return (pmod(unix_seconds(ts), lit(DAY)) / HOUR).cast("int")


def format_weekday_time(ts: Column) -> Column:
    """Format a timestamp as ``Fri_14:05`` in UTC, with a space-padded hour."""
    weekday = element_at(lit(list(WEEKDAYS)), utc_weekday(ts))
    minute = (pmod(unix_seconds(ts), lit(HOUR)) / MINUTE).cast("int")
    return when(
        ts.isNotNull(), format_string("%s_%2d:%02d", weekday, utc_hour(ts), minute)
    )
