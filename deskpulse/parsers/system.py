"""Parsers for the CPU, memory, disk and temperature probes."""

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    coalesce,
    col,
    get,
    inline,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    struct,
    when,
)

from deskpulse.functions.numbers import is_finite
from deskpulse.functions.text import (
    MULTILINE_FLAGS,
    extract_number,
    fields,
    last_item,
    parse_percent,
)
from deskpulse.parsers.captures import build_result_columns, filter_by_source
from deskpulse.sources.schemas import MESSAGE_KEYS

# Patterns that locate the measurement in each probe's output.
CPU_IDLE_PATTERN = MULTILINE_FLAGS + r"[ \t]([0-9]+\.[0-9]+)[ \t\r\x00]?$"
PATH_LINE_PATTERN = MULTILINE_FLAGS + r"^[^/\n]*/.*"
FIRST_SENSOR_PATTERN = (
    MULTILINE_FLAGS + r"^[ \t]+temp1_input:[ \t]+([+-]?[0-9]+\.[0-9])"
)

# For each kind of memory, the meminfo key for its total and the keys summed to get free memory.
MEMORY_KEYS = {
    "mem": ("MemTotal", ("MemFree", "Buffers", "Cached")),
    "swap": ("SwapTotal", ("SwapFree",)),
}
KIB_PER_GIB = 1024**2


def cpu_usage(captures: DataFrame) -> DataFrame:
    """Compute ``usage_pct`` for each ``mpstat`` capture as 100 minus the first idle percentage."""
    idle_pct = col("idle")
    return (
        filter_by_source(captures, "mpstat")
        .withColumn("idle", extract_number("payload", CPU_IDLE_PATTERN, "double"))
        .select(
            *MESSAGE_KEYS,
            *build_result_columns(
                is_finite(idle_pct),
                "no line ends in an idle percentage",
                usage_pct=100 - idle_pct,
            ),
        )
    )


def parse_disk_usage(captures: DataFrame, mount: str | None = None) -> DataFrame:
    """Parse ``available``, ``used_pct`` and ``free_pct`` from each ``df`` capture.

    Values come from the line for ``mount`` if given, otherwise from the first line containing a path.
    """
    line_pattern = (
        PATH_LINE_PATTERN
        if mount is None
        else MULTILINE_FLAGS + rf"^.*[ \t]{re.escape(mount)}$"
    )
    used_pct = col("used")
    return (
        filter_by_source(captures, "df")
        .withColumn("fields", fields(regexp_extract("payload", line_pattern, 0)))
        .withColumn("used", parse_percent(get("fields", 4)))
        .select(
            *MESSAGE_KEYS,
            *build_result_columns(
                used_pct.isNotNull(),
                "no file system with a use percentage",
                available=get("fields", 3),
                used_pct=used_pct,
                free_pct=100 - used_pct,
            ),
        )
    )


def parse_sensor_temperature(captures: DataFrame, chip: str | None = None) -> DataFrame:
    """Parse ``celsius``, truncated to one decimal, and its string form ``as_written`` from each ``sensors`` capture.

    If ``chip`` is given, only the first section whose heading starts with that name is parsed.
    """
    sensor_output = col("payload")
    if chip is not None:
        sensor_output = regexp_extract(
            sensor_output, MULTILINE_FLAGS + rf"(?s)^{re.escape(chip)}.*?(?:\n\n|\z)", 0
        )
    celsius_text = col("figure")
    celsius = celsius_text.try_cast("double")
    return (
        filter_by_source(captures, "sensors")
        .withColumn(
            "figure",
            ltrim(regexp_extract(sensor_output, FIRST_SENSOR_PATTERN, 1), lit("+")),
        )
        .select(
            *MESSAGE_KEYS,
            *build_result_columns(
                is_finite(celsius),
                "no temperature input",
                celsius=celsius,
                as_written=celsius_text,
            ),
        )
    )


def memory_usage(
    captures: DataFrame, kinds: tuple[str, ...] = tuple(MEMORY_KEYS)
) -> DataFrame:
    """Compute total, used and free GiB and ``used_pct`` for each ``meminfo`` capture, one row per ``kind``.

    Buffers and page cache count as free. A host without swap reports 0% swap usage.
    """

    def build_memory_stats(kind: str) -> Column:
        total_key, free_keys = MEMORY_KEYS[kind]
        free_kib = sum(
            (coalesce(_extract_kib(key), lit(0.0)) for key in free_keys), lit(0.0)
        )
        return struct(
            lit(kind).alias("kind"),
            _extract_kib(total_key).alias("total"),
            free_kib.alias("free"),
        )

    total, free = col("total"), col("free")
    return (
        filter_by_source(captures, "meminfo")
        .select(
            *MESSAGE_KEYS, "payload", inline(array(*map(build_memory_stats, kinds)))
        )
        .select(
            *MESSAGE_KEYS,
            "kind",
            *build_result_columns(
                total.isNotNull(),
                "no total",
                total_gib=total / KIB_PER_GIB,
                used_gib=(total - free) / KIB_PER_GIB,
                free_gib=free / KIB_PER_GIB,
                used_pct=when(total > 0, 100 * (total - free) / total).otherwise(0.0),
            ),
        )
    )


def _extract_kib(key: str) -> Column:
    """Extract the last well-formed KiB value for ``key``. A double represents any realistic size exactly."""
    pattern = MULTILINE_FLAGS + rf"^[ \t]*{key}:[ \t]+([0-9]+)(?:[ \t]|$)"
    matches = regexp_extract_all("payload", lit(pattern), 1).try_cast("array<bigint>")
    return last_item(array_compact(matches)).cast("double")
