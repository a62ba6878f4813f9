"""Parsers for three battery probes: ``acpi`` reports every battery, ``upower`` and ``sysfs`` report one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    forall,
    get,
    lit,
    lower,
    posexplode_outer,
    regexp_extract,
    struct,
    transform,
    try_add,
    try_multiply,
    when,
)

from deskpulse.functions.lookups import lookup
from deskpulse.functions.text import (
    MULTILINE_FLAGS,
    extract,
    extract_number,
    fields,
    last_item,
    lines,
    null_if_empty,
    trim_whitespace,
    parse_percent,
)
from deskpulse.functions.times import HOUR, MINUTE
from deskpulse.parsers.captures import build_result_columns, filter_by_source
from deskpulse.sources.schemas import MESSAGE_KEYS

# Matches one line of acpi output. Capture groups: state, percentage, and optional hours and minutes remaining.
ACPI_LINE_PATTERN = (
    r"(?s)\ABattery [0-9]+: ([^,]+), ([0-9]+)%(?:, (?:([0-9]+):([0-9]+))?.*)?\z"
)

# State inferred from the AC adapter when the battery reports an unknown state.
STATE_BY_ADAPTER = {"on-line": "charging", "off-line": "discharging"}

NO_BATTERY = -1
BATTERY_COLUMNS = (
    "seq",
    "battery_no",
    "host",
    "ts",
    "source",
    "state",
    "pct",
    "remaining_s",
    "error",
)


def acpi_battery(line: Column) -> Column:
    """Parse an acpi line into a struct of ``state``, ``pct`` and ``remaining_s``. Malformed lines have null ``pct``."""
    hours, minutes = (
        extract_number(line, ACPI_LINE_PATTERN, "bigint", group) for group in (3, 4)
    )
    return struct(
        lower(regexp_extract(line, ACPI_LINE_PATTERN, 1)).alias("state"),
        extract_number(line, ACPI_LINE_PATTERN, "int", group=2).alias("pct"),
        try_add(
            try_multiply(hours, lit(HOUR)), try_multiply(minutes, lit(MINUTE))
        ).alias("remaining_s"),
    )


def parse_acpi_batteries(captures: DataFrame) -> DataFrame:
    """Parse each ``acpi`` capture into one row per battery, numbered from 0.

    A machine without a battery yields one row of nulls, and any malformed line marks the whole
    capture as an error. In both cases ``battery_no`` is -1.
    """
    batteries = transform(array_remove(lines("payload"), ""), acpi_battery)
    is_valid = col("sound")
    return (
        filter_by_source(captures, "acpi")
        .withColumn("listed", batteries)
        .withColumn("sound", forall("listed", lambda battery: battery.pct.isNotNull()))
        .select(
            "*", posexplode_outer(when(is_valid, col("listed"))).alias("at", "battery")
        )
        .select(
            *MESSAGE_KEYS,
            "source",
            coalesce("at", lit(NO_BATTERY)).alias("battery_no"),
            "battery.*",
            *build_result_columns(is_valid, "a line doesn't describe a battery"),
        )
        .select(*BATTERY_COLUMNS)
    )


def parse_upower_battery(captures: DataFrame) -> DataFrame:
    """Parse ``pct`` and ``state`` from each ``upower`` capture, inferring an unknown state from the AC adapter."""

    def extract_property(key: str) -> Column:
        return extract(
            "payload", MULTILINE_FLAGS + rf"^[ \t]*{key}:(?:[ \t]+|$)([^ \t\n]*)"
        )

    adapter_status = last_item(
        fields(regexp_extract("payload", MULTILINE_FLAGS + r"^[ \t]*Adapter.*", 0))
    )
    reported_state = lower(extract_property("state"))
    state = when(
        reported_state == "unknown", lookup(adapter_status, STATE_BY_ADAPTER, "unknown")
    ).otherwise(reported_state)
    return _build_single_battery_rows(
        filter_by_source(captures, "upower"),
        parse_percent(extract_property("percentage")),
        state,
        extract_property("state"),
    )


def parse_sysfs_battery(captures: DataFrame) -> DataFrame:
    """Parse ``pct`` and ``state`` from each ``sysfs`` capture. The percentage may be below 0 or above 100."""
    capacity, status = (
        trim_whitespace(get(lines("payload"), index)) for index in (0, 1)
    )
    pct = extract_number(capacity, r"\A(-?[0-9]+)\z", "int")
    return _build_single_battery_rows(
        filter_by_source(captures, "sysfs"), pct, null_if_empty(lower(status)), status
    )


def battery_readings(captures: DataFrame) -> DataFrame:
    """Union the readings from all three probes into one table with a row per battery."""
    single_battery_df = (
        parse_upower_battery(captures)
        .unionByName(parse_sysfs_battery(captures))
        .drop("reported")
    )
    numbered_df = single_battery_df.withColumn(
        "battery_no", when(col("error").isNull(), 0).otherwise(NO_BATTERY)
    )
    return parse_acpi_batteries(captures).unionByName(
        numbered_df, allowMissingColumns=True
    )


def _build_single_battery_rows(
    captures: DataFrame, pct: Column, state: Column, raw_state: Column
) -> DataFrame:
    """Build the result rows for a single-battery probe. ``raw_state`` is the state exactly as the probe reported it."""
    parsed_df = captures.withColumns({"pct": pct, "state": state})
    pct, state = col("pct"), col("state")
    is_complete = pct.isNotNull() & state.isNotNull()
    result_columns = build_result_columns(
        is_complete, "no charge or no state", pct=pct, state=state, reported=raw_state
    )
    return parsed_df.select(*MESSAGE_KEYS, "source", *result_columns)
