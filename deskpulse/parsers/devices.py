"""Parsers for the VPN client, audio mixers and single-value probes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    get,
    inline_outer,
    lit,
    regexp_extract,
    replace,
    struct,
    when,
)

from deskpulse.functions.documents import parse_array
from deskpulse.functions.lookups import lookup
from deskpulse.functions.text import (
    extract,
    extract_number,
    lines,
    null_if_empty,
    trim_whitespace,
)
from deskpulse.parsers.captures import build_result_columns, filter_by_source
from deskpulse.sources.schemas import MESSAGE_KEYS

# Markers in the VPN client output.
VPN_SPINNER = "\r-\r  \r"
VPN_CONNECTED = "Status: Connected"
VPN_UPDATE_BANNER = "A new version"

# Mixer channel output formats. The amixer pattern captures volume, gain and the on/off switch.
AMIXER_CHANNEL_PATTERN = r"\[([0-9]+)%\] (?:\[(-?[0-9]+\.[0-9]+)dB\] )?\[(on|off)\]"
PACTL_LEVEL_PATTERN = r"([0-9]{1,3})%"
PACTL_MUTED = "Mute: yes"

VPN_UP_STATES = ("connected", "connected_update_pending")
MIXERS = ("amixer", "pactl")
SINGLE_VALUE_SOURCES = ("brightness", "power_profile", "layout")
POWER_PROFILES = ("performance", "balanced", "power-saver")


def parse_vpn_states(captures: DataFrame) -> DataFrame:
    """Parse the ``state`` of each ``vpn`` capture; null if the payload is null.

    The state is ``connected``, ``connected_update_pending``, ``disconnected``, or ``error`` when the
    first output line contains a path, as the client's failure messages do.
    """
    return filter_by_source(captures, "vpn").select(
        *MESSAGE_KEYS, _parse_vpn_state().alias("state")
    )


def parse_audio_levels(captures: DataFrame) -> DataFrame:
    """Parse ``volume_pct``, ``gain_db`` and ``muted`` from the first channel in each mixer capture."""
    volume = col("volume")
    return (
        filter_by_source(captures, *MIXERS)
        .withColumn("volume", _parse_volume())
        .select(
            *MESSAGE_KEYS,
            "source",
            *build_result_columns(
                volume.isNotNull(),
                "no channel with a volume",
                volume_pct=volume,
                gain_db=_extract_gain_text().try_cast("double"),
                muted=_is_muted(),
            ),
        )
    )


def parse_single_values(captures: DataFrame, *sources: str) -> DataFrame:
    """Return ``attribute`` (the source) and trimmed ``value`` for each non-blank capture from ``sources``."""
    values = filter_by_source(captures, *sources).select(
        *MESSAGE_KEYS,
        col("source").alias("attribute"),
        trim_whitespace("payload").alias("value"),
    )
    return values.where(col("value") != "")


def parse_power_profiles(captures: DataFrame) -> DataFrame:
    """Parse the ``profile`` of each ``power_profile`` capture, dropping unrecognized profiles."""
    valid_profiles = parse_single_values(captures, "power_profile").where(
        col("value").isin(*POWER_PROFILES)
    )
    return valid_profiles.select(*MESSAGE_KEYS, col("value").alias("profile"))


def device_state(captures: DataFrame) -> DataFrame:
    """Parse VPN, mixer and single-value captures into ``attribute`` and string ``value`` rows in one scan.

    A capture that yields no attributes produces one row with the attribute ``error`` and a null value.
    """
    source, volume = col("source"), col("volume")

    def build_entry(attribute: Column | str, value: Column | None) -> Column:
        return struct(
            lit(attribute).alias("attribute"), lit(value).cast("string").alias("value")
        )

    audio_entries = array(
        build_entry("volume_pct", volume),
        build_entry("gain_db", _extract_gain_text()),
        build_entry("muted", _is_muted()),
    )
    entries = (
        when(source == "vpn", array(build_entry("vpn", _parse_vpn_state())))
        .when(
            source.isin(*SINGLE_VALUE_SOURCES),
            array(build_entry(source, null_if_empty(trim_whitespace("payload")))),
        )
        .when(volume.isNotNull(), audio_entries)
    )
    return (
        filter_by_source(captures, "vpn", *MIXERS, *SINGLE_VALUE_SOURCES)
        .withColumn("volume", _parse_volume())
        .select(
            *MESSAGE_KEYS,
            inline_outer(F.filter(entries, lambda entry: entry.value.isNotNull())),
        )
        .select(
            "seq",
            coalesce("attribute", lit("error")).alias("attribute"),
            "host",
            "ts",
            "value",
        )
    )


def parse_workspace_numbers(captures: DataFrame) -> DataFrame:
    """Parse the workspace numbers in each ``workspaces`` capture into the array column ``used``."""
    workspaces = col("listing")
    return (
        filter_by_source(captures, "workspaces")
        .withColumn("listing", parse_array(col("payload"), "num bigint"))
        .select(
            *MESSAGE_KEYS,
            *build_result_columns(
                workspaces.isNotNull(), "not a JSON array", used=workspaces.num
            ),
        )
    )


def _parse_vpn_state() -> Column:
    output_lines = lines(replace("payload", lit(VPN_SPINNER)))
    first_line = get(output_lines, 0)
    second_line = get(output_lines, 1)
    has_banner = first_line.startswith(VPN_UPDATE_BANNER)
    return (
        when(first_line == VPN_CONNECTED, "connected")
        .when(has_banner & (second_line == VPN_CONNECTED), "connected_update_pending")
        .when(~has_banner & first_line.rlike(r"[/\\]"), "error")
        .when(col("payload").isNotNull(), "disconnected")
    )


def _select_by_mixer(amixer_value: Column, pactl_value: Column | None) -> Column:
    return lookup(col("source"), {"amixer": amixer_value, "pactl": pactl_value})


def _parse_volume() -> Column:
    return _select_by_mixer(
        extract_number("payload", AMIXER_CHANNEL_PATTERN, "int"),
        extract_number("payload", PACTL_LEVEL_PATTERN, "int"),
    )


def _extract_gain_text() -> Column:
    return _select_by_mixer(extract("payload", AMIXER_CHANNEL_PATTERN, group=2), None)


def _is_muted() -> Column:
    return _select_by_mixer(
        regexp_extract("payload", AMIXER_CHANNEL_PATTERN, 3) == "off",
        col("payload").contains(PACTL_MUTED),
    )
