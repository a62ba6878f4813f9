"""Device jobs: VPN, audio, brightness and menu options."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, when

from deskpulse.functions.display import DECIBELS, PERCENT
from deskpulse.functions.lookups import lookup
from deskpulse.functions.scales import volume_band
from deskpulse.operators.choices import rank_candidates, explode_supported_options
from deskpulse.operators.runs import summarize_runs
from deskpulse.operators.saturation import SaturatingCounter, with_saturating_counters
from deskpulse.operators.selection import newest
from deskpulse.operators.timeline import Timeline
from deskpulse.parsers import devices
from deskpulse.parsers.captures import filter_by_source
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS
from deskpulse.sources.sinks import append_by_day
from deskpulse.sources.tables import read_captures, read_table

# Step direction of each media key, and the initial volume and brightness level.
VOLUME_KEYS = {"volume_up": 1, "volume_down": -1}
BRIGHTNESS_KEYS = {"brightness_up": 1, "brightness_down": -1}
MUTE_KEY = "volume_mute"
UNMUTING_KEY = "volume_up"
INITIAL_LEVEL = 50

# Power menu entries mapped to the profile that each selects.
POWER_MENU = {
    "Performance": "performance",
    "Balanced": "balanced",
    "Power Saver": "power-saver",
    "Cancel": "",
}


def vpn_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write the VPN state of every capture: connected, update pending, disconnected or error."""
    return append_by_day(
        devices.parse_vpn_states(read_captures(spark, data_dir, since)),
        output_dir,
        "vpn_status",
    )


def vpn_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a host's VPN was down after having been up, with the recovery time, if any."""
    non_null_captures = read_table(spark, data_dir, "captures").where(
        col("payload").isNotNull()
    )
    state = col("state")
    states = devices.parse_vpn_states(non_null_captures).withColumn(
        "down", when(~state.isin(*devices.VPN_UP_STATES), True)
    )
    outages = summarize_runs(
        states,
        ["host"],
        "down",
        n_captures=count("seq"),
        n_errors=count_if(state == "error"),
    )
    return outages.where(col("preceded_at").isNotNull()).select(
        "first_seq",
        "host",
        "started_at",
        col("followed_at").alias("restored_at"),
        "n_captures",
        "n_errors",
    )


def audio_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    show_gain: bool = False,
    since: date | None = None,
) -> DataFrame:
    """Write volume, gain, mute state, display band and status text for every mixer capture.

    With ``show_gain``, the text shows decibels instead of the percentage when the mixer reports them.
    """
    volume = col("volume_pct")
    muted = col("muted")
    level_text = PERCENT.render(volume)
    if show_gain:
        level_text = coalesce(DECIBELS.render(col("gain_db")), level_text)
    status = devices.parse_audio_levels(read_captures(spark, data_dir, since)).select(
        *MESSAGE_KEYS,
        "source",
        volume,
        "gain_db",
        muted,
        volume_band(volume, muted).alias("band"),
        when(muted, "MUTE").otherwise(level_text).alias("full_text"),
        "error",
    )
    return append_by_day(status, output_dir, "audio_status", show_gain=show_gain)


def device_state(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    since: date | None = None,
) -> DataFrame:
    """Write VPN, audio, brightness, power profile and keyboard layout as one attribute-value table."""
    state = devices.device_state(read_captures(spark, data_dir, since))
    return append_by_day(state, output_dir, "device_state", key=("seq", "attribute"))


def volume_brightness_levels(
    spark: SparkSession,
    data_dir: str,
    *,
    volume_step: int = 1,
    brightness_step: int = 10,
) -> DataFrame:
    """Compute volume, mute state and brightness after every media-key press. Levels are clamped to [0, 100].

    The mute key toggles the mute state, and turning the volume up also unmutes.
    """
    action = col("action")
    key_presses = read_table(spark, data_dir, "key_presses").where(
        action.isin(MUTE_KEY, *VOLUME_KEYS, *BRIGHTNESS_KEYS)
    )
    levels = with_saturating_counters(
        Timeline.of(key_presses.select(*MESSAGE_KEYS, "action"), ["host"], EVENT_ORDER),
        volume=SaturatingCounter(
            INITIAL_LEVEL, lo=0, hi=100, delta=lookup(action, VOLUME_KEYS) * volume_step
        ),
        muted=SaturatingCounter(
            0,
            lo=0,
            hi=1,
            delta=when(action == UNMUTING_KEY, -1),
            flips=action == MUTE_KEY,
        ),
        brightness=SaturatingCounter(
            INITIAL_LEVEL,
            lo=0,
            hi=100,
            delta=lookup(action, BRIGHTNESS_KEYS) * brightness_step,
        ),
    )
    return levels.rows.select(
        *MESSAGE_KEYS,
        "action",
        col("volume").cast("int"),
        col("muted").cast("boolean"),
        col("brightness").cast("int"),
    )


def power_profile_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the power menu entries that each host supports, based on its latest profile list."""
    profile_lists = filter_by_source(
        read_table(spark, data_dir, "captures"), "profile_list"
    ).where(col("payload").isNotNull())
    latest_profile_lists = newest(
        profile_lists.select(*MESSAGE_KEYS, "payload"), ["host"]
    )
    return explode_supported_options(
        latest_profile_lists, "payload", POWER_MENU
    ).select("host", "option_name", "seq")


def launcher_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each host's menu launchers by preference and flag the first one that is installed."""
    return rank_candidates(
        read_table(spark, data_dir, "hosts"), ["host"], "launcher_prefs", "programs"
    )
