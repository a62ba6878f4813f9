"""Detect critical episodes in a time series of readings."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from deskpulse.functions.severity import BELOW, POLICIES, Policy, is_critical
from deskpulse.functions.times import is_within_seconds
from deskpulse.operators.runs import summarize_runs
from deskpulse.sources.schemas import EVENT_ORDER, SERIES_KEYS

# Maximum gap, in seconds, between consecutive readings in the same episode.
MAX_GAP_S = 600


def find_critical_episodes(
    readings: DataFrame,
    policies: Mapping[str, Policy] = POLICIES,
    max_gap_s: int = MAX_GAP_S,
) -> DataFrame:
    """Return one row per run of consecutive critical readings. Input values must be finite.

    ``recovered`` is true if the episode was ended by a non-critical reading rather than a gap in reporting.
    """
    graded = readings.select(
        *SERIES_KEYS,
        *EVENT_ORDER,
        "value",
        when(is_critical(policies), True).alias("critical")
    )
    lower_bound_metrics = [
        metric for metric, policy in policies.items() if policy.breaches is BELOW
    ]
    worst = when(col("metric").isin(lower_bound_metrics), F.min("value")).otherwise(
        F.max("value")
    )
    episodes = summarize_runs(
        graded,
        SERIES_KEYS,
        "critical",
        max_gap_s,
        n_readings=count("seq"),
        worst_value=worst,
    )
    recovered = is_within_seconds("ended_at", "followed_at", max_gap_s).alias(
        "recovered"
    )
    return episodes.select(
        "first_seq",
        *SERIES_KEYS,
        "started_at",
        "ended_at",
        "n_readings",
        "worst_value",
        recovered
    )
