"""Identify likely causes of alert episodes by comparing them with non-critical periods on the same hosts.

This is a case-control study. Cases are episode starts, and controls are observations in which
the same gauge was not critical. An exposure that is more common among cases has an odds ratio
above 1. The analysis is stratified by host; otherwise, whatever one unhealthy machine happens to
run would be implicated across the fleet. Results are leads to investigate, not proof of causation.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    bitwise_not,
    bool_or,
    coalesce,
    col,
    concat,
    count_if,
    desc,
    exp,
    inline,
    lit,
    row_number,
    sqrt,
    stack,
    struct,
    transform,
    when,
)

from deskpulse.functions.metrics import HEALTH_METRICS
from deskpulse.functions.severity import is_critical
from deskpulse.functions.times import HOUR, floor_time, plus_seconds, is_within_seconds
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.episodes import find_critical_episodes
from deskpulse.operators.joins import Dimension
from deskpulse.parsers.devices import parse_power_profiles
from deskpulse.parsers.layouts import (
    application,
    is_valid,
    repartition_snapshots,
    with_windows,
)
from deskpulse.sources.schemas import SERIES_KEYS
from deskpulse.sources.storage import materialize, use_small_batches
from deskpulse.sources.tables import read_gauges, read_table

# One control is sampled from every window of this many seconds that has no critical reading.
CONTROL_WINDOW_S = 300

# How long a layout snapshot stays valid, and how far to look back for recent changes.
LAYOUT_MAX_AGE_S = 1800
CHANGE_LOOKBACK_S = 6 * HOUR

# Standard normal quantile for a two-sided 95% confidence interval.
Z_95 = 1.96

OBSERVATION_COLUMNS = ("seq", *SERIES_KEYS, "ts", "is_case")
CAUSE_KEY = ("cause_kind", "cause")


def incident_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the exposures at the start of each alert episode by their strength of association with that alert.

    Exposures are the open applications, the power profile, and recent changes to settings and
    configuration files. They are ranked by the lower confidence bound of their odds ratio, so that
    rare coincidences don't rank first, and flagged as ``likely`` if that bound exceeds 1. An
    episode with no known exposure gets a single row of kind ``none``.
    """
    observations = materialize(
        _build_case_control_observations(read_gauges(spark, data_dir, HEALTH_METRICS))
    )
    trees, captures, overrides, files = (
        read_table(spark, data_dir, name)
        for name in ("window_trees", "captures", "host_settings", "config_files")
    )
    states = _get_state_exposures(observations, trees, captures)
    changes = _get_change_exposures(observations, overrides, files)
    exposures = materialize(states.unionByName(changes))

    odds_ratios = Dimension.of(
        materialize(compute_odds_ratios(exposures, observations)),
        ["metric", *CAUSE_KEY],
    )
    candidate_causes = odds_ratios.join(exposures.where("is_case"))
    rank_window = Window.partitionBy("seq").orderBy(desc("odds_ratio_low"), *CAUSE_KEY)
    return (
        observations.where("is_case")
        .join(
            candidate_causes.select("seq", *CAUSE_KEY, "odds_ratio", "odds_ratio_low"),
            "seq",
            "left",
        )
        .select(
            col("seq").alias("first_seq"),
            *SERIES_KEYS,
            col("ts").alias("started_at"),
            row_number().over(rank_window).alias("cause_rank"),
            coalesce("cause_kind", lit("none")).alias("cause_kind"),
            "cause",
            "odds_ratio",
            "odds_ratio_low",
            (col("odds_ratio_low") > 1).eqNullSafe(True).alias("likely"),
        )
    )


def compute_odds_ratios(exposures: DataFrame, observations: DataFrame) -> DataFrame:
    """Compute the odds ratio pooled across hosts, and its lower 95% confidence bound, per metric and exposure.

    Uses the Mantel-Haenszel (1959) estimator with the Robins-Breslow-Greenland (1986) variance.
    Smoothing with one extra contingency table that has no association keeps both finite.
    """
    n_cases = count_if("is_case").cast("double")
    n_controls = count_if(~col("is_case")).cast("double")
    exposed = exposures.groupBy(*SERIES_KEYS, *CAUSE_KEY).agg(
        n_cases.alias("cases"), n_controls.alias("controls")
    )
    totals = observations.groupBy(*SERIES_KEYS).agg(
        n_cases.alias("all_cases"), n_controls.alias("all_controls")
    )

    exposed_cases = col("cases")
    exposed_controls = col("controls")
    unexposed_cases = col("all_cases") - exposed_cases
    unexposed_controls = col("all_controls") - exposed_controls
    n = col("all_cases") + col("all_controls")
    num_term = exposed_cases * unexposed_controls / n
    denom_term = unexposed_cases * exposed_controls / n
    concordance = (exposed_cases + unexposed_controls) / n

    # The smoothing table has one observation per cell, so it adds 1/4 to each sum and has a concordance of 1/2.
    numerator = F.sum(num_term) + 1 / 4
    denominator = F.sum(denom_term) + 1 / 4

    def variance_term(weight: Column) -> Column:
        return (F.sum(weight * num_term) + 1 / 8) / numerator + (
            F.sum(weight * denom_term) + 1 / 8
        ) / denominator

    odds_ratio = numerator / denominator
    log_variance = (
        variance_term(concordance) / numerator
        + variance_term(1 - concordance) / denominator
    ) / 2
    lower_bound = odds_ratio * exp(-Z_95 * sqrt(log_variance))
    strata = exposed.join(totals, list(SERIES_KEYS))
    return strata.groupBy("metric", *CAUSE_KEY).agg(
        odds_ratio.alias("odds_ratio"), lower_bound.alias("odds_ratio_low")
    )


def _build_case_control_observations(readings: DataFrame) -> DataFrame:
    cases = find_critical_episodes(readings).select(
        col("first_seq").alias("seq"),
        *SERIES_KEYS,
        col("started_at").alias("ts"),
        lit(True).alias("is_case"),
    )
    controls = (
        readings.groupBy(*SERIES_KEYS, floor_time("ts", CONTROL_WINDOW_S))
        .agg(
            F.min("seq").alias("seq"),
            F.min("ts").alias("ts"),
            bool_or(is_critical()).alias("is_case"),
        )
        .where(~col("is_case"))
    )
    return cases.unionByName(controls.select(*OBSERVATION_COLUMNS))


def _get_state_exposures(
    observations: DataFrame, trees: DataFrame, captures: DataFrame
) -> DataFrame:
    """Return one row per observation and open application, plus one for the active power profile."""
    layouts = with_windows(
        repartition_snapshots(trees), "window_class", visible_only=True
    ).where(is_valid())
    apps = array_distinct(transform("windows", application))
    # Snapshots and captures are numbered independently, so map snapshot ids to negative values to avoid collisions.
    snapshots = layouts.select(
        bitwise_not("tree_id").alias("seq"),
        "host",
        "ts",
        struct("ts", apps.alias("apps")).alias("layout"),
    )
    with use_small_batches(trees.sparkSession):
        states = materialize(snapshots).unionByName(
            parse_power_profiles(captures), allowMissingColumns=True
        )

    def build_causes(kind: str, names: Column) -> Column:
        non_null_names = array_compact(coalesce(names, array()))
        return transform(
            non_null_names,
            lambda name: struct(lit(kind).alias("cause_kind"), name.alias("cause")),
        )

    open_apps = when(
        is_within_seconds("layout.ts", "ts", LAYOUT_MAX_AGE_S), col("layout.apps")
    )
    causes = concat(
        build_causes("application", open_apps),
        build_causes("power_profile", array("profile")),
    )
    return as_of_join(observations, states, ["host"], ["layout", "profile"]).select(
        *OBSERVATION_COLUMNS, inline(causes)
    )


def _get_change_exposures(
    observations: DataFrame, overrides: DataFrame, files: DataFrame
) -> DataFrame:
    """Return one row per observation and setting or config file kind that recently changed on its host.

    Changes are aggregated to the first and last per period of ``CHANGE_LOOKBACK_S``. It is then enough
    to check the first change in the observation's period and the last change in the previous period.
    """
    setting_changes = overrides.select("host", lit("setting_change"), "name", "set_at")
    config_changes = files.select("host", lit("config_change"), "kind", "saved_at")
    period = col("period")
    by_period = stack(
        lit(2),
        period,
        col("first"),
        plus_seconds(period, CHANGE_LOOKBACK_S),
        col("last"),
    )
    candidates = (
        setting_changes.union(config_changes)
        .toDF("host", *CAUSE_KEY, "changed_at")
        .groupBy(
            "host",
            *CAUSE_KEY,
            floor_time("changed_at", CHANGE_LOOKBACK_S).alias("period"),
        )
        .agg(F.min("changed_at").alias("first"), F.max("changed_at").alias("last"))
        .select("host", *CAUSE_KEY, by_period.alias("period", "changed_at"))
    )
    return (
        observations.withColumn("period", floor_time("ts", CHANGE_LOOKBACK_S))
        .join(candidates, ["host", "period"])
        .where(
            (col("changed_at") <= col("ts"))
            & is_within_seconds("changed_at", "ts", CHANGE_LOOKBACK_S)
        )
        .select(*OBSERVATION_COLUMNS, *CAUSE_KEY)
        .distinct()
    )
