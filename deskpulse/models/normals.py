"""Baselines, trends and anomaly detection for hosts and hardware models."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    greatest,
    lit,
    regr_slope,
    try_divide,
    unix_micros,
    var_pop,
    when,
)

from deskpulse.functions.severity import DISK_LOW
from deskpulse.functions.times import DAY, HOUR, MICROS, seconds_between
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.inventory import inner_join_inventory
from deskpulse.operators.joins import Dimension
from deskpulse.operators.medians import histogram, histogram_median
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.sources.schemas import MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_gauges, read_table
from deskpulse.sources.versioned import publish

# Scales the median absolute deviation (MAD) to estimate the standard deviation of normally distributed data.
MAD_TO_SIGMA = 1.4826

# Slopes and fitted values smaller than this are treated as rounding error.
EPSILON = 1e-6

# Maximum age, in seconds, of a CPU reading that is joined to a temperature reading.
LOAD_MAX_AGE_S = 60

# Temperatures outside this open interval are sensor glitches.
PLAUSIBLE_RANGE_C = (0, 120)


def is_plausible_temperature(celsius: Column) -> Column:
    """Return whether a temperature is strictly within ``PLAUSIBLE_RANGE_C``."""
    return (celsius > PLAUSIBLE_RANGE_C[0]) & (celsius < PLAUSIBLE_RANGE_C[1])


def reading_anomalies(
    spark: SparkSession,
    data_dir: str,
    *,
    max_score: float = 5.0,
    min_readings: int = 30
) -> DataFrame:
    """Find readings that deviate from their host's median, using a robust z-score.

    Unlike the mean, the median isn't skewed by the outliers being detected. The MAD is floored
    at one unit so that minor fluctuations in a very stable gauge aren't flagged.
    """
    gauges = read_gauges(spark, data_dir, ["cpu", "memory", "temperature"]).select(
        *MESSAGE_KEYS, "metric", "value"
    )
    value = col("value")
    median = col("median_value")
    counts = histogram(deduplicate_messages(gauges), SERIES_KEYS, value)
    medians = (
        histogram_median(counts, SERIES_KEYS)
        .where(col("n_values") >= min_readings)
        .select(*SERIES_KEYS, col("median").alias("median_value"))
    )
    baseline_keys = (*SERIES_KEYS, "median_value")
    counts_with_median = Dimension.of(materialize(medians), SERIES_KEYS).join(counts)
    deviations = histogram(
        counts_with_median, baseline_keys, F.abs(value - median), weight=col("n")
    )
    baselines = histogram_median(deviations, baseline_keys).select(
        *baseline_keys, col("median").alias("mad")
    )
    score = (value - median) / (MAD_TO_SIGMA * greatest("mad", lit(1.0)))
    return (
        Dimension.of(materialize(baselines), SERIES_KEYS)
        .join(gauges)
        .select(*gauges.columns, median, "mad", score.alias("score"))
        .where(F.abs("score") > max_score)
        .distinct()
    )


def disk_full_forecast(
    spark: SparkSession, data_dir: str, *, low_pct: float = DISK_LOW
) -> DataFrame:
    """Fit a linear trend to each host's free disk space and forecast the days until it falls to ``low_pct``.

    Requires at least five readings spanning an hour or more. ``days_left`` is null for a disk that isn't filling.
    """
    days = unix_micros("ts") / (DAY * MICROS)
    slope = regr_slope("value", days)

    def snap_to_zero(value: Column) -> Column:
        return when(F.abs(value) < EPSILON, 0.0).otherwise(value)

    trends = (
        deduplicate_messages(
            read_gauges(spark, data_dir, ["disk_free"]).select(*MESSAGE_KEYS, "value")
        )
        .groupBy("host")
        .agg(
            count("*").alias("n_readings"),
            snap_to_zero(slope).alias("slope_per_day"),
            snap_to_zero(avg("value") + slope * (F.max(days) - avg(days))).alias(
                "fitted_pct"
            ),
            seconds_between(F.min("ts"), F.max("ts")).alias("span_s"),
        )
        .where((col("n_readings") >= 5) & (col("span_s") >= HOUR))
        .drop("span_s")
    )
    fitted = col("fitted_pct")
    slope_per_day = col("slope_per_day")
    days_left = when(fitted < low_pct + EPSILON, 0.0).when(
        slope_per_day < 0, (fitted - low_pct) / -slope_per_day
    )
    return trends.withColumn("days_left", days_left)


def thermal_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    hot_margin_c: float = 8.0
) -> DataFrame:
    """Regress temperature on CPU load for each hardware model, and score every host against its model's fit.

    Each temperature is joined to the latest CPU reading from the preceding minute. Writes the
    regression coefficients to the ``lines`` table and the host scores to ``scores``.
    """
    temperatures = read_gauges(spark, data_dir, ["temperature"]).where(
        is_plausible_temperature(col("value"))
    )
    loads = read_gauges(spark, data_dir, ["cpu"]).withColumnRenamed("value", "cpu")
    joined = as_of_join(
        temperatures.select(*MESSAGE_KEYS, "value"),
        loads,
        ["host"],
        ["cpu"],
        max_age_s=LOAD_MAX_AGE_S,
    )
    pairs = joined.where(col("cpu").isNotNull())
    moments = pairs.groupBy("host").agg(
        count("*").alias("n_pairs"),
        avg("cpu").alias("mean_cpu"),
        avg("value").alias("mean_c"),
        var_pop("cpu").alias("cpu_variance"),
        covar_pop("cpu", "value").alias("covariance"),
        F.min("cpu").alias("min_cpu"),
        F.max("cpu").alias("max_cpu"),
    )
    host_stats = materialize(
        inner_join_inventory(moments, read_table(spark, data_dir, "hosts"), "model")
    )

    folder = get_job_folder(spark, output_dir, "thermal_model")
    coefficients = publish(_fit_pooled_regressions(host_stats), folder / "lines")
    expected = col("idle_c") + col("c_per_pct") * col("mean_cpu")
    scores = host_stats.join(coefficients, "model").select(
        "host",
        "model",
        "idle_c",
        "c_per_pct",
        "n_pairs",
        "mean_c",
        expected.alias("expected_c"),
        (col("mean_c") - expected > hot_margin_c).alias("runs_hot"),
    )
    return publish(scores, folder / "scores")


def _fit_pooled_regressions(host_stats: DataFrame) -> DataFrame:
    """Fit a least-squares line per hardware model by combining within-host and between-host (co)variance."""

    def pooled_mean(value: Column) -> Column:
        return F.sum(value * col("n_pairs")) / F.sum("n_pairs")

    cpu, celsius = col("mean_cpu"), col("mean_c")
    variance = pooled_mean(col("cpu_variance")) + (
        pooled_mean(cpu * cpu) - pooled_mean(cpu) * pooled_mean(cpu)
    )
    covariance = pooled_mean(col("covariance")) + (
        pooled_mean(cpu * celsius) - pooled_mean(cpu) * pooled_mean(celsius)
    )
    slope = when(F.min("min_cpu") < F.max("max_cpu"), try_divide(covariance, variance))
    intercept = pooled_mean(celsius) - slope * pooled_mean(cpu)
    return (
        host_stats.groupBy("model")
        .agg(intercept.alias("idle_c"), slope.alias("c_per_pct"))
        .dropna()
    )
