"""Fleet-wide reports on health, coverage and data quality."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    explode,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    when,
)

from deskpulse.functions.metrics import HEALTH_METRICS
from deskpulse.functions.numbers import is_finite
from deskpulse.functions.severity import is_critical
from deskpulse.functions.times import (
    DAY,
    HOUR,
    MICROS,
    floor_time,
    micros_between,
    plus_seconds,
    seconds_between,
    utc_day,
)
from deskpulse.operators.inventory import with_inventory
from deskpulse.operators.medians import histogram, histogram_median
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.operators.timeline import Timeline, max_aggregate
from deskpulse.sources.schemas import MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.storage import materialize
from deskpulse.sources.tables import read_gauges, read_table

# Feeds that every running host reports to.
HEARTBEAT_FEEDS = ("readings", "counters", "captures")

QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}

# Relative rank error of percentiles is at most 1 / PERCENTILE_ACCURACY; distinct count error is about 0.8%.
PERCENTILE_ACCURACY = 2_000
SKETCH_BITS = 14


def fleet_health_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up daily health gauge statistics by site and model, by site, and for the whole fleet."""
    readings = read_gauges(spark, data_dir, HEALTH_METRICS).select(
        "seq",
        *SERIES_KEYS,
        utc_day("ts").alias("day"),
        "value",
        is_critical().alias("critical"),
    )
    host_stats = (
        deduplicate_messages(readings)
        .groupBy("day", *SERIES_KEYS)
        .agg(
            count("*").alias("n_readings"),
            bool_or("critical").alias("critical"),
            F.sum("value").alias("sum_value"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    grouping_sets = [
        ["day", "metric", "site", "model"],
        ["day", "metric", "site"],
        ["day", "metric"],
    ]
    level = (
        when(grouping("site") == 1, "fleet")
        .when(grouping("model") == 1, "site")
        .otherwise("model")
    )
    return (
        with_inventory(
            host_stats, read_table(spark, data_dir, "hosts"), "site", "model"
        )
        .groupingSets(grouping_sets, *grouping_sets[0])
        .agg(
            level.alias("level"),
            F.sum("n_readings").alias("n_readings"),
            count("*").alias("n_hosts"),
            count_if("critical").alias("n_critical_hosts"),
            (F.sum("sum_value") / F.sum("n_readings")).alias("mean_value"),
            F.min("min_value").alias("min_value"),
            F.max("max_value").alias("max_value"),
        )
        .fillna("*", ["site", "model"])
        .select(
            "day",
            "metric",
            "level",
            "site",
            "model",
            "n_readings",
            "n_hosts",
            "n_critical_hosts",
            "mean_value",
            "min_value",
            "max_value",
        )
    )


def silent_hosts(
    spark: SparkSession, data_dir: str, *, quiet_after_s: int = DAY
) -> DataFrame:
    """Find hosts that never reported, stopped reporting, or report but are missing from the inventory.

    Inactivity is measured against the fleet's latest message, so a historical extract gives
    results as of the time it was taken.
    """
    feeds = (
        read_table(spark, data_dir, name).select("host", "received_at")
        for name in HEARTBEAT_FEEDS
    )
    last_seen = materialize(
        reduce(DataFrame.union, feeds)
        .groupBy("host")
        .agg(F.max("received_at").alias("last_heard"))
    )
    as_of_ts = last_seen.agg(F.max("last_heard")).scalar()
    inventory = read_table(spark, data_dir, "hosts").select(
        "host", "site", lit(True).alias("listed")
    )
    finding = (
        when(col("listed").isNull(), "unlisted")
        .when(col("last_heard").isNull(), "never_reported")
        .when(plus_seconds("last_heard", quiet_after_s) < as_of_ts, "quiet")
    )
    return (
        inventory.join(last_seen, "host", "full")
        .select("host", finding.alias("finding"), "site", "last_heard")
        .where(col("finding").isNotNull())
    )


def delivery_quality(
    spark: SparkSession, data_dir: str, *, late_after_s: int = 600
) -> DataFrame:
    """Count duplicates, missing values, and late, future-dated and out-of-order rows by arrival day and metric."""
    readings = read_table(spark, data_dir, "readings")
    group_keys = [utc_day("received_at").alias("day"), "metric"]
    deliveries = readings.select(
        *MESSAGE_KEYS, "metric", "received_at", is_finite(col("value")).alias("finite")
    )
    # Break received_at ties by ts, so only an earlier arrival can make a row count as out of order.
    arrivals = Timeline.of(
        deliveries, SERIES_KEYS, ["received_at", "ts", "seq"]
    ).before(furthest=max_aggregate(col("ts")))
    lag_s = seconds_between("ts", "received_at")
    quality_stats = arrivals.rows.groupBy(*group_keys).agg(
        count("*").alias("n_readings"),
        count_if(~col("finite")).alias("n_missing"),
        count_if(lag_s > late_after_s).alias("n_late"),
        count_if(lag_s < 0).alias("n_ahead"),
        count_if(col("furthest") > col("ts")).alias("n_out_of_order"),
        F.max(lag_s).alias("max_lag_s"),
    )
    raw_counts = readings.groupBy(*group_keys).agg(count("*").alias("n_rows"))
    return quality_stats.join(raw_counts, ["day", "metric"]).select(
        "day",
        "metric",
        "n_readings",
        (col("n_rows") - col("n_readings")).alias("n_copies"),
        "n_missing",
        "n_late",
        "n_ahead",
        "n_out_of_order",
        "max_lag_s",
    )


def clock_offsets(
    spark: SparkSession, data_dir: str, *, tolerance_s: int = 60
) -> DataFrame:
    """Estimate how many seconds each host's clock is ahead of the collector's, and flag excessive clock skew.

    The offset is the median over the host's readings, which is robust to the few that arrive hours late.
    """
    readings = deduplicate_messages(
        read_table(spark, data_dir, "readings").select(*MESSAGE_KEYS, "received_at")
    )
    offsets = histogram(readings, ["host"], micros_between("received_at", "ts"))
    ahead_s = col("median") / MICROS
    return histogram_median(offsets, ["host"]).select(
        "host",
        col("n_values").alias("n_readings"),
        ahead_s.alias("ahead_s"),
        (F.abs(ahead_s) > tolerance_s).alias("off"),
    )


def metric_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and tail percentiles by metric and hardware model, for choosing thresholds."""
    readings = read_gauges(spark, data_dir).select("seq", *SERIES_KEYS, "value")
    percentiles = percentile_approx(
        "value", list(QUANTILES.values()), PERCENTILE_ACCURACY
    )
    enriched = with_inventory(
        readings, read_table(spark, data_dir, "hosts"), "model", reduced=False
    )
    return (
        deduplicate_messages(enriched.drop("host"), n_rows=readings.count())
        .groupBy("metric", "model")
        .agg(
            count("*").alias("n_readings"),
            *(percentiles[i].alias(name) for i, name in enumerate(QUANTILES)),
        )
    )


def active_hosts_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active hosts per site for each hour and for the 24-hour window ending with it.

    Readings are aggregated into one HyperLogLog sketch per site and hour; the rolling count merges 24 of them.
    """
    host_hours = (
        read_table(spark, data_dir, "readings")
        .select("host", floor_time("ts", HOUR).alias("hour"))
        .distinct()
    )
    sketches = (
        with_inventory(host_hours, read_table(spark, data_dir, "hosts"), "site")
        .groupBy("site", "hour")
        .agg(hll_sketch_agg("host", SKETCH_BITS).alias("sketch"))
    )
    age = col("age")
    return (
        sketches.withColumn("age", explode(sequence(lit(0), lit(23))))
        .groupBy("site", plus_seconds("hour", age * HOUR).alias("hour_start"))
        .agg(
            F.max(when(age == 0, hll_sketch_estimate("sketch"))).alias("hosts_hour"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("hosts_24h"),
        )
        .where(col("hosts_hour").isNotNull())
    )
