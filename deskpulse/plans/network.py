"""Network jobs: interfaces, throughput and traffic breakdowns."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    get,
    lit,
    min_by,
    sort_array,
    struct,
    when,
)

from deskpulse.functions.times import (
    DAY,
    MICROS,
    floor_time,
    midnight,
    seconds_between,
    utc_day,
)
from deskpulse.functions.units import DEFAULT_UNIT, unit_size
from deskpulse.operators import bandwidth, interfaces, rates
from deskpulse.operators.asof import as_of_join
from deskpulse.operators.inventory import UNKNOWN, with_inventory
from deskpulse.operators.joins import Dimension
from deskpulse.operators.selection import get_top_n_per_key
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.operators.timeline import Timeline, max_aggregate, total
from deskpulse.parsers import network
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.devices import parse_vpn_states
from deskpulse.sources.schemas import EVENT_ORDER
from deskpulse.sources.sinks import collect_distinct_days
from deskpulse.sources.storage import Folder, get_job_folder, materialize
from deskpulse.sources.tables import read_table
from deskpulse.sources.versioned import (
    DailyTable,
    VersionStore,
    patch_days,
    publish,
    publish_days,
)

LOOPBACK = "lo"

# Counter deltas spanning more than this many seconds can't be attributed to a specific time.
MAX_STEP_S = 300

# Links are billed on five-minute windows: the 274th smallest of a day's 288 is the 95th percentile.
BILLING_WINDOW_S = 300
WINDOWS_PER_DAY = DAY // BILLING_WINDOW_S
P95_RANK = 274


def net_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse received and sent byte counters from each interface line of the raw statistics."""
    return network.net_counters(read_table(spark, data_dir, "captures")).distinct()


def interface_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every interface that each host has reported, with first-seen and last-seen timestamps."""
    return interfaces.interface_inventory(
        network.net_counters(read_table(spark, data_dir, "captures"))
    )


def primary_interface(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return counter samples for each host's configured interface, falling back to its default-route interface."""
    counters = read_table(spark, data_dir, "counters").select(
        "seq", *rates.INTERFACE_KEY, "ts", *rates.COUNTERS
    )
    routes = network.parse_default_routes(read_table(spark, data_dir, "captures"))
    samples = interfaces.filter_primary_interface(
        counters, routes, read_table(spark, data_dir, "host_settings")
    )
    return deduplicate_messages(samples, n_rows=counters.count())


def counter_rate(
    spark: SparkSession,
    data_dir: str,
    *,
    unit: str = DEFAULT_UNIT,
    period_s: float | None = None,
) -> DataFrame:
    """Compute receive, send and total throughput per interface, skipping reboots and counter wraparounds.

    Rates are in ``unit`` per second, based on elapsed time or, if given, a nominal ``period_s`` between samples.
    """
    return rates.counter_rate(read_table(spark, data_dir, "counters"), unit, period_s)


def bandwidth_status(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iface: str | None = None,
    unit: str | None = None,
    period_s: float | None = None,
) -> DataFrame:
    """Compute and store receive and send rates from raw captures, using each host's interface and unit.

    ``iface`` and ``unit`` override every host's settings. Rates go to the daily table ``status``,
    where a day partition is rewritten if a late capture changes it. Hosts that can't be metered are
    listed in ``problems``.

    ``metered`` tracks the days processed for each host. Later runs parse a host's captures only from
    the first day with new data, or reprocess all of them if its interface or unit has changed.
    """
    captures = read_table(spark, data_dir, "captures")
    overrides = read_table(spark, data_dir, "host_settings")
    meter = bandwidth.Meter(
        bandwidth.resolve_host_settings(
            network.parse_default_routes(captures), overrides
        ),
        iface,
        unit,
        period_s,
    )
    folder = get_job_folder(spark, output_dir, "bandwidth_status")
    metered = DailyTable(folder / "metered", bandwidth.METERED_DAYS_SCHEMA)

    unchanged_days = metered.read(days=[])
    write_days = publish_days
    if _metered_sync_marker(folder).exists():
        host_days = materialize(meter.compare_days(captures, metered.read()))
        stale_days = Dimension.of(
            host_days.where("is_stale").select(*bandwidth.HOST_DAY_KEY),
            bandwidth.HOST_DAY_KEY,
        )
        captures = _filter_by_host_days(
            filter_by_source(captures, "net_dev"), stale_days
        )
        unchanged_days = host_days.where("NOT is_stale")
        write_days = partial(patch_days, scope=stale_days)

    samples = materialize(meter.samples(captures).drop("received_at"))
    samples_with_baselines = samples.unionByName(
        bandwidth.get_last_samples(unchanged_days)
    )
    publish(
        bandwidth.find_metering_problems(samples_with_baselines), folder / "problems"
    )
    host_rates = bandwidth.rate_status(
        rates.compute_counter_deltas(samples_with_baselines, bandwidth.SERIES_KEY),
        period_s,
    )
    status = write_days(host_rates.withColumn("day", utc_day("ts")), folder / "status")
    if output_dir:
        write_days(meter.metered_days(samples), metered.folder)
        _metered_sync_marker(folder).create()
    return status.drop("day")


def counter_resets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find counter resets (decreases), numbered per interface, with the time since the previous reset."""
    rx_decreased, tx_decreased = (
        col(name) < col(f"previous.{name}") for name in rates.COUNTERS
    )
    resets = (
        rates.compute_counter_deltas(read_table(spark, data_dir, "counters"))
        .where("is_reset")
        .select(
            "seq",
            *rates.INTERFACE_KEY,
            "ts",
            when(rx_decreased & tx_decreased, "both")
            .when(rx_decreased, "rx")
            .otherwise("tx")
            .alias("fallen"),
            col("previous.ts").alias("previous_ts"),
        )
    )
    reset_timeline = Timeline.of(
        materialize(resets), rates.INTERFACE_KEY, EVENT_ORDER
    ).before(n_earlier=total(lit(1)), last_reset=max_aggregate(col("ts")))
    return reset_timeline.rows.select(
        *resets.columns,
        (coalesce("n_earlier", lit(0)) + 1).cast("int").alias("reset_no"),
        seconds_between("last_reset", "ts").alias("since_reset_s"),
    )


def top_talkers(spark: SparkSession, data_dir: str, *, places: int = 10) -> DataFrame:
    """Return the top hosts by bytes transferred per site and day, with their share of the site's traffic."""
    daily_bytes = (
        _read_external_steps(spark, data_dir)
        .groupBy("host", utc_day("ts").alias("day"))
        .agg(F.sum(col("rx_delta") + col("tx_delta")).alias("total_bytes"))
        .where(col("total_bytes") > 0)
    )
    host_totals = materialize(
        with_inventory(daily_bytes, read_table(spark, data_dir, "hosts"), "site")
    )
    site_totals = host_totals.groupBy("site", "day").agg(
        F.sum(col("total_bytes").cast("double")).alias("site_bytes")
    )
    return (
        get_top_n_per_key(
            host_totals, ["site", "day"], [desc("total_bytes"), asc("host")], places
        )
        .join(site_totals, ["site", "day"])
        .select(
            "site",
            "day",
            "place",
            "host",
            "total_bytes",
            (col("total_bytes") / col("site_bytes")).alias("share"),
        )
    )


def site_peak_bandwidth(
    spark: SparkSession, data_dir: str, *, unit: str = "Mb"
) -> DataFrame:
    """Compute each site's daily p95, peak and mean rate over five-minute windows, for link capacity planning.

    Windows without traffic count as zero.
    """
    rate_divisor = unit_size(unit) * BILLING_WINDOW_S
    host_totals = (
        _read_external_steps(spark, data_dir, MAX_STEP_S)
        .groupBy("host", floor_time("ts", BILLING_WINDOW_S).alias("window_start"))
        .agg(F.sum(col("rx_delta").cast("double") + col("tx_delta")).alias("moved"))
    )
    window_rates = (
        with_inventory(host_totals, read_table(spark, data_dir, "hosts"), "site")
        .groupBy("site", "window_start")
        .agg((F.sum("moved") / rate_divisor).alias("rate"))
    )
    daily_stats = window_rates.groupBy(
        "site", utc_day("window_start").alias("day")
    ).agg(
        sort_array(collect_list("rate"), asc=False).alias("busiest_first"),
        (F.sum("rate") / WINDOWS_PER_DAY).alias("mean_rate"),
        min_by("window_start", struct(-col("rate"), "window_start")).alias(
            "peak_start"
        ),
    )
    peak_rate = get("busiest_first", 0)
    return daily_stats.select(
        "site",
        "day",
        coalesce(get("busiest_first", WINDOWS_PER_DAY - P95_RANK), lit(0.0)).alias(
            "p95_rate"
        ),
        peak_rate.alias("peak_rate"),
        "mean_rate",
        when(peak_rate > 0, col("peak_start"))
        .otherwise(midnight(col("day")))
        .alias("peak_start"),
    )


def traffic_by_vpn_state(
    spark: SparkSession, data_dir: str, *, state_lasts_s: int = 900
) -> DataFrame:
    """Aggregate traffic by host and VPN state. The state is ``unknown`` if no recent capture reports it."""
    deltas = _read_external_steps(spark, data_dir, MAX_STEP_S).select(
        "host", *EVENT_ORDER, "rx_delta", "tx_delta"
    )
    states = parse_vpn_states(read_table(spark, data_dir, "captures"))
    return (
        as_of_join(
            materialize(deltas), states, ["host"], ["state"], max_age_s=state_lasts_s
        )
        .groupBy("host", coalesce("state", lit(UNKNOWN)).alias("vpn_state"))
        .agg(
            count("*").alias("n_pairs"),
            F.sum("rx_delta").alias("rx_total"),
            F.sum("tx_delta").alias("tx_total"),
        )
    )


def _read_external_steps(
    spark: SparkSession, data_dir: str, max_elapsed_s: int | None = None
) -> DataFrame:
    """Return counter deltas for non-loopback interfaces, excluding resets, whose byte counts are unknown."""
    deltas = rates.compute_counter_deltas(
        read_table(spark, data_dir, "counters").where(col("iface") != LOOPBACK)
    )
    valid_deltas = deltas.where(~col("is_reset"))
    return (
        valid_deltas
        if max_elapsed_s is None
        else valid_deltas.where(col("elapsed_us") <= max_elapsed_s * MICROS)
    )


def _metered_sync_marker(folder: Folder) -> Folder:
    """Return the marker that ``metered`` is in sync with ``status``; it is absent if a run stopped between the writes."""
    return (
        folder
        / "metered"
        / f"_describes-{VersionStore(folder / 'status').next_number()}"
    )


def _filter_by_host_days(captures: DataFrame, host_days: Dimension) -> DataFrame:
    """Filter captures to the given (host, day) pairs. The scan skips data before the earliest day."""
    days = collect_distinct_days(host_days.table)
    if not days:
        return captures.limit(0)
    return host_days.join(
        captures.where(col("ts") >= midnight(days[0])).withColumn("day", utc_day("ts"))
    )
