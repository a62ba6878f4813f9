"""Bandwidth monitoring for a growing fleet, onboarding hosts as their routes arrive."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bitwise_not,
    coalesce,
    col,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from deskpulse.functions.text import extract_number
from deskpulse.functions.times import floor_time
from deskpulse.functions.units import DEFAULT_UNIT, unit_size_of
from deskpulse.operators.bandwidth import rate_status
from deskpulse.operators.interfaces import INTERFACE_SETTING
from deskpulse.operators.joins import Dimension
from deskpulse.operators.rates import COUNTERS, filter_complete_samples, with_deltas
from deskpulse.operators.settings import SETTINGS, get_effective_overrides
from deskpulse.operators.timeline import Timeline, max_aggregate
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.network import parse_interface_counters, parse_routed_interface
from deskpulse.sources.schemas import DELIVERY_ORDER
from deskpulse.sources.storage import cached, get_job_folder, materialize
from deskpulse.sources.tables import read_table, stream_table
from deskpulse.sources.versioned import KeyedTable, LogTable
from deskpulse.streaming.runner import run

STATUS_SCHEMA = (
    "seq bigint, host bigint, ts timestamp, iface string, unit string, dt_s int, rx_rate double, tx_rate double, "
    "full_text string"
)
HOSTS_SCHEMA = (
    "host bigint, route struct<received_at: timestamp, seq: bigint, iface: string>, iface string, unit string, "
    "dt_s int, is_waiting boolean, has_bad_unit boolean"
)
COUNTED_SAMPLES_SCHEMA = (
    "host bigint, sample struct<period: timestamp, earliness: array<bigint>, ts: timestamp, rx_bytes: bigint, "
    "tx_bytes: bigint>"
)


def route_waiting_bandwidth_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Append each host's rates to the ``status`` table once per sampling period, after its interface is known.

    A host without an interface setting is picked up when its first default route arrives, with no job restart.
    Each period of the host's ``dt`` setting uses the first sample to arrive, unless a sample from a later
    period preceded it. The ``hosts`` table flags hosts that are still waiting or have an invalid unit.
    """
    folder = get_job_folder(spark, output_dir, "route_waiting_bandwidth_stream")
    settings = Dimension.of(
        materialize(_get_host_settings(read_table(spark, data_dir, "host_settings"))),
        ["host"],
    )
    status = LogTable(folder / "status", STATUS_SCHEMA)
    hosts = KeyedTable(folder / "hosts", ["host"], HOSTS_SCHEMA)
    baselines = KeyedTable(folder / "_counted", ["host"], COUNTED_SAMPLES_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        configs_df = materialize(
            _resolve_metering_configs(
                batch, hosts.look_up(batch, before=batch_id), settings
            )
        )
        hosts.upsert(batch_id, configs_df)
        with cached(_get_eligible_samples(batch, configs_df)) as samples_df:
            previous_df = baselines.look_up(samples_df, before=batch_id)
            combined_df = samples_df.unionByName(previous_df, allowMissingColumns=True)
            baselines.upsert(
                batch_id,
                combined_df.groupBy("host").agg(F.max("sample").alias("sample")),
            )
            # The baseline from earlier micro-batches has null delivery order columns, so it sorts first.
            with_baseline_df = (
                Timeline.of(combined_df, ["host"], DELIVERY_ORDER)
                .before(previous=max_aggregate(col("sample")))
                .rows
            )
            sample_pairs_df = with_baseline_df.where(
                "sample.period > previous.period"
            ).select("*", "sample.*")
            status.commit(
                batch_id, rate_status(with_deltas(sample_pairs_df), keep=["dt_s"])
            )

    captures_df = filter_by_source(
        stream_table(spark, data_dir, "captures", files_per_batch),
        "ip_route",
        "net_dev",
    )
    run(folder, poll_s, status=captures_df.writeStream.foreachBatch(process_batch))
    return status.read()


def _get_host_settings(overrides_df: DataFrame) -> DataFrame:
    """Pivot host overrides into ``own_iface``, ``own_unit`` and ``own_dt``. Periods must be positive whole seconds."""
    name = col("name")
    setting_specs = {
        **INTERFACE_SETTING,
        "unit": SETTINGS["unit"],
        "dt": SETTINGS["dt"],
    }
    valid_df = overrides_df.where(
        (name != "dt") | (extract_number("value", r"\A([0-9]+)\z", "int") > 0)
    )
    pivot_exprs = (
        F.max(when(name == setting, col("value"))).alias(f"own_{setting}")
        for setting in setting_specs
    )
    return (
        get_effective_overrides(valid_df, setting_specs)
        .groupBy("host")
        .agg(*pivot_exprs)
    )


def _resolve_metering_configs(
    batch: DataFrame, known_hosts_df: DataFrame, settings: Dimension
) -> DataFrame:
    """Resolve the metering config of each host in a micro-batch, as of the end of that batch."""
    parsed_df = batch.withColumn(
        "iface", when(col("source") == "ip_route", parse_routed_interface("payload"))
    )
    route = when(col("iface").isNotNull(), struct(*DELIVERY_ORDER, "iface"))
    first_routes_df = parsed_df.groupBy("host").agg(F.min(route).alias("offered"))
    routes_df = first_routes_df.join(
        known_hosts_df.select("host", "route"), "host", "left"
    )
    iface = coalesce("own_iface", "route.iface")
    unit = coalesce("own_unit", lit(DEFAULT_UNIT))
    return settings.join(
        routes_df.select("host", coalesce("route", "offered").alias("route")), "left"
    ).withColumns(
        {
            "iface": iface,
            "unit": unit,
            "dt_s": coalesce("own_dt", lit(SETTINGS["dt"].default)).cast("int"),
            "is_waiting": iface.isNull(),
            "has_bad_unit": unit_size_of(unit).isNull(),
        }
    )


def _get_eligible_samples(batch: DataFrame, configs_df: DataFrame) -> DataFrame:
    """Return samples that arrived after their host's interface was known. The max ``sample`` is the next baseline."""
    is_iface_known = col("own_iface").isNotNull() | (
        struct(*DELIVERY_ORDER, "iface") > col("route")
    )
    eligible_df = (
        Dimension.of(configs_df, ["host"])
        .join(filter_by_source(batch, "net_dev"))
        .where(is_iface_known)
    )
    parsed_df = filter_complete_samples(
        eligible_df.select(
            "*", inline(array(parse_interface_counters("payload", col("iface"))))
        )
    )
    sample = struct(
        floor_time("ts", col("dt_s")).alias("period"),
        _reverse_delivery_order(),
        "ts",
        *COUNTERS,
    )
    return parsed_df.select(
        "host", *DELIVERY_ORDER, "iface", "unit", "dt_s", sample.alias("sample")
    )


def _reverse_delivery_order() -> Column:
    """Return a sort key that is greater for rows delivered earlier."""
    return array(-unix_micros("received_at"), bitwise_not("seq")).alias("earliness")
