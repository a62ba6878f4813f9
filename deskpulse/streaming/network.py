"""Streaming network throughput monitors."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskpulse.functions.times import is_within_seconds
from deskpulse.functions.units import DEFAULT_UNIT, unit_size
from deskpulse.operators.bandwidth import Meter, resolve_host_settings, rate_status
from deskpulse.operators.rates import (
    INTERFACE_KEY,
    validate_period,
    filter_complete_samples,
    with_deltas,
    with_rates,
)
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.network import parse_default_routes
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.sinks import pin_options
from deskpulse.sources.storage import cached, get_job_folder
from deskpulse.sources.tables import read_table, stream_table
from deskpulse.sources.versioned import LogTable
from deskpulse.streaming.baselines import join_baselines
from deskpulse.streaming.runner import run

RATES_SCHEMA = "seq bigint, host bigint, iface string, ts timestamp, rx_rate double, tx_rate double, total_rate double"
BANDWIDTH_SCHEMA = (
    "seq bigint, host bigint, ts timestamp, iface string, unit string, rx_rate double, tx_rate double, "
    "full_text string"
)

# The probe samples every three seconds. That nominal period is not valid across a gap of over a minute.
NOMINAL_PERIOD_S = 3.0
MAX_GAP_S = 60


def counter_rate_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    unit: str = DEFAULT_UNIT,
    period_s: float | None = None,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Append each interface's throughput to the ``rates`` table as counter samples arrive.

    An out-of-order sample can't change rates that are already published, so it is written to
    the ``late_samples`` table. Baselines never expire.
    """
    unit_bytes = unit_size(unit)
    validate_period(period_s)
    folder = get_job_folder(spark, output_dir, "counter_rate_stream")
    pin_options(folder, unit=unit, period_s=period_s)
    rates = LogTable(folder / "rates", RATES_SCHEMA)
    late_samples = LogTable(folder / "late_samples", SCHEMAS["counters"])

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(
            join_baselines(batch, batch_id, INTERFACE_KEY, folder / "_baselines")
        ) as with_baseline_df:
            deltas_df = with_deltas(with_baseline_df.where(~col("is_late")))
            rates.commit(batch_id, with_rates(deltas_df, unit_bytes, period_s))
            late_samples.commit(batch_id, with_baseline_df.where("is_late"))

    samples_df = filter_complete_samples(
        stream_table(spark, data_dir, "counters", files_per_batch)
    )
    run(folder, poll_s, rates=samples_df.writeStream.foreachBatch(process_batch))
    return rates.read()


def bandwidth_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    iface: str | None = None,
    unit: str | None = None,
    period_s: float = NOMINAL_PERIOD_S,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Append each host's rates and status text to the ``status`` table as raw interface captures arrive.

    Counter deltas are divided by the nominal ``period_s``. Each host's interface and unit are looked
    up when the job starts; ``iface`` and ``unit`` override them.
    """
    routes_df = parse_default_routes(read_table(spark, data_dir, "captures"))
    meter = Meter(
        resolve_host_settings(routes_df, read_table(spark, data_dir, "host_settings")),
        iface,
        unit,
        period_s,
    )
    folder = get_job_folder(spark, output_dir, "bandwidth_status_stream")
    pin_options(folder, period_s=period_s)
    status = LogTable(folder / "status", BANDWIDTH_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with cached(filter_complete_samples(meter.samples(batch))) as samples_df:
            with_baseline_df = join_baselines(
                samples_df, batch_id, INTERFACE_KEY, folder / "_baselines"
            )
            sample_pairs_df = with_baseline_df.where(
                ~col("is_late") & is_within_seconds("previous.ts", "ts", MAX_GAP_S)
            )
            status.commit(
                batch_id, rate_status(with_deltas(sample_pairs_df), meter.period_s)
            )

    captures_df = filter_by_source(
        stream_table(spark, data_dir, "captures", files_per_batch), "net_dev"
    )
    run(folder, poll_s, status=captures_df.writeStream.foreachBatch(process_batch))
    return status.read()
