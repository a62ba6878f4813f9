"""Compute traffic and throughput from cumulative byte counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when

from deskpulse.functions.times import MICROS, micros_between
from deskpulse.functions.units import DEFAULT_UNIT, unit_size
from deskpulse.operators.timeline import Timeline
from deskpulse.sources.schemas import EVENT_ORDER

INTERFACE_KEY = ("host", "iface")
COUNTERS = ("rx_bytes", "tx_bytes")
RATE_COLUMNS = ("seq", "host", "iface", "ts", "rx_rate", "tx_rate", "total_rate")


def filter_complete_samples(counters: DataFrame) -> DataFrame:
    """Keep samples where both counters are non-null."""
    return counters.where(col("rx_bytes").isNotNull() & col("tx_bytes").isNotNull())


def with_deltas(samples: DataFrame) -> DataFrame:
    """Compute deltas between each sample and its ``previous`` struct.

    Adds ``elapsed_us``, ``is_reset`` (a counter decreased due to a reboot or wraparound) and the bytes
    transferred, ``rx_delta`` and ``tx_delta``, which are null across a reset. All four are null
    if there is no previous sample.
    """
    rx, tx = col("rx_bytes"), col("tx_bytes")
    previous_rx = col("previous.rx_bytes")
    previous_tx = col("previous.tx_bytes")
    is_reset = (rx < previous_rx) | (tx < previous_tx)
    return samples.withColumns(
        {
            "elapsed_us": micros_between("previous.ts", "ts"),
            "is_reset": is_reset,
            "rx_delta": when(~is_reset, rx - previous_rx),
            "tx_delta": when(~is_reset, tx - previous_tx),
        }
    )


def compute_counter_deltas(
    counters: DataFrame, keys: Sequence[str] = INTERFACE_KEY
) -> DataFrame:
    """Deduplicate complete samples and compare each with the previous one using ``with_deltas``."""
    samples = filter_complete_samples(counters).select(*keys, *EVENT_ORDER, *COUNTERS)
    return with_deltas(
        Timeline.with_previous(samples, keys, EVENT_ORDER, *COUNTERS).rows
    )


def with_rates(
    deltas: DataFrame, unit_bytes: Column | int, period_s: float | None = None
) -> DataFrame:
    """Add rates in units per second, keeping only rows with positive elapsed time and no counter reset.

    Deltas are divided by the elapsed time, or by the nominal ``period_s`` if provided.
    """
    validate_period(period_s)
    duration_us = col("elapsed_us") if period_s is None else lit(period_s * MICROS)

    def compute_rate(delta_col: str) -> Column:
        return (
            col(delta_col).cast("double")
            * MICROS
            / (duration_us.cast("double") * unit_bytes)
        )

    valid_deltas = deltas.where(~col("is_reset") & (col("elapsed_us") > 0))
    rates = valid_deltas.withColumns(
        {"rx_rate": compute_rate("rx_delta"), "tx_rate": compute_rate("tx_delta")}
    )
    return rates.withColumn("total_rate", col("rx_rate") + col("tx_rate"))


def validate_period(period_s: float | None) -> None:
    """Raise ``ValueError`` if the nominal period is set but not positive."""
    if period_s is not None and not period_s > 0:
        raise ValueError(
            f"the period must be a positive number of seconds, not {period_s}"
        )


def counter_rate(
    counters: DataFrame, unit: str = DEFAULT_UNIT, period_s: float | None = None
) -> DataFrame:
    """Compute receive, transmit and total throughput for each interface sample.

    The first sample after a reset produces no rate, but serves as the baseline for the next one.
    """
    unit_bytes = unit_size(unit)
    return with_rates(compute_counter_deltas(counters), unit_bytes, period_s).select(
        *RATE_COLUMNS
    )
