"""Transformations shared by the batch and streaming bandwidth jobs."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    max_by,
    struct,
    when,
    xxhash64,
)

from deskpulse.functions.display import format_rates
from deskpulse.functions.times import utc_day
from deskpulse.functions.units import DEFAULT_UNIT, unit_size, unit_size_of
from deskpulse.operators.interfaces import resolve_primary_interfaces
from deskpulse.operators.joins import Dimension
from deskpulse.operators.rates import (
    COUNTERS,
    INTERFACE_KEY,
    validate_period,
    with_rates,
)
from deskpulse.operators.settings import SETTINGS, get_effective_overrides
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.network import parse_interface_counters
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS
from deskpulse.sources.storage import materialize

SERIES_KEY = (*INTERFACE_KEY, "unit")
HOST_DAY_KEY = ("host", "day")
METERED_DAYS_SCHEMA = (
    "host bigint, iface string, unit string, day date, mark decimal(38,0), "
    "ts timestamp, seq bigint, rx_bytes bigint, tx_bytes bigint"
)


def resolve_host_settings(routes: DataFrame, overrides: DataFrame) -> Dimension:
    """Return a snapshot of ``own_iface`` and ``own_unit`` for hosts that have at least one of them."""
    ifaces = resolve_primary_interfaces(routes, overrides).select(
        "host", col("iface").alias("own_iface")
    )
    units = get_effective_overrides(overrides, {"unit": SETTINGS["unit"]})
    host_settings = ifaces.join(
        units.select("host", col("value").alias("own_unit")), "host", "full"
    )
    return Dimension.of(materialize(host_settings), ["host"])


@dataclass(frozen=True)
class Meter:
    """Measures bandwidth using ``resolve_host_settings``, with optional global ``iface`` and ``unit`` overrides.

    Rates are per second, based on the nominal ``period_s`` if set and on elapsed time otherwise.
    """

    choices: Dimension
    iface: str | None = None
    unit: str | None = None
    period_s: float | None = None

    def __post_init__(self) -> None:
        validate_period(self.period_s)
        unit_size(self.unit or DEFAULT_UNIT)

    def samples(self, captures: DataFrame) -> DataFrame:
        """Parse each ``net_dev`` capture into its host's ``iface``, ``unit`` and counters (null if missing)."""
        # Wrap in a generator so the payload is parsed once, rather than once per counter and per counter filter.
        counters = inline(array(parse_interface_counters("payload", col("iface"))))
        return self._chosen(captures).select(
            *MESSAGE_KEYS, "received_at", "iface", "unit", counters
        )

    def metered_days(self, samples: DataFrame) -> DataFrame:
        """Return the last sample per host and day, with a checksum (``mark``) of the day's captures and settings."""
        days = samples.groupBy(*SERIES_KEY, utc_day("ts").alias("day")).agg(
            self._mark(), _last_sample_agg()
        )
        return days.select(*SERIES_KEY, "day", "mark", "closing.*")

    def compare_days(self, captures: DataFrame, processed_days: DataFrame) -> DataFrame:
        """Join each host and day in ``captures`` to its ``metered_days`` row and add an ``is_stale`` flag.

        Each day depends on the previous one, so a host's days are stale from the first new or changed checksum
        onward. Payloads are not read.
        """
        with_settings = self._chosen(captures.drop("payload"))
        checksums = with_settings.groupBy("host", utc_day("ts").alias("day")).agg(
            self._mark()
        )
        is_stale = bool_or(col("seq").isNull()).over(
            Window.partitionBy("host").orderBy("day")
        )
        return checksums.join(
            processed_days, [*HOST_DAY_KEY, "mark"], "left"
        ).withColumn("is_stale", is_stale)

    def _chosen(self, captures: DataFrame) -> DataFrame:
        return self.choices.join(
            filter_by_source(captures, "net_dev"), "left"
        ).withColumns(
            {
                "iface": coalesce(lit(self.iface or None), "own_iface"),
                "unit": coalesce(lit(self.unit or None), "own_unit", lit(DEFAULT_UNIT)),
            }
        )

    def _mark(self) -> Column:
        row_hash = xxhash64("seq", "iface", "unit", lit(self.period_s).cast("double"))
        return F.sum(row_hash.cast("decimal(28,0)")).alias("mark")


def get_last_samples(samples: DataFrame) -> DataFrame:
    """Return the sample to resume each series from: the latest with counters, or else the latest overall."""
    return (
        samples.groupBy(*SERIES_KEY)
        .agg(_last_sample_agg())
        .select(*SERIES_KEY, "closing.*")
    )


def rate_status(
    deltas: DataFrame, period_s: float | None = None, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute rates and status text from counter deltas in each row's ``unit``, dropping rows with an unknown unit."""
    with_unit_size = deltas.withColumn("unit_bytes", unit_size_of(col("unit"))).dropna(
        subset="unit_bytes"
    )
    return with_rates(with_unit_size, col("unit_bytes"), period_s).select(
        *MESSAGE_KEYS,
        "iface",
        "unit",
        *keep,
        "rx_rate",
        "tx_rate",
        format_rates(col("rx_rate"), col("tx_rate"), col("unit")).alias("full_text"),
    )


def find_metering_problems(samples: DataFrame) -> DataFrame:
    """Find hosts in the output of ``Meter.samples`` that can't be metered, with one row per ``problem``."""
    hosts = samples.groupBy("host", "iface", "unit").agg(
        count("rx_bytes").alias("n_samples")
    )
    problems = array(
        when(unit_size_of(col("unit")).isNull(), "bad_unit"),
        when(col("iface").isNull(), "no_interface").when(
            col("n_samples") == 0, "interface_not_reported"
        ),
    )
    return hosts.select(
        "host", "iface", "unit", explode(array_compact(problems)).alias("problem")
    )


def _last_sample_agg() -> Column:
    sort_key = struct(col("rx_bytes").isNotNull(), *EVENT_ORDER)
    return max_by(struct(*EVENT_ORDER, *COUNTERS), sort_key).alias("closing")
