"""Order-dependent incremental tables, where late rows in a daily delivery trigger a partial replay of history.

See ``deskpulse.sources.deliveries`` for how these jobs resume and what ``through`` does.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    min_by,
    struct,
    when,
)

from deskpulse.functions.times import utc_day
from deskpulse.operators.joins import Dimension
from deskpulse.operators.rates import (
    INTERFACE_KEY,
    filter_complete_samples,
    compute_counter_deltas,
)
from deskpulse.operators.runs import summarize_runs
from deskpulse.operators.selection import newest
from deskpulse.parsers.captures import filter_by_source
from deskpulse.parsers.devices import SINGLE_VALUE_SOURCES, parse_single_values
from deskpulse.sources.deliveries import get_pending_deliveries
from deskpulse.sources.schemas import EVENT_ORDER
from deskpulse.sources.storage import cached, get_job_folder
from deskpulse.sources.tables import read_table
from deskpulse.sources.versioned import DailyLogTable, DailyTable, SnapshotTable

_SAMPLE_FIELDS = "ts timestamp, seq bigint, rx_bytes bigint, tx_bytes bigint"
CLOSING_SAMPLES_SCHEMA = f"host bigint, iface string, {_SAMPLE_FIELDS}"
SAMPLES_SCHEMA = f"{CLOSING_SAMPLES_SCHEMA}, day date"
LEDGER_SCHEMA = (
    "host bigint, iface string, day date, rx_total bigint, tx_total bigint, n_pairs bigint, n_resets bigint, "
    f"opening struct<{_SAMPLE_FIELDS}>"
)

DEVICE_KEYS = ("host", "attribute")
OBSERVATIONS_SCHEMA = (
    "seq bigint, host bigint, ts timestamp, attribute string, value string, day date"
)
HISTORY_SCHEMA = (
    "first_seq bigint, host bigint, attribute string, value string, valid_from timestamp, valid_to timestamp, "
    "n_captures bigint, day date"
)

# Periods are partitioned by end date; open periods use this sentinel.
OPEN_END_DATE = date.max


def traffic_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Maintain daily byte totals per interface, handling counter resets, day boundaries and late samples.

    Each interface is recomputed from the ``samples`` table, starting at its earliest day in the delivery.
    The preceding baseline sample is a day's ``opening`` in ``ledger`` or, if none of those days is
    there yet, the interface's row in ``closings``. Earlier days aren't read.
    """
    folder = get_job_folder(spark, output_dir, "traffic_ledger")
    samples = DailyLogTable(folder / "samples", SAMPLES_SCHEMA)
    ledger = DailyTable(folder / "ledger", LEDGER_SCHEMA)
    closings = SnapshotTable(folder / "closings", CLOSING_SAMPLES_SCHEMA)
    counters = filter_complete_samples(read_table(spark, data_dir, "counters"))
    needs_recompute = col("day") >= col("since")

    for version, revision, _, delivery in get_pending_deliveries(
        counters, ledger, through
    ):
        samples.commit(version, delivery.withColumn("day", utc_day("ts")), revision)
        new_samples, first_day = samples.read_version(version), min(
            samples.days_of(version)
        )
        previous_closings = closings.read(before=version)
        closings.commit(
            version,
            newest(
                previous_closings.unionByName(new_samples.drop("day")), INTERFACE_KEY
            ),
            revision,
        )

        affected_keys = _get_earliest_affected_times(new_samples, INTERFACE_KEY, "day")
        entries = ledger.read(
            [day for day in ledger.days(version) if day >= first_day], before=version
        )
        baseline_candidates = affected_keys.join(
            entries.select(*INTERFACE_KEY, "opening.*").unionByName(previous_closings)
        )
        baselines = newest(
            baseline_candidates.where(utc_day("ts") < col("since")), INTERFACE_KEY
        )
        replayed = (
            affected_keys.join(samples.read(since=first_day, before=version + 1))
            .where(needs_recompute)
            .drop("day")
        )
        with cached(replayed.unionByName(baselines)) as replay_input:
            deltas = compute_counter_deltas(
                replay_input, keys=(*INTERFACE_KEY, "since")
            ).withColumn("day", utc_day("ts"))
            unchanged = (
                affected_keys.join(entries, "left")
                .where(~needs_recompute.eqNullSafe(True))
                .drop("since")
            )
            ledger.commit(
                version,
                _aggregate_daily_totals(deltas.where(needs_recompute)).unionByName(
                    unchanged
                ),
                revision,
            )
    return ledger.read().where(col("n_pairs") > 0).drop("opening")


def device_state_history(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Maintain an SCD Type 2 history of each host's power profile, keyboard layout and brightness.

    A late capture may split a stored period, so each attribute's ``history`` is rebuilt from the
    stored ``observations``, starting at its earliest capture in the delivery.
    Periods that ended on earlier days aren't read or rewritten.
    """
    folder = get_job_folder(spark, output_dir, "device_state_history")
    observations = DailyLogTable(folder / "observations", OBSERVATIONS_SCHEMA)
    history = DailyTable(folder / "history", HISTORY_SCHEMA)
    captures = filter_by_source(
        read_table(spark, data_dir, "captures"), *SINGLE_VALUE_SOURCES
    )
    since = col("since")
    needs_rebuild = since.isNotNull() & (
        col("valid_to").isNull() | (col("valid_to") >= since)
    )
    end_day = coalesce(utc_day("valid_to"), lit(OPEN_END_DATE))

    for version, revision, _, delivery in get_pending_deliveries(
        captures, history, through
    ):
        values = parse_single_values(delivery, *SINGLE_VALUE_SOURCES).distinct()
        observations.commit(version, values.withColumn("day", utc_day("ts")), revision)
        incoming = observations.read_version(version)
        affected_keys = _get_earliest_affected_times(incoming, DEVICE_KEYS, "ts")
        first_day = min(observations.days_of(version), default=OPEN_END_DATE)
        existing = observations.read(since=first_day, before=version).withColumn(
            "counted", lit(True)
        )
        replayed = affected_keys.join(
            existing.unionByName(incoming, allowMissingColumns=True)
        ).where(col("ts") >= since)
        days = [day for day in history.days(version) if day >= first_day]
        periods = affected_keys.join(
            history.read(days, before=version).drop("day"), "left"
        )
        with cached(
            _with_carried_period(replayed, periods.where(needs_rebuild))
        ) as replay_input:
            rebuilt = _build_validity_periods(replay_input).unionByName(
                periods.where(~needs_rebuild).drop("since")
            )
            history.restate(version, rebuilt.withColumn("day", end_day), days, revision)
    return history.read().drop("day")


def _get_earliest_affected_times(
    incoming: DataFrame, keys: Sequence[str], time_col: str
) -> Dimension:
    return Dimension.of(
        incoming.groupBy(*keys).agg(F.min(time_col).alias("since")), keys
    )


def _aggregate_daily_totals(deltas: DataFrame) -> DataFrame:
    return deltas.groupBy(*INTERFACE_KEY, "day").agg(
        coalesce(F.sum("rx_delta"), lit(0)).alias("rx_total"),
        coalesce(F.sum("tx_delta"), lit(0)).alias("tx_total"),
        count("is_reset").alias("n_pairs"),
        count_if("is_reset").alias("n_resets"),
        min_by("previous", struct(*EVENT_ORDER)).alias("opening"),
    )


def _with_carried_period(replayed: DataFrame, affected_periods: DataFrame) -> DataFrame:
    """Assign weight 1 to each replayed observation and add a seed row for the period active at replay start.

    The seed row's weight is the number of captures in the affected periods that aren't replayed.
    """
    start = struct(
        col("valid_from").alias("ts"), col("first_seq").alias("seq"), "value"
    )
    starts_before_replay = col("valid_from") < col("since")
    period_weights = affected_periods.select(
        *DEVICE_KEYS,
        col("n_captures").alias("weight"),
        when(starts_before_replay, start).alias("start"),
    )
    retractions = replayed.where("counted").select(
        *DEVICE_KEYS, lit(-1).alias("weight")
    )
    seed_rows = (
        period_weights.unionByName(retractions, allowMissingColumns=True)
        .groupBy(*DEVICE_KEYS)
        .agg(F.max("start").alias("start"), F.sum("weight").alias("weight"))
        .where(col("start").isNotNull())
        .select(*DEVICE_KEYS, "start.*", "weight")
    )
    return replayed.select(
        *DEVICE_KEYS, *EVENT_ORDER, "value", lit(1).alias("weight")
    ).unionByName(seed_rows)


def _build_validity_periods(observations: DataFrame) -> DataFrame:
    """Collapse weighted observations into one row per run of consecutive equal values."""
    runs = summarize_runs(
        observations, DEVICE_KEYS, "value", n_captures=F.sum("weight")
    )
    periods = runs.withColumnsRenamed(
        {"started_at": "valid_from", "followed_at": "valid_to"}
    )
    return periods.drop("ended_at", "preceded_at")
