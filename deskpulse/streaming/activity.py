"""Event-time views of the readings stream: windows, sessions and correlations.

These use only readings within the timestamp tolerance, which bounds how far out of order a row can be.
Results are written immediately and updated until the watermark passes, so a stream's last windows
aren't delayed. A file that arrives out of order still corrects results that were already finalized.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, window

from deskpulse.functions.metrics import POLL_INTERVALS
from deskpulse.functions.severity import CPU_CRITICAL, CPU_WARNING, TEMPERATURE_WARNING
from deskpulse.functions.times import MICROS, floor_time, plus_seconds
from deskpulse.operators.intervals import with_chain_start
from deskpulse.operators.inventory import with_inventory
from deskpulse.operators.joins import Dimension
from deskpulse.operators.resampling import last_per_window
from deskpulse.operators.spans import add_trailing_aggregates
from deskpulse.operators.timeline import max_aggregate, total
from deskpulse.sources.schemas import MESSAGE_KEYS
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import finite_readings, read_table, stream_table
from deskpulse.sources.versioned import OpenClosedTable
from deskpulse.streaming.runner import is_within_tolerance, run
from deskpulse.streaming.settling import Progress, Seen, is_behind_watermark

RESAMPLED_SCHEMA = "host bigint, metric string, window_start timestamp, seq bigint, value double, ts timestamp"
SITE_LOAD_SCHEMA = "site string, window_start timestamp, n_readings bigint, n_critical bigint, sum_pct double, max_pct double"
SESSIONS_SCHEMA = (
    "host bigint, started_at timestamp, ended_at timestamp, n_readings bigint"
)
FINDINGS_SCHEMA = "seq bigint, host bigint, ts timestamp, celsius double, n_cpu bigint, max_cpu double"

LOAD_WINDOW_S, LOAD_SLIDE_S = 300, 60
SESSION_GAP_S = 900
IDLE_LOOKBACK_S = 60


def resample_last_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Maintain the last value of each polling interval in the ``windows`` table.

    Readings outside the timestamp tolerance are quarantined in the ``set_aside`` table.
    """
    folder = get_job_folder(spark, output_dir, "resample_last_stream")
    windows = OpenClosedTable(folder / "windows", RESAMPLED_SCHEMA)
    max_interval_s = max(POLL_INTERVALS.values())

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = Progress.after(batch, batch_id, folder)
        existing_df = windows.unsettled(before=batch_id)
        reopened_df = None
        if progress.has_overtaken:
            finalized_df = windows.settled(batch_id).where(
                col("window_start") > plus_seconds(progress.earliest, -max_interval_s)
            )
            reopened_df = finalized_df.join(
                last_per_window(batch), ["host", "metric", "window_start"], "left_semi"
            )
            existing_df = existing_df.unionByName(reopened_df)
        updated_df = last_per_window(
            existing_df.drop("window_start").unionByName(batch)
        )
        windows.settle(
            batch_id,
            updated_df,
            is_behind_watermark(
                plus_seconds("window_start", max_interval_s), progress.watermark
            ),
            reopened_df,
        )

    readings_df = stream_table(spark, data_dir, "readings", files_per_batch)
    valid_df = readings_df.where(is_within_tolerance())
    quarantined_df = readings_df.where(~is_within_tolerance())
    run(
        folder,
        poll_s,
        windows=valid_df.select(
            *MESSAGE_KEYS, "metric", "value"
        ).writeStream.foreachBatch(process_batch),
        set_aside=quarantined_df.writeStream.format("parquet").option(
            "path", (folder / "set_aside").path
        ),
    )
    return windows.read().drop("ts")


def site_load_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Maintain each site's CPU load over five-minute windows, sliding every minute, in the ``windows`` table.

    Each micro-batch is pre-aggregated by host and minute before the inventory join, so a busy host
    doesn't skew the join and only the aggregates are expanded into sliding windows.
    """
    folder = get_job_folder(spark, output_dir, "site_load_stream")
    windows = OpenClosedTable(folder / "windows", SITE_LOAD_SCHEMA)
    hosts_df = read_table(spark, data_dir, "hosts")

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = Progress.after(batch, batch_id, folder)
        deduplicated_df = Seen.record(batch, batch_id, folder).new_on(progress.days)
        per_minute_df = deduplicated_df.groupBy(
            "host", floor_time("ts", LOAD_SLIDE_S).alias("minute")
        ).agg(
            count("*").alias("n_readings"),
            count_if(col("value") >= CPU_CRITICAL).alias("n_critical"),
            F.sum("value").alias("sum_pct"),
            F.max("value").alias("max_pct"),
        )
        sliding_window = window(
            "minute", f"{LOAD_WINDOW_S} seconds", f"{LOAD_SLIDE_S} seconds"
        )
        new_df = with_inventory(per_minute_df, hosts_df, "site").withColumn(
            "window_start", sliding_window.start
        )
        existing_df = windows.unsettled(before=batch_id)
        reopened_df = None
        if progress.has_overtaken:
            may_overlap = col("window_start") > plus_seconds(
                progress.earliest, -LOAD_WINDOW_S
            )
            reopened_df = (
                windows.settled(batch_id)
                .where(may_overlap)
                .join(new_df, ["site", "window_start"], "left_semi")
            )
            existing_df = existing_df.unionByName(reopened_df)
        sum_exprs = (
            F.sum(name).alias(name) for name in ("n_readings", "n_critical", "sum_pct")
        )
        updated_df = (
            existing_df.unionByName(new_df.select(*existing_df.columns))
            .groupBy("site", "window_start")
            .agg(*sum_exprs, F.max("max_pct").alias("max_pct"))
        )
        is_final = is_behind_watermark(
            plus_seconds("window_start", LOAD_WINDOW_S), progress.watermark
        )
        windows.settle(batch_id, updated_df, is_final, reopened_df)

    cpu_df = finite_readings(
        stream_table(spark, data_dir, "readings", files_per_batch), ["cpu"]
    )
    run(
        folder,
        poll_s,
        windows=cpu_df.where(is_within_tolerance())
        .select(*MESSAGE_KEYS, "value")
        .writeStream.foreachBatch(process_batch),
    )
    mean_pct = (col("sum_pct") / col("n_readings")).alias("mean_pct")
    return windows.read().select(
        "site", "window_start", "n_readings", "n_critical", mean_pct, "max_pct"
    )


def host_sessions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Sessionize each host's readings into the ``sessions`` table, using a 15-minute inactivity gap.

    Readings in the same tumbling window of that length always share a session. Each micro-batch
    is therefore pre-aggregated into partial sessions, which are then merged with the open sessions.
    """
    folder = get_job_folder(spark, output_dir, "host_sessions_stream")
    sessions = OpenClosedTable(folder / "sessions", SESSIONS_SCHEMA)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = Progress.after(batch, batch_id, folder)
        deduplicated_df = Seen.record(batch, batch_id, folder).new_on(progress.days)
        partial_sessions_df = deduplicated_df.groupBy(
            "host", floor_time("ts", SESSION_GAP_S).alias("window")
        ).agg(
            F.min("ts").alias("started_at"),
            F.max("ts").alias("ended_at"),
            count("*").alias("n_readings"),
        )
        intervals_df = sessions.unsettled(before=batch_id).unionByName(
            partial_sessions_df.drop("window")
        )
        reopened_df = None
        if progress.has_overtaken:
            may_overlap = col("ended_at") > plus_seconds(
                progress.earliest, -SESSION_GAP_S
            )
            candidates_df = _get_host_time_ranges(
                batch, SESSION_GAP_S, SESSION_GAP_S
            ).join(sessions.settled(batch_id).where(may_overlap))
            reopened_df = candidates_df.where(
                "ended_at > first AND started_at < last"
            ).drop("first", "last")
            intervals_df = intervals_df.unionByName(reopened_df)
        updated_df = (
            with_chain_start(
                intervals_df, ["host"], max_gap_us=SESSION_GAP_S * MICROS - 1
            )
            .groupBy("host", col("chain_start").alias("started_at"))
            .agg(
                F.max("ended_at").alias("ended_at"),
                F.sum("n_readings").alias("n_readings"),
            )
        )
        is_final = is_behind_watermark(
            plus_seconds("ended_at", SESSION_GAP_S), progress.watermark
        )
        sessions.settle(batch_id, updated_df, is_final, reopened_df)

    readings_df = stream_table(spark, data_dir, "readings", files_per_batch).where(
        is_within_tolerance()
    )
    run(
        folder,
        poll_s,
        sessions=readings_df.select(*MESSAGE_KEYS).writeStream.foreachBatch(
            process_batch
        ),
    )
    return sessions.read()


def hot_while_idle_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Record high temperatures after a minute of low CPU load, a sign of poor cooling, in the ``findings`` table.

    A finding is retracted if a late reading shows that the CPU was actually busy. To detect this,
    each micro-batch recomputes the time range that it affects for each host.
    """
    folder = get_job_folder(spark, output_dir, "hot_while_idle_stream")
    findings = OpenClosedTable(folder / "findings", FINDINGS_SCHEMA)
    is_cpu = col("metric") == "cpu"
    value = col("value")
    ts = col("ts")
    is_affected = ts.between(col("first"), col("last")).eqNullSafe(True)

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        progress = Progress.after(batch, batch_id, folder)
        time_ranges = _get_host_time_ranges(batch, 0, IDLE_LOOKBACK_S)
        days = {
            day + timedelta(days=offset)
            for day in progress.days
            for offset in (-1, 0, 1)
        }
        history_df = Seen.record(batch, batch_id, folder).on(days)
        lookback_df = time_ranges.join(
            history_df.where(ts >= plus_seconds(progress.earliest, -IDLE_LOOKBACK_S))
        )
        lookback_df = lookback_df.where(
            ts.between(plus_seconds("first", -IDLE_LOOKBACK_S), col("last"))
        )
        high_temp_df = lookback_df.where(~is_cpu & is_affected)
        with_load_df = add_trailing_aggregates(
            high_temp_df.select(*MESSAGE_KEYS, value.alias("celsius")),
            lookback_df.where(is_cpu),
            ["host"],
            IDLE_LOOKBACK_S,
            include_start=True,
            n_cpu=total(lit(1)),
            max_cpu=max_aggregate(value),
        )
        unaffected_df = (
            time_ranges.join(findings.unsettled(before=batch_id), "left")
            .where(~is_affected)
            .drop("first", "last")
        )
        updated_df = with_load_df.where(col("max_cpu") < CPU_WARNING).unionByName(
            unaffected_df
        )
        reopened_df = None
        if progress.has_overtaken:
            reopened_df = time_ranges.join(
                findings.settled(batch_id).where(ts >= progress.earliest)
            ).where(is_affected)
        findings.settle(
            batch_id,
            updated_df,
            is_behind_watermark(ts, progress.watermark),
            reopened_df,
        )

    readings_df = finite_readings(
        stream_table(spark, data_dir, "readings", files_per_batch),
        ["cpu", "temperature"],
    )
    filtered_df = readings_df.where(
        is_within_tolerance() & (is_cpu | (value >= TEMPERATURE_WARNING))
    )
    run(
        folder,
        poll_s,
        findings=filtered_df.select(
            *MESSAGE_KEYS, "metric", "value"
        ).writeStream.foreachBatch(process_batch),
    )
    return findings.read()


def _get_host_time_ranges(batch: DataFrame, before_s: int, after_s: int) -> Dimension:
    """Return each host's ``first`` and ``last`` timestamp in a micro-batch, padded by the given seconds."""
    first = plus_seconds(F.min("ts"), -before_s)
    last = plus_seconds(F.max("ts"), after_s)
    return Dimension.of(
        materialize(
            batch.groupBy("host").agg(first.alias("first"), last.alias("last"))
        ),
        ["host"],
    )
