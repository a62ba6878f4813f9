"""Summary tables of the readings, updated incrementally from each daily delivery.

See ``deskpulse.sources.deliveries`` for how these jobs resume and what ``through`` does.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit, struct, when

from deskpulse.functions.times import HOUR, floor_time, utc_day
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.sources.deliveries import get_pending_deliveries
from deskpulse.sources.schemas import EVENT_ORDER, SERIES_KEYS
from deskpulse.sources.sinks import collect_distinct_days
from deskpulse.sources.storage import cached, get_job_folder
from deskpulse.sources.tables import read_gauges
from deskpulse.sources.versioned import DailyTable, LogTable, SnapshotTable

_READING_FIELDS = "seq bigint, ts timestamp, value double, state string"
STATUS_SCHEMA = f"host bigint, metric string, {_READING_FIELDS}"
MERGE_LOG_SCHEMA = (
    f"batch_day date, host bigint, metric string, outcome string, {_READING_FIELDS}"
)

HOURLY_SCHEMA = (
    "host bigint, metric string, hour_start timestamp, n_readings bigint, min_value double, max_value double, "
    "sum_value double, newest struct<ts: timestamp, seq: bigint, value: double>, n_batches int, day date"
)
HOURLY_MERGE_FUNCTIONS = {
    "n_readings": F.sum,
    "min_value": F.min,
    "max_value": F.max,
    "sum_value": F.sum,
    "newest": F.max,
    "n_batches": F.sum,
}


def latest_status_merge(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Upsert each delivery's latest reading per host and metric into ``current``; return the merge ``log``.

    The logged outcome is ``inserted``, ``updated``, or ``stale`` if the stored reading is at least as recent.
    """
    folder = get_job_folder(spark, output_dir, "latest_status_merge")
    current = SnapshotTable(folder / "current", STATUS_SCHEMA)
    log = LogTable(folder / "log", MERGE_LOG_SCHEMA)
    reading = struct(*EVENT_ORDER, "value", "state")
    incoming = col("offered")
    existing = col("held")
    outcome = (
        when(existing.isNull(), "inserted")
        .when(incoming > existing, "updated")
        .when(incoming <= existing, "stale")
    )

    for version, revision, day, delivery in get_pending_deliveries(
        read_gauges(spark, data_dir), current, through
    ):
        merged = (
            delivery.groupBy(*SERIES_KEYS)
            .agg(F.max(reading).alias("offered"))
            .join(
                current.read(before=version).select(
                    *SERIES_KEYS, reading.alias("held")
                ),
                list(SERIES_KEYS),
                "full",
            )
            .select(
                *SERIES_KEYS,
                outcome.alias("outcome"),
                greatest(incoming, existing).alias("kept"),
            )
            .select(lit(day).alias("batch_day"), *SERIES_KEYS, "outcome", "kept.*")
        )
        with cached(merged):
            log.commit(version, merged.where(col("outcome").isNotNull()), revision)
            current.commit(version, merged, revision)
    return log.read()


def hourly_rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Maintain hourly statistics per host and metric, rewriting day partitions that receive late readings.

    The aggregates are mergeable, so earlier deliveries don't need to be reread.
    """
    summary = DailyTable(
        get_job_folder(spark, output_dir, "hourly_rollup_backfill"), HOURLY_SCHEMA
    )
    group_keys = (*SERIES_KEYS, "hour_start", "day")

    for version, revision, _, delivery in get_pending_deliveries(
        read_gauges(spark, data_dir), summary, through
    ):
        readings = delivery.select(
            *SERIES_KEYS, *EVENT_ORDER, "value", utc_day("ts").alias("day")
        )
        new_stats = (
            deduplicate_messages(readings)
            .withColumn("hour_start", floor_time("ts", HOUR))
            .groupBy(*group_keys)
            .agg(
                count("*").alias("n_readings"),
                F.min("value").alias("min_value"),
                F.max("value").alias("max_value"),
                F.sum("value").alias("sum_value"),
                F.max(struct(*EVENT_ORDER, "value")).alias("newest"),
                lit(1).alias("n_batches"),
            )
        )
        partial_stats = summary.read(
            collect_distinct_days(readings), before=version
        ).unionByName(new_stats)
        merged = partial_stats.groupBy(*group_keys).agg(
            *(merge(name).alias(name) for name, merge in HOURLY_MERGE_FUNCTIONS.items())
        )
        summary.commit(version, merged, revision)

    return summary.read().select(
        *SERIES_KEYS,
        "hour_start",
        "n_readings",
        "min_value",
        "max_value",
        (col("sum_value") / col("n_readings")).alias("mean_value"),
        col("newest.value").alias("newest_value"),
        "n_batches",
    )
