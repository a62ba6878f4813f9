"""Retention and downsampling for the readings table."""

import logging
import math
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, timestamp_micros, unix_micros

from deskpulse.functions.times import HOUR, floor_time, plus_seconds, utc_day
from deskpulse.operators.spreading import deduplicate_messages, repartition_by_keys
from deskpulse.sources.schemas import EVENT_ORDER
from deskpulse.sources.sinks import collect_distinct_days
from deskpulse.sources.storage import get_job_folder
from deskpulse.sources.tables import finite_readings, read_table
from deskpulse.sources.versioned import DailyTable, SnapshotTable

log = logging.getLogger(__name__)

STORE_SCHEMA = "seq bigint, host bigint, ts timestamp, metric string, value double, state string, stands_for bigint, day date"
BOOKMARKS_SCHEMA = "seq bigint, received_at timestamp"
DOWNSAMPLE_WINDOW_S = 300


def readings_retention(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    keep_hours: int = 48,
) -> DataFrame:
    """Maintain a readings table with recent days at full resolution and older days downsampled to five minutes.

    Each run commits up to two versions. The even version ingests readings received since the last
    run. The following odd version downsamples any remaining days that ended at least ``keep_hours``
    before the latest arrival. The input is not modified. Folders superseded by these versions are
    logged and can be deleted to reclaim space.
    """
    folder = get_job_folder(spark, output_dir, "readings_retention")
    store = DailyTable(folder, STORE_SCHEMA)
    bookmarks = SnapshotTable(folder / "_last_arrivals", BOOKMARKS_SCHEMA)
    readings = read_table(spark, data_dir, "readings")
    _ingest_new_readings(readings, store, bookmarks)
    if next_version := store.versions.next_number():
        cutoff = utc_day(plus_seconds(F.max("received_at"), -keep_hours * HOUR))
        _downsample_old_days(
            store,
            bookmarks.read(before=next_version).agg(cutoff).first()[0],
            version=(next_version - 1) | 1,
        )
    for path in store.superseded():
        log.info("no longer needed: %s", path)
    return store.read().drop("day")


def _ingest_new_readings(
    readings: DataFrame, store: DailyTable, bookmarks: SnapshotTable
) -> None:
    """Ingest new readings incrementally.

    ``bookmarks`` lists the readings ingested at the latest ``received_at``, since more may arrive with that timestamp.
    """
    received_at = col("received_at")

    def get_max_received_at(df: DataFrame) -> Column:
        return timestamp_micros(lit(df.agg(unix_micros(F.max(received_at))).first()[0]))

    last_ingested = bookmarks.read(before=store.versions.next_number())
    if not last_ingested.isEmpty():
        readings = readings.where(
            received_at >= get_max_received_at(last_ingested)
        ).join(last_ingested, "seq", "left_anti")
    new_readings = readings.drop("received_at").withColumns(
        {"stands_for": lit(1), "day": utc_day("ts")}
    )
    if days := collect_distinct_days(new_readings):
        # An interrupted run may have committed bookmarks without their data. Skip that version number.
        version = 2 * math.ceil(bookmarks.versions.next_number() / 2)
        seen = last_ingested.unionByName(readings.select(*last_ingested.columns))
        bookmarks.commit(
            version, seen.where(received_at == get_max_received_at(readings))
        )
        store.commit(
            version,
            deduplicate_messages(
                new_readings, clustered_by=("day", "metric")
            ).unionByName(store.read(days)),
        )


def _downsample_old_days(store: DailyTable, cutoff: date, version: int) -> None:
    ingest_paths = {
        folder.path
        for number, folder in store.versions.complete().items()
        if number % 2 == 0
    }
    eligible_days = [
        day
        for day, folder in store.days().items()
        if day < cutoff and folder.parent.path in ingest_paths
    ]
    if eligible_days:
        keys = ("day", "metric", "host", "window")
        windowed = finite_readings(store.read(eligible_days)).withColumn(
            "window", floor_time("ts", DOWNSAMPLE_WINDOW_S)
        )
        downsampled = (
            repartition_by_keys(windowed, keys, in_ranges=True)
            .groupBy(*keys)
            .agg(
                F.max(struct(*EVENT_ORDER, "value", "state")).alias("last"),
                F.sum("stands_for").alias("stands_for"),
            )
        )
        store.restate(version, downsampled.select("*", "last.*"), eligible_days)
