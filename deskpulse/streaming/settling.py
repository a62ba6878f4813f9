"""Watermark and deduplication state for results that are written immediately and updated until finalized.

A row within the timestamp tolerance can only be behind the watermark if its file arrived out of order.
Such late rows are still processed: the few finalized results that they affect are reopened and rewritten.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
)

from deskpulse.functions.times import MICROS, utc_day
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from deskpulse.streaming.runner import WATERMARK_DELAY_S


def is_behind_watermark(event_time: Column, watermark: Column) -> Column:
    """Return whether ``event_time`` is at or before the watermark, or false if there is no watermark."""
    return (event_time <= watermark).eqNullSafe(True)


@dataclass(frozen=True)
class Progress:
    """Event-time progress after a micro-batch of in-tolerance rows. ``days`` and ``earliest`` cover only that batch."""

    days: list[date]
    earliest: Column
    watermark: Column
    has_overtaken: bool

    @classmethod
    def after(cls, batch: DataFrame, batch_id: int, folder: Folder) -> "Progress":
        """Compute progress after a micro-batch, and persist the watermark in the job's ``folder`` for the next one."""
        watermark_table = SnapshotTable(folder / "_watermark", "watermark_us bigint")
        event_time_us = unix_micros("ts")
        (previous_watermark_us,) = watermark_table.read(before=batch_id).first() or [
            None
        ]
        days, earliest_us, batch_watermark_us = batch.agg(
            collect_set(utc_day("ts")),
            F.min(event_time_us),
            F.max(event_time_us) - WATERMARK_DELAY_S * MICROS,
        ).first()
        watermark_us = greatest(
            lit(previous_watermark_us).cast("bigint"), lit(batch_watermark_us)
        )
        watermark_table.commit(
            batch_id,
            folder.spark.range(1, numPartitions=1).select(
                watermark_us.alias("watermark_us")
            ),
        )
        earliest = timestamp_micros(lit(earliest_us).cast("bigint"))
        has_late_rows = (
            None not in (previous_watermark_us, earliest_us)
            and earliest_us <= previous_watermark_us
        )
        return cls(days, earliest, timestamp_micros(watermark_us), has_late_rows)


@dataclass(frozen=True)
class Seen:
    """A stream's deduplicated rows, partitioned by day and tagged with the ID of their first micro-batch.

    Unlike streaming ``dropDuplicates``, this needs no watermark to stay efficient, so it detects duplicates
    however late they arrive. It also allows map-side deduplication.
    """

    table: AppendTable
    number: int

    @classmethod
    def record(cls, batch: DataFrame, batch_id: int, folder: Folder) -> "Seen":
        """Append the new rows of a micro-batch. Replays are idempotent."""
        distinct_df = batch.distinct().withColumns(
            {"batch": lit(batch_id).cast("bigint"), "day": utc_day("ts")}
        )
        table = AppendTable(folder / "seen", distinct_df.schema)
        table.add(distinct_df, clustered=True)
        return cls(table, batch_id)

    def on(self, days: Iterable[date]) -> DataFrame:
        """Read all rows recorded so far for the given days."""
        return self.table.read(days).drop("batch", "day")

    def new_on(self, days: Iterable[date]) -> DataFrame:
        """Read the rows for the given days that first appeared in this micro-batch."""
        return (
            self.table.read(days)
            .where(col("batch") == self.number)
            .drop("batch", "day")
        )
