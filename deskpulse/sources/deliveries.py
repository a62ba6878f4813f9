"""Incremental reads of a feed as daily deliveries.

A *delivery* is the batch of rows that the collector received on one UTC date. Deliveries are applied
in date order, and each is committed as the table version numbered after its date. A job can therefore
be rerun or interrupted at any time, and it resumes from the last completed delivery.

A delivery may receive late rows, even after later deliveries have arrived. In that case, it and all
subsequent deliveries are replayed on top of the preceding table state. The tables retain the history
needed to replay their last ``REVISABLE_VERSIONS`` deliveries. If an older one receives late rows, the
job fails rather than silently dropping them.

Late rows are detected by row count, so a day may only be appended to or deleted in full, oldest
day first. Each run counts the rows of the days still in the feed, without reading their payloads.
"""

from datetime import date, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from deskpulse.functions.times import midnight, utc_day
from deskpulse.sources.versioned import REVISABLE_VERSIONS, VersionedTable

_VERSION_FORMAT = "%Y%m%d"


class Delivery(NamedTuple):
    """One day's rows and their table version. ``revision`` is the cumulative row count through that day."""

    version: int
    revision: int
    day: date
    rows: DataFrame


def get_pending_deliveries(
    feed: DataFrame, table: VersionedTable, through: date | None = None
) -> list[Delivery]:
    """Return all deliveries starting at the first that is new or has late rows. New ones stop at ``through``."""
    received_at = col("received_at")
    committed = table.versions.revisions()
    daily_counts = feed.groupBy(utc_day(received_at)).count().dropna().collect()
    available = {_day_to_version(day): (day, n_rows) for day, n_rows in daily_counts}
    if through:
        max_version = max([_day_to_version(through), *committed])
        available = {
            version: delivery
            for version, delivery in available.items()
            if version <= max_version
        }
    last_closed_version = max(list(committed)[:-REVISABLE_VERSIONS], default=0)

    pending, cumulative_count = [], 0
    for version in sorted({*committed, *available}):
        day, n_rows = available.get(version, (None, 0))
        if version < last_closed_version and version not in committed:
            # Cleanup may have removed this version. The next version's revision includes its rows.
            cumulative_count += n_rows
        elif n_rows and cumulative_count + n_rows > committed.get(version, 0):
            if version <= last_closed_version:
                raise ValueError(
                    f"rows have landed by {day}, which is closed; rebuild in another output folder"
                )
            cumulative_count += n_rows
            day_filter = (received_at >= midnight(day)) & (
                received_at < midnight(day + timedelta(days=1))
            )
            pending.append(
                Delivery(version, cumulative_count, day, feed.where(day_filter))
            )
        elif pending:
            raise ValueError(
                f"rows have landed for {pending[0].day}, but the input lacks later rows to apply again"
            )
        else:
            cumulative_count = committed[version]
    return pending


def _day_to_version(day: date) -> int:
    return int(day.strftime(_VERSION_FORMAT))
