"""Versioned Parquet tables for results that are updated over time.

Plain Parquet can't be updated in place atomically, so each change is written to a new version
directory that becomes visible only once its commit marker exists. A failed job leaves the previous
state readable, and recommitting a version is a no-op, which makes daily batches and micro-batches
safe to replay. Only one job may write at a time.
If a version's input has grown, it is rewritten with a higher *revision*, which supersedes it.

This module never deletes data. ``superseded`` lists the directories that are safe to clean up.
"""

import logging
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when
from pyspark.sql.types import StructType

from deskpulse.operators.joins import Dimension
from deskpulse.operators.selection import newest
from deskpulse.sources.schemas import to_struct_type
from deskpulse.sources.sinks import collect_distinct_days
from deskpulse.sources.storage import Folder, cached, materialize

log = logging.getLogger(__name__)

FULL_EVERY = 32
# Number of most recent versions that can still be revised in a table that uses revisions.
REVISABLE_VERSIONS = 14

_COMMIT_MARKER = "_complete"
_WRITTEN_IN = "written_in"


class VersionStore:
    """Manages numbered, write-once version directories under a root directory."""

    def __init__(self, folder: Folder):
        self.folder = folder

    def complete(self, before: int | None = None) -> dict[int, Folder]:
        """Return the committed versions in ascending order, optionally only those below ``before``."""
        committed = self._matching("*")
        return {
            version: committed[version]
            for version in sorted(committed)
            if before is None or version < before
        }

    def find(self, version: int) -> Folder | None:
        """Return a version's directory, or None if it isn't committed."""
        return self._matching(f"{version:010d}").get(version)

    def newest(self, before: int | None = None) -> Folder | None:
        """Return the directory of the latest committed version, optionally below ``before``, or None."""
        previous = self.find(before - 1) if before else None
        return previous or next(reversed(self.complete(before).values()), None)

    def next_number(self) -> int:
        """Return the version number that follows the latest committed one."""
        return max(self.complete(), default=-1) + 1

    def revisions(self) -> dict[int, int]:
        """Return the current revision of each committed version, in ascending version order."""
        return {
            version: _parse_revision(folder.path)
            for version, folder in self.complete().items()
        }

    def replaced(self) -> list[Folder]:
        """Return the committed directories that a higher revision has superseded."""
        current_paths = {folder.path for folder in self.complete().values()}
        return [
            folder
            for _, folder in self._revisions("*")
            if folder.path not in current_paths
        ]

    @contextmanager
    def writing(self, version: int, revision: int = 0) -> Iterator[Folder]:
        """Yield a new version directory, and write its commit marker if the block succeeds."""
        attempt_dir = (
            self.folder / f"version={version:010d}-{uuid.uuid4().hex[:8]}-r{revision}"
        )
        yield attempt_dir
        (attempt_dir / _COMMIT_MARKER).create()
        log.info("stored version %d of %s", version, self.folder.path)

    def _matching(self, version_glob: str) -> dict[int, Folder]:
        return dict(self._revisions(version_glob))

    def _revisions(self, version_glob: str) -> list[tuple[int, Folder]]:
        """Return the version number and directory of each committed revision, in ascending revision order."""
        return [
            (int(name.removeprefix("version=").partition("-")[0]), self.folder / name)
            for name in sorted(
                self.folder.names(f"version={version_glob}-*"), key=_parse_revision
            )
            if (self.folder / name / _COMMIT_MARKER).exists()
        ]


class VersionedTable:
    """Base class for versioned Parquet tables. Subclasses define how versions are combined on read.

    Writers must provide a schema. Readers may omit it if the table is not empty.
    """

    partition_by: Sequence[str] = ()

    def __init__(self, folder: Folder, schema: StructType | str | None = None):
        self.folder = folder
        self.schema = schema and to_struct_type(schema)
        self.versions = VersionStore(folder)

    def has(self, version: int, revision: int = 0) -> bool:
        """Return whether the version is committed at the given revision or higher."""
        folder = self.versions.find(version)
        return folder is not None and _parse_revision(folder.path) >= revision

    def commit(self, version: int, rows: DataFrame, revision: int = 0) -> None:
        """Write the rows as a version, conformed to the table schema, unless it is already committed."""
        if not self.has(version, revision):
            with self.versions.writing(version, revision) as folder:
                self._write(rows, folder)

    def superseded(self) -> list[str]:
        """Return the paths of directories that no job will read again."""
        return [folder.path for folder in self._outdated() + self.versions.replaced()]

    def _outdated(self) -> list[Folder]:
        return []

    def _write(self, rows: DataFrame, folder: Folder) -> None:
        typed_df = rows.select(
            *(col(field.name).cast(field.dataType) for field in self.schema)
        )
        typed_df.write.partitionBy(*self.partition_by).parquet(folder.path)

    def _read(self, folders: Iterable[Folder | None]) -> DataFrame:
        paths = [folder.path for folder in folders if folder]
        reader = self.folder.spark.read
        if paths and self.partition_by:
            reader = reader.option("basePath", self.folder.path)
        if self.schema is None:
            return reader.parquet(*paths).drop("version")
        rows = reader.schema(self.schema).parquet(*paths).select(*self.schema.names)
        # limit(0) tells the optimizer that the relation is empty, so it can prune joins and unions with it.
        return rows if paths else rows.limit(0)

    def _past_replay(self) -> list[Folder]:
        """Return all version directories except those that can be replayed and the one a replay starts from."""
        return list(self.versions.complete().values())[
            : -max(len(self._revisable()), 1) - 1
        ]

    def _revisable(self) -> list[int]:
        return [
            version
            for version, revision in self.versions.revisions().items()
            if revision
        ][-REVISABLE_VERSIONS:]


class LogTable(VersionedTable):
    """An append-only table in which each version adds rows."""

    def read(self) -> DataFrame:
        """Read the rows of all versions."""
        return self._read(self.versions.complete().values())

    def read_version(self, version: int) -> DataFrame:
        """Read the rows appended by one version."""
        return self._read([self.versions.find(version)])


class DailyLogTable(LogTable):
    """An append-only table partitioned by ``day``."""

    partition_by = ("day",)

    def days_of(self, version: int) -> list[date]:
        """Return the days that a version appended rows to."""
        return list(_list_day_partitions(self.versions.find(version)))

    def read(self, since: date = date.min, before: int | None = None) -> DataFrame:
        """Read all rows, optionally limited to days from ``since`` onward and versions below ``before``."""
        listings = map(_list_day_partitions, self.versions.complete(before).values())
        return self._read(
            folder
            for listing in listings
            for day, folder in listing.items()
            if day >= since
        )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot."""

    def read(self, before: int | None = None) -> DataFrame:
        """Read the latest snapshot, optionally the latest below version ``before``."""
        return self._read([self.versions.newest(before)])

    def _outdated(self) -> list[Folder]:
        return self._past_replay()


class DailyTable(VersionedTable):
    """A table partitioned by ``day``. Each version overwrites only the partitions it contains."""

    partition_by = ("day",)

    def restate(
        self, version: int, rows: DataFrame, days: Iterable[date], revision: int = 0
    ) -> None:
        """Overwrite the partitions in ``rows``, like ``commit``, and also clear any ``days`` that have no rows."""
        if not self.has(version, revision):
            with self.versions.writing(version, revision) as folder:
                self._write(rows, folder)
                for day in days:
                    (folder / f"day={day.isoformat()}").create()

    def days(self, before: int | None = None) -> dict[date, Folder]:
        """Map each day to its latest partition directory, optionally among versions below ``before``."""
        return dict(self._all_days(before))

    def read(
        self, days: Iterable[date] | None = None, before: int | None = None
    ) -> DataFrame:
        """Read the current rows, or the state prior to version ``before``, optionally limited to ``days``."""
        partitions = self.days(before)
        return self._read(
            partitions.values() if days is None else map(partitions.get, days)
        )

    def _outdated(self) -> list[Folder]:
        # A version with a revision may be revised again, which needs the partitions that it overwrote.
        partitions = self._all_days(before=min(self._revisable(), default=None))
        latest_by_day = dict(partitions)
        return [
            folder for day, folder in partitions if folder is not latest_by_day[day]
        ]

    def _all_days(self, before: int | None) -> list[tuple[date, Folder]]:
        version_dirs = self.versions.complete(before).values()
        return [
            entry
            for version_dir in version_dirs
            for entry in _list_day_partitions(version_dir).items()
        ]


class KeyedTable(VersionedTable):
    """A merge-on-read table with one row per key. Version numbers must be consecutive.

    Each version stores only the changed keys. Every ``FULL_EVERY``-th version is a full snapshot, so a
    read never merges more than that many versions.
    """

    def __init__(
        self,
        folder: Folder,
        keys: Sequence[str],
        schema: StructType | str | None = None,
    ):
        super().__init__(
            folder,
            schema and StructType([*to_struct_type(schema)]).add(_WRITTEN_IN, "long"),
        )
        self.keys = list(keys)

    def upsert(self, version: int, rows: DataFrame) -> None:
        """Insert or replace rows by key. ``rows`` must have one row per key."""
        rows = rows.withColumn(_WRITTEN_IN, lit(version)).select(*self.schema.names)
        if version and version % FULL_EVERY == 0:
            rows = newest(
                self._history(version).unionByName(rows), self.keys, [_WRITTEN_IN]
            )
        self.commit(version, rows)

    def read(self) -> DataFrame:
        """Read the latest row for each key."""
        return self._current(self._history(self.versions.next_number()))

    def look_up(self, keys_df: DataFrame, before: int) -> DataFrame:
        """Return the latest row below version ``before`` for each key in ``keys_df``. Other keys aren't shuffled."""
        history_df = self._history(before)
        if before == 0:
            return history_df.drop(_WRITTEN_IN)
        lookup_keys = Dimension.of(
            materialize(keys_df.select(*self.keys).distinct()), self.keys
        )
        return self._current(lookup_keys.join(history_df).select(*history_df.columns))

    def _history(self, before: int) -> DataFrame:
        snapshot_version = max(before - 1, 0) // FULL_EVERY * FULL_EVERY
        return self._read(map(self.versions.find, range(snapshot_version, before)))

    def _current(self, history_df: DataFrame) -> DataFrame:
        return newest(history_df, self.keys, [_WRITTEN_IN]).drop(_WRITTEN_IN)

    def _outdated(self) -> list[Folder]:
        replay_start = (self.versions.next_number() - 2) // FULL_EVERY * FULL_EVERY
        return list(self.versions.complete(before=replay_start).values())


class OpenClosedTable(VersionedTable):
    """A table for rows that are updated until finalized and rarely afterwards, such as streaming windows.

    Each version appends newly finalized (``settled``) rows and overwrites all open rows. It may also retract
    finalized rows that it reopened. The cost of a write therefore depends on its own rows, not on the table size.
    """

    partition_by = ("part",)

    def __init__(self, folder: Folder, schema: str | None = None):
        super().__init__(folder, schema and f"{schema}, part string")

    def settle(
        self,
        version: int,
        rows: DataFrame,
        is_final: Column,
        reopened_df: DataFrame | None = None,
    ) -> None:
        """Commit ``rows``, replacing all open rows and retracting the finalized rows in ``reopened_df``."""
        tagged_df = rows.withColumn(
            "part", when(is_final, "settled").otherwise("open")
        ).select(*self.schema.names)
        if reopened_df is not None:
            tagged_df = tagged_df.unionByName(
                reopened_df.withColumn("part", lit("reopened")).select(
                    *self.schema.names
                )
            )
        self.commit(version, tagged_df)

    def unsettled(self, before: int) -> DataFrame:
        """Read the rows that were still open prior to version ``before``."""
        return self._rows(self._parts([self.versions.newest(before)], "open"))

    def settled(self, before: int) -> DataFrame:
        """Read the rows that were finalized prior to version ``before``."""
        return self._standing(list(self.versions.complete(before).values()), [])

    def read(self) -> DataFrame:
        """Read all finalized rows and the latest state of the open rows."""
        version_dirs = list(self.versions.complete().values())
        return self._standing(version_dirs, self._parts(version_dirs[-1:], "open"))

    def _standing(
        self, version_dirs: list[Folder], open_partitions: list[Folder]
    ) -> DataFrame:
        rows = self._rows(self._parts(version_dirs, "settled") + open_partitions)
        if not (reopened_partitions := self._parts(version_dirs, "reopened")):
            return rows
        # A reopened row may be finalized again unchanged, so use a multiset difference. Other rows aren't shuffled.
        reopened_df = self._rows(reopened_partitions)
        matched_df, unmatched_df = (
            rows.join(reopened_df, rows.columns, how)
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(matched_df.exceptAll(reopened_df))

    def _rows(self, partitions: list[Folder]) -> DataFrame:
        return self._read(partitions).drop("part")

    def _outdated(self) -> list[Folder]:
        return self._parts(self._past_replay(), "open")

    @staticmethod
    def _parts(version_dirs: Iterable[Folder | None], name: str) -> list[Folder]:
        partitions = (
            version_dir / f"part={name}" for version_dir in version_dirs if version_dir
        )
        return [partition for partition in partitions if partition.exists()]


def publish(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite a snapshot table with ``rows``, skipping the write if nothing changed, and return its contents."""
    table = SnapshotTable(folder, rows.schema)
    version = table.versions.next_number()
    if version == 0:
        table.commit(version, rows)
    else:
        with cached(rows):
            if not _symmetric_difference(rows, table.read()).isEmpty():
                table.commit(version, rows)
    return table.read()


def publish_days(rows: DataFrame, folder: Folder) -> DataFrame:
    """Overwrite the partitions of a daily table that appear in ``rows``, and return its contents.

    Unchanged partitions aren't rewritten, and partitions absent from ``rows`` are preserved.
    """
    table = DailyTable(folder, rows.schema)
    version = table.versions.next_number()
    if version == 0:
        table.commit(version, rows.hint("rebalance", "day"))
    else:
        with cached(rows):
            if changed_days := collect_distinct_days(
                _symmetric_difference(rows, table.read(collect_distinct_days(rows)))
            ):
                table.commit(
                    version,
                    rows.where(col("day").isin(changed_days)).hint("rebalance", "day"),
                )
    return table.read()


def patch_days(rows: DataFrame, folder: Folder, scope: Dimension) -> DataFrame:
    """Replace a daily table's rows for the keys in ``scope`` with ``rows``, and return its contents.

    ``day`` must be one of the keys. The update reads only partitions in scope and rewrites only those that changed.
    """
    table = DailyTable(folder, rows.schema)
    existing_df = scope.join(table.read(collect_distinct_days(scope.table)))
    with cached(rows):
        if changed_days := collect_distinct_days(
            _symmetric_difference(rows, existing_df)
        ):
            patched_df = scope.join(table.read(changed_days), "left_anti").unionByName(
                rows.where(col("day").isin(changed_days))
            )
            table.restate(
                table.versions.next_number(),
                patched_df.hint("rebalance", "day"),
                changed_days,
            )
    return table.read()


def _parse_revision(version_path: str) -> int:
    match = re.search(r"-r([0-9]+)\Z", version_path)
    return int(match[1]) if match else 0


def _list_day_partitions(version: Folder) -> dict[date, Folder]:
    return {
        date.fromisoformat(name.removeprefix("day=")): version / name
        for name in version.names("day=*")
    }


def _symmetric_difference(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return the distinct rows whose counts differ between the two DataFrames."""
    combined_df = left.withColumn("_side", lit(1)).unionByName(
        right.withColumn("_side", lit(-1))
    )
    return (
        combined_df.groupBy(*left.columns)
        .agg(F.sum("_side").alias("_side"))
        .where("_side != 0")
        .drop("_side")
    )
