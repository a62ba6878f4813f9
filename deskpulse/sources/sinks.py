"""Append-only result tables: plain partitioned Parquet or gzipped JSON lines that any tool can read."""

import logging
import secrets
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set
from pyspark.sql.types import StructType

from deskpulse.functions.times import utc_day
from deskpulse.sources.schemas import to_struct_type
from deskpulse.sources.storage import Folder, cached, get_job_folder, with_settings

log = logging.getLogger(__name__)

# Spark's default JSON timestamp format truncates to milliseconds and uses the session time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}

# JSON repeats field names on every line, so even the fastest gzip level compresses well. Gzip files aren't splittable.
_JSON_FILE_OPTIONS = {
    "compression": "gzip",
    "zlib.compress.level": "BEST_SPEED",
    "maxRecordsPerFile": "1000000",
}
# JSON writers use little memory, so a task can keep this many open before falling back to sorting by partition.
_JSON_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "64"}

_OPTIONS_MARKER_PREFIX = "_options."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def collect_distinct_days(df: DataFrame, column: str = "day") -> list[date]:
    """Return a column's sorted distinct dates. Dates have low cardinality, so collecting them is safe."""
    return sorted(row[0] for row in df.select(column).dropna().distinct().collect())


def pin_options(folder: Folder, **options: object) -> None:
    """Record the job's options, and raise if the table was written with different ones."""
    normalized = {
        name: float(value) if type(value) is int else value
        for name, value in options.items()
    }
    serialized = ", ".join(
        f"{name}={value}" for name, value in sorted(normalized.items())
    )
    for marker in folder.names(f"{_OPTIONS_MARKER_PREFIX}*"):
        if (
            existing := unquote(marker.removeprefix(_OPTIONS_MARKER_PREFIX))
        ) != serialized:
            raise ValueError(
                f"{folder.path} was written with {existing}; choose another output folder"
            )
    (folder / (_OPTIONS_MARKER_PREFIX + quote(serialized, safe=""))).create()


@dataclass(frozen=True)
class AppendTable:
    """An append-only table. ``day`` is its last or only partition column.

    ``key`` identifies a row within its day. Only rows with new keys are appended, so reruns
    are idempotent and an interrupted run is completed by the next. Concurrent writers are
    not supported.
    """

    folder: Folder
    schema: StructType | str
    key: Sequence[str] = ("seq",)
    partition_by: Sequence[str] = ("day",)
    file_format: str = "parquet"

    def add(self, df: DataFrame, clustered: bool = False) -> None:
        """Append the rows that aren't in the table yet. ``df`` must already be deduplicated.

        Rows are rebalanced by the partition columns to avoid small files, unless already ``clustered`` by them.
        """
        if not self._has_rows():
            self._append(df, clustered)
            return
        with cached(df):
            self._append(
                df.join(self._keys_near(df), list(self.key), "left_anti"),
                clustered=False,
            )

    def read(self, days: Iterable[date] | None = None) -> DataFrame:
        """Read the whole table, or only ``days`` and the null partition. Files in other partitions aren't listed."""
        if days is None:
            return self._load([self.folder] if self._has_rows() else [])
        partitions = {f"day={day}" for day in [*days, _NULL_PARTITION]}
        parents = [self.folder]
        for column in self.partition_by[:-1]:
            parents = [
                parent / name
                for parent in parents
                for name in parent.names(f"{column}=*")
            ]
        return self._load(
            [
                parent / name
                for parent in parents
                for name in parent.names("day=*")
                if name in partitions
            ]
        )

    def _keys_near(self, df: DataFrame) -> DataFrame:
        """Return the existing keys that ``df`` could duplicate.

        Only the day partitions in ``df`` are listed. Messages are numbered in arrival order, so within those
        partitions the key range filter uses Parquet statistics to skip most data from earlier runs.
        """
        leading_key = col(self.key[0])
        days, min_key, max_key = df.agg(
            collect_set("day"), F.min(leading_key), F.max(leading_key)
        ).first()
        return (
            self.read(days)
            .where(leading_key.between(min_key, max_key))
            .select(*self.key)
        )

    def _load(self, folders: Sequence[Folder]) -> DataFrame:
        schema = to_struct_type(self.schema)
        paths = [folder.path for folder in folders]
        options = (
            {**self._format_options(), "basePath": self.folder.path} if paths else {}
        )
        df = self.folder.spark.read.load(
            paths, self.file_format, schema, **options
        ).select(*schema.names)
        # Empty-string partition values are read back as null.
        string_partition_cols = [
            name
            for name, dtype in df.dtypes
            if name in self.partition_by and dtype == "string"
        ]
        return df.fillna("", string_partition_cols) if string_partition_cols else df

    def _append(self, df: DataFrame, clustered: bool) -> None:
        df = df.select(*to_struct_type(self.schema).names)
        writer = (df if clustered else df.hint("rebalance", *self.partition_by)).write
        # With the default attempt ID, the commit would also pick up task files left by a killed run.
        writer = writer.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer = writer.options(**self._format_options())
        with with_settings(
            df.sparkSession, _JSON_SETTINGS if self.file_format == "json" else {}
        ):
            writer.save(
                self.folder.path, self.file_format, "append", list(self.partition_by)
            )
        log.info("brought %s up to date", self.folder.path)

    def _has_rows(self) -> bool:
        return bool(self.folder.names(f"{self.partition_by[0]}=*"))

    def _format_options(self) -> Mapping[str, str]:
        return JSON_OPTIONS | _JSON_FILE_OPTIONS if self.file_format == "json" else {}


def append_by_day(
    df: DataFrame,
    output_dir: str | None,
    job_name: str,
    key: Sequence[str] = ("seq",),
    **options: object,
) -> DataFrame:
    """Append per-message results to the job's table, partitioned by the day of ``ts``, and return the table.

    Deduplication happens here, after parsing, so that small result rows are shuffled instead of raw payloads.
    Existing rows are kept, so a scheduled job only needs to pass the captures received ``since`` its last run date.
    """
    deduplicated = df.distinct().withColumn("day", utc_day("ts"))
    table = AppendTable(
        get_job_folder(df.sparkSession, output_dir, job_name), deduplicated.schema, key
    )
    if options:
        pin_options(table.folder, **options)
    table.add(deduplicated)
    return table.read().select(*df.columns)
