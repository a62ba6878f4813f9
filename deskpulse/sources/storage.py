"""Storage utilities for any file system that Spark is configured to use."""

import tempfile
import uuid
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_SETTING = "spark.checkpoint.dir"
_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Spark's default batch sizes suit small rows. With large text columns, they buffer tens of megabytes per task.
_SMALL_BATCH_SETTINGS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "2m",
    "spark.sql.parquet.columnarReaderBatchSize": "256",
}


class Folder:
    """A path on a Hadoop-compatible file system: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def parent(self) -> "Folder":
        """The parent folder."""
        return Folder(self.spark, self.path.rpartition("/")[0])

    @property
    def uri(self) -> str:
        """The fully qualified URI, for programs that don't know Spark's default file system."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        file_system, path = self._resolve()
        return file_system.exists(path)

    def create(self) -> None:
        """Create the folder and any missing parents."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def names(self, pattern: str = "*") -> list[str]:
        """Return the sorted names of entries matching a glob, or an empty list if the folder doesn't exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        statuses = file_system.listStatus(path, self._hadoop("GlobFilter")(pattern))
        return sorted(status.getPath().getName() for status in statuses)

    def _hadoop(self, name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.fs.{name}")

    def _resolve(self):
        path = self._hadoop("Path")(self.path)
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path


def create_scratch_folder(spark: SparkSession, prefix: str) -> Folder:
    """A new folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave that setting out. It gets a temporary folder that lasts as
    long as the Python process.
    """
    root = (
        spark.conf.get(CHECKPOINT_DIR_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if not root:
        if spark.sparkContext.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_SETTING} to a folder that all executors share"
            )
        root = _get_local_temp_dir().name
    return Folder(spark, root) / f"{prefix}-{uuid.uuid4().hex}"


@cache
def _get_local_temp_dir() -> tempfile.TemporaryDirectory:
    return tempfile.TemporaryDirectory(prefix="deskpulse-", ignore_cleanup_errors=True)


def get_job_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> Folder:
    """Return the job's output folder: ``<output_dir>/<job_name>``, or a scratch folder for a one-off run."""
    return (
        Folder(spark, output_dir) / job_name
        if output_dir
        else create_scratch_folder(spark, job_name)
    )


def materialize(rows: DataFrame, compression: str | None = None) -> DataFrame:
    """Compute ``rows`` once into a scratch table that survives executor loss, and read it back."""
    folder = create_scratch_folder(rows.sparkSession, "stage")
    rows.write.parquet(folder.path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder.path)


@contextmanager
def temporary_table(
    rows: DataFrame, compression: str | None = None
) -> Iterator[DataFrame]:
    """Like ``materialize``, as a context manager. Write to a new folder and delete only that folder on exit."""
    folder = create_scratch_folder(rows.sparkSession, "temporary")
    try:
        rows.write.parquet(folder.path, compression=compression)
        yield rows.sparkSession.read.schema(rows.schema).parquet(folder.path)
    finally:
        file_system, path = folder._resolve()
        file_system.delete(path, True)


@contextmanager
def with_settings(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override Spark settings, restoring them on exit."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily reduce the Parquet reader and Arrow batch sizes, for large text columns."""
    return with_settings(spark, _SMALL_BATCH_SETTINGS)


def eager_shuffle_cleanup(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily make Spark delete shuffle files when each query ends, instead of waiting for garbage collection."""
    return with_settings(spark, {_SHUFFLE_CLEANUP_SETTING: "true"})


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from their lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
