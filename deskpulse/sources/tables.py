"""Readers for the input tables. Each table is a Parquet file or folder at ``<data_dir>/<name>.parquet``."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from deskpulse.functions.numbers import is_finite
from deskpulse.functions.times import midnight
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.storage import Folder

# Session setting that caps the input bytes per micro-batch. Remaining files are deferred to the next batch.
BATCH_BYTES_SETTING = "spark.deskpulse.batchBytes"
DEFAULT_BATCH_BYTES = 16 * 2**30


class MissingInputError(FileNotFoundError):
    """Raised when a required job input doesn't exist."""


def require_path(folder: Folder, description: str) -> str:
    """Return the folder's path, or raise ``MissingInputError`` if it doesn't exist."""
    if not folder.exists():
        raise MissingInputError(
            f"{description} is missing: nothing found at {folder.path}"
        )
    return folder.path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a whole table with its declared schema, including duplicates."""
    path = require_path(
        Folder(spark, data_dir) / f"{name}.parquet", f"input table '{name}'"
    )
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_captures(
    spark: SparkSession, data_dir: str, since: date | None = None
) -> DataFrame:
    """Read all captures, or only those received on or after the UTC date ``since``, regardless of ``ts``."""
    captures = read_table(spark, data_dir, "captures")
    return captures.where(col("received_at") >= midnight(since)) if since else captures


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, oldest file first.

    Without ``files_per_batch``, each micro-batch is limited by total file size.
    """
    folder = Folder(spark, data_dir)
    require_path(folder / f"{name}.parquet", f"input table '{name}'")
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    else:
        reader = reader.option(
            "maxBytesPerTrigger",
            spark.conf.get(BATCH_BYTES_SETTING, str(DEFAULT_BATCH_BYTES)),
        )
    # Use a glob so the path can be either a single file or a folder.
    return reader.parquet(f"{folder.path}/{name}[.]parquet")


def finite_readings(
    readings: DataFrame, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Filter to readings with finite values, optionally only for ``metrics``. Duplicates are kept."""
    finite = readings.where(is_finite(col("value")))
    return finite if metrics is None else finite.where(col("metric").isin(*metrics))


def read_gauges(
    spark: SparkSession, data_dir: str, metrics: Iterable[str] | None = None
) -> DataFrame:
    """Read the readings with finite values, optionally only for ``metrics``. Duplicates are kept."""
    return finite_readings(read_table(spark, data_dir, "readings"), metrics)
