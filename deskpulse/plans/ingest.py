"""Ingestion of the collector's raw capture files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    greatest,
    isnull,
    lit,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    to_json,
    when,
)

from deskpulse.functions.times import plus_seconds, utc_day
from deskpulse.operators.joins import MAX_HOT_KEYS, Dimension
from deskpulse.sources.schemas import SCHEMAS
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import Folder, get_job_folder, materialize
from deskpulse.sources.tables import read_table, require_path

# The probes that hosts run.
KNOWN_SOURCES = (
    "net_dev ip_route mpstat df sensors meminfo acpi upower sysfs vpn amixer pactl brightness "
    "power_profile profile_list layout workspaces weather_coords weather_city"
).split()

# Maximum seconds that a host's clock may run ahead of the collector's.
CLOCK_TOLERANCE_S = 300

ACCEPTED, UNREADABLE = "accepted", "unreadable"
_REQUIRED_COLUMNS = ("seq", "host", "ts", "received_at", "source")
_CAPTURE_COLUMNS = (*_REQUIRED_COLUMNS, "payload")


def capture_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    landing_dir: str,
) -> DataFrame:
    """Validate, deduplicate and store the JSON Lines captures in ``landing_dir``; return counts by outcome.

    Valid captures go to the ``captures`` table, partitioned by source and day. Invalid captures and
    malformed lines go to ``quarantine`` with a rejection reason. Writes are idempotent: records
    stored by an earlier run are skipped, whichever file they arrive in.

    The files are parsed once and staged. Payloads are then shuffled once, to deduplicate and
    cluster them for writing; everything else is computed from the small metadata columns.
    """
    lines = materialize(_read_landing_lines(Folder(spark, landing_dir)))
    classified = _with_outcome(lines, read_table(spark, data_dir, "hosts"))
    folder = get_job_folder(spark, output_dir, "capture_ingest")
    outcome = col("outcome")
    identity_stats = materialize(
        classified.groupBy("identity", "day", "source", "outcome").agg(
            count("*").alias("count"),
            F.min("line_id").alias("first_id"),
            F.max("payload_bytes").alias("n_bytes"),
        )
    )
    prefiltered = _deduplicate_hot_keys(classified, identity_stats)

    accepted = _deduplicate_by_keys(
        prefiltered.where(outcome == ACCEPTED).select(*_CAPTURE_COLUMNS, "day"),
        "source",
        "day",
        "seq",
    )
    AppendTable(
        folder / "captures", accepted.schema, partition_by=("source", "day")
    ).add(accepted, clustered=True)

    invalid_lines = prefiltered.where(outcome != ACCEPTED).withColumnRenamed(
        "outcome", "reason"
    )
    rejected = _deduplicate_by_keys(
        invalid_lines.select(
            "identity", "reason", *_CAPTURE_COLUMNS, "raw_line", "day"
        ),
        "day",
        "identity",
    )
    AppendTable(folder / "quarantine", rejected.schema, key=("identity",)).add(
        rejected, clustered=True
    )

    return (
        identity_stats.where(outcome != UNREADABLE)
        .groupBy("day", "source", "outcome")
        .agg(
            count("*").alias("n_captures"),
            F.sum(col("count") - 1).alias("n_copies"),
            F.sum("n_bytes").alias("payload_bytes"),
        )
    )


def _deduplicate_hot_keys(lines: DataFrame, identity_stats: DataFrame) -> DataFrame:
    """Deduplicate the most repeated lines up front, since a shuffle would send all their copies to one task."""
    hot_keys = (
        identity_stats.where("count > 1")
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select("identity", "first_id")
    )
    return lines.join(broadcast(hot_keys), "identity", "left").where(
        "first_id IS NULL OR first_id = line_id"
    )


def _deduplicate_by_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Range-partition by ``keys`` and keep one row per key."""
    return df.repartitionByRange(*keys).dropDuplicates(list(keys))


def _read_landing_lines(landing_folder: Folder) -> DataFrame:
    """Read JSON lines and add the deduplication key ``identity``. ``raw_line`` is null for well-formed captures."""
    lines = landing_folder.spark.read.option("timeZone", "UTC").json(
        require_path(landing_folder, "the landing folder"),
        schema=f"{SCHEMAS['captures']}, raw_line string",
        columnNameOfCorruptRecord="raw_line",
        recursiveFileLookup=True,
    )
    is_incomplete = greatest(*(isnull(name) for name in _REQUIRED_COLUMNS))
    raw_line = coalesce(
        "raw_line", when(is_incomplete, to_json(struct(*_CAPTURE_COLUMNS)))
    )
    return lines.withColumn("raw_line", raw_line).withColumns(
        {
            "identity": coalesce(sha2("raw_line", 256), col("seq").cast("string")),
            "line_id": monotonically_increasing_id(),
            "day": utc_day("ts"),
            "payload_bytes": coalesce(octet_length("payload"), lit(0)),
        }
    )


def _with_outcome(lines: DataFrame, hosts: DataFrame) -> DataFrame:
    outcome = (
        when(col("raw_line").isNotNull(), UNREADABLE)
        .when(~col("source").isin(KNOWN_SOURCES), "unknown_source")
        .when(col("payload").isNull(), "no_payload")
        .when(col("is_unlisted"), "unknown_host")
        .when(col("ts") > plus_seconds("received_at", CLOCK_TOLERANCE_S), "clock_ahead")
        .otherwise(ACCEPTED)
    )
    unknown_hosts = (
        lines.select("host")
        .distinct()
        .join(hosts, "host", "left_anti")
        .withColumn("is_unlisted", lit(True))
    )
    return (
        Dimension.of(materialize(unknown_hosts), ["host"])
        .join(lines, "left")
        .withColumn("outcome", outcome)
    )
