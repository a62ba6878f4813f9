"""Streaming jobs for parsed readings, the latest reading per gauge, and severity transitions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from deskpulse.functions.metrics import HEALTH_METRICS
from deskpulse.functions.severity import OK, reading_severity
from deskpulse.functions.times import utc_day
from deskpulse.operators.resampling import latest_status
from deskpulse.parsers.captures import filter_by_source, drop_parse_errors
from deskpulse.parsers.gauges import POLLED_SOURCES, parse_capture_readings
from deskpulse.sources.schemas import DELIVERY_ORDER, SCHEMAS, SERIES_KEYS
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import cached, get_job_folder
from deskpulse.sources.tables import finite_readings, stream_table
from deskpulse.sources.versioned import KeyedTable, LogTable
from deskpulse.streaming.baselines import join_baselines
from deskpulse.streaming.runner import run

READINGS_SCHEMA = "seq bigint, host bigint, ts timestamp, metric string, value double, state string, day date"
QUARANTINE_SCHEMA = f"{SCHEMAS['captures']}, error string, day date"
STATUS_SCHEMA = (
    "host bigint, metric string, seq bigint, ts timestamp, value double, state string"
)
TRANSITIONS_SCHEMA = "seq bigint, host bigint, metric string, ts timestamp, value double, old_severity string, new_severity string"


def capture_readings_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Parse polled probe captures into the ``readings`` table and append parse failures to ``quarantine``.

    Each micro-batch is deduplicated against the stored rows for the days it covers. This catches
    arbitrarily late duplicates without unbounded state or a watermark that would drop late rows.
    """
    job_folder = get_job_folder(spark, output_dir, "capture_readings_stream")
    readings_table = AppendTable(
        job_folder / "readings", READINGS_SCHEMA, partition_by=("metric", "day")
    )
    quarantine_table = AppendTable(job_folder / "quarantine", QUARANTINE_SCHEMA)

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with cached(batch_df), cached(
            parse_capture_readings(batch_df).withColumn("day", utc_day("ts"))
        ) as parsed_df:
            readings_table.add(drop_parse_errors(parsed_df))
            errors_df = parsed_df.where(col("error").isNotNull()).select(
                "seq", "error", "day"
            )
            quarantine_table.add(batch_df.join(errors_df, "seq").distinct())

    captures_df = filter_by_source(
        stream_table(spark, data_dir, "captures", files_per_batch), *POLLED_SOURCES
    )
    run(job_folder, poll_s, readings=captures_df.writeStream.foreachBatch(write_batch))
    return readings_table.read().drop("day")


def latest_status_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Upsert the latest reading per host and metric into the ``current`` table, regardless of arrival order.

    The table also serves as the state: each micro-batch is merged with the existing rows for its keys.
    """
    job_folder = get_job_folder(spark, output_dir, "latest_status_stream")
    current_table = KeyedTable(job_folder / "current", SERIES_KEYS, STATUS_SCHEMA)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        existing_df = current_table.look_up(batch_df, before=batch_id)
        current_table.upsert(
            batch_id,
            latest_status(
                existing_df.unionByName(batch_df.select(*existing_df.columns))
            ),
        )

    readings_df = stream_table(spark, data_dir, "readings", files_per_batch)
    run(
        job_folder,
        poll_s,
        current=readings_df.drop("received_at").writeStream.foreachBatch(upsert_batch),
    )
    return current_table.read()


def alert_transitions_stream(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    poll_s: float | None = None,
) -> DataFrame:
    """Append an event to the ``transitions`` table whenever a reading changes a gauge's severity.

    Every gauge starts as ``ok``. Late readings (those that arrive after a newer one) are ignored.
    """
    job_folder = get_job_folder(spark, output_dir, "alert_transitions_stream")
    transitions_table = LogTable(job_folder / "transitions", TRANSITIONS_SCHEMA)
    old_severity = coalesce("previous.severity", lit(OK))
    new_severity = col("severity")

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        joined_df = join_baselines(
            batch_df, batch_id, SERIES_KEYS, job_folder / "_baselines"
        )
        changes_df = joined_df.where(~col("is_late") & (old_severity != new_severity))
        transitions_table.commit(
            batch_id,
            changes_df.withColumns(
                {"old_severity": old_severity, "new_severity": new_severity}
            ),
        )

    severity_df = finite_readings(
        stream_table(spark, data_dir, "readings", files_per_batch), HEALTH_METRICS
    ).select(
        *SERIES_KEYS,
        *DELIVERY_ORDER,
        "ts",
        "value",
        reading_severity().alias("severity"),
    )
    run(
        job_folder,
        poll_s,
        transitions=severity_df.writeStream.foreachBatch(write_batch),
    )
    return transitions_table.read()
