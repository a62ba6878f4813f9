"""Status bar jobs: configuration, status records and the rendered line for each host."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    lit,
    sort_array,
    struct,
    when,
)

from deskpulse.functions.display import format_reading
from deskpulse.functions.times import MICROS, micros_between, utc_day
from deskpulse.operators import grading
from deskpulse.operators.medians import histogram, histogram_median
from deskpulse.operators.selection import newest
from deskpulse.operators.spreading import deduplicate_messages
from deskpulse.operators.timeline import Timeline
from deskpulse.parsers import configs
from deskpulse.sources.schemas import EVENT_ORDER, MESSAGE_KEYS, SERIES_KEYS
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import get_job_folder
from deskpulse.sources.tables import read_gauges, read_table
from deskpulse.sources.versioned import publish

BLOCK_SEPARATOR = " | "


def bar_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the blocks of every status-bar configuration, with their commands, labels and polling intervals."""
    return configs.parse_bar_blocks(
        configs.revisions(read_table(spark, data_dir, "config_files"), "bar")
    )


def bar_poll_compliance(
    spark: SparkSession, data_dir: str, *, tolerance: float = 0.25
) -> DataFrame:
    """Check whether each gauge is polled at the interval set in its host's current bar configuration.

    The median gap between readings is compared with the shortest interval among the gauge's
    blocks. Unlike the mean, the median is not skewed by host downtime.
    """
    latest_revisions = configs.get_latest_revisions(
        read_table(spark, data_dir, "config_files"), "bar"
    )
    configured_intervals = (
        configs.parse_bar_blocks(latest_revisions)
        .where(col("interval_s") > 0)
        .groupBy("host", col("block_name").alias("metric"))
        .agg(F.min("interval_s").alias("interval_s"))
    )
    polls = read_table(spark, data_dir, "readings").select(*SERIES_KEYS, *EVENT_ORDER)
    consecutive_polls = Timeline.with_previous(
        polls, SERIES_KEYS, EVENT_ORDER
    ).rows.where(col("previous").isNotNull())
    gap_histogram = histogram(
        consecutive_polls, SERIES_KEYS, micros_between("previous.ts", "ts")
    )
    median_s = col("median") / MICROS
    ratio = median_s / col("interval_s")
    finding = (
        when(ratio < 1 - tolerance, "too_often")
        .when(ratio > 1 + tolerance, "too_seldom")
        .otherwise("ok")
    )
    return configured_intervals.join(
        histogram_median(gap_histogram, SERIES_KEYS), list(SERIES_KEYS)
    ).select(
        *SERIES_KEYS,
        "interval_s",
        col("n_values").alias("n_gaps"),
        median_s.alias("median_gap_s"),
        finding.alias("finding"),
    )


def status_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write every valid reading as a status record, to ``records`` as Parquet and to ``export`` as JSON Lines.

    The JSON files are compressed with gzip.
    """
    readings = deduplicate_messages(
        read_gauges(spark, data_dir).drop("received_at"), clustered_by=("metric", "ts")
    )
    records = grading.status_records(readings).withColumn("day", utc_day("ts"))
    job_folder = get_job_folder(spark, output_dir, "status_records")
    table = AppendTable(
        job_folder / "records", records.schema, partition_by=("metric", "day")
    )
    table.add(records, clustered=True)
    stored_records = table.read()
    AppendTable(job_folder / "export", records.schema, file_format="json").add(
        stored_records, clustered=True
    )
    return stored_records.drop("day")


def status_bar(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each host's current status line, rendered from its configuration and latest readings.

    A block is shown only if its metric has a valid reading. The table is replaced atomically,
    so an interrupted run leaves the previous version readable.
    """
    latest_revisions = configs.get_latest_revisions(
        read_table(spark, data_dir, "config_files"), "bar"
    )
    latest_readings = newest(
        read_gauges(spark, data_dir).select(*MESSAGE_KEYS, "metric", "value"),
        ["host", "metric"],
    )
    block_text = concat(coalesce("label", lit("")), format_reading())
    sorted_blocks = sort_array(
        collect_list(struct("block_no", block_text.alias("text")))
    )
    rendered_bars = (
        configs.parse_bar_blocks(latest_revisions)
        .withColumnRenamed("block_name", "metric")
        .join(latest_readings, ["host", "metric"])
        .groupBy("host")
        .agg(
            array_join(sorted_blocks["text"], BLOCK_SEPARATOR).alias("bar_text"),
            count("*").cast("int").alias("n_shown"),
            F.max("ts").alias("as_of"),
        )
    )
    bars = (
        latest_revisions.select("host")
        .join(rendered_bars, "host", "left")
        .fillna({"bar_text": "", "n_shown": 0})
    )
    return publish(bars, get_job_folder(spark, output_dir, "status_bar"))
