"""Jobs that audit the fleet's configuration files and settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    max_by,
    min_by,
    struct,
    when,
)

from deskpulse.functions.times import utc_day
from deskpulse.operators import settings
from deskpulse.operators.diffs import change_type, diff_entries
from deskpulse.operators.joins import Dimension
from deskpulse.operators.selection import newest
from deskpulse.operators.timeline import Timeline
from deskpulse.operators.variables import resolve_variables
from deskpulse.parsers import configs
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_table

REVISION_KEYS = ("file_id", "host", "saved_at")


def resolve_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the effective value and source layer of every probe setting for each host in the inventory."""
    return settings.resolve_settings(
        read_table(spark, data_dir, "hosts"),
        read_table(spark, data_dir, "host_settings"),
    )


def config_bindings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the key bindings of every window-manager configuration in human-readable form."""
    columns = ("file_id", "line_no", "host", "key_combo", "action")
    bindings = configs.config_bindings(_revisions(spark, data_dir)).select(
        *columns, utc_day("saved_at").alias("day")
    )
    table = AppendTable(
        get_job_folder(spark, output_dir, "config_bindings"),
        bindings.schema,
        key=("file_id", "line_no"),
    )
    table.add(bindings)
    return table.read().select(*columns)


def binding_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key combinations that a host's current configuration binds more than once in the same mode."""
    return (
        configs.parse_modal_bindings(_read_latest_revisions(spark, data_dir))
        .groupBy("host", "mode_name", "key_combo", "file_id")
        .agg(
            count("*").cast("int").alias("n_bindings"),
            F.min("line_no").alias("first_line"),
            F.max("line_no").alias("last_line"),
        )
        .where(col("n_bindings") > 1)
    )


def binding_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each host's current bindings that differ from the fleet's most common action for that key."""
    bindings = materialize(
        _get_effective_bindings(_read_latest_revisions(spark, data_dir))
    )
    most_common_actions = (
        bindings.groupBy("key_combo", "action")
        .agg(count("*").alias("n"))
        .groupBy("key_combo")
        .agg(
            min_by("action", struct(-col("n"), "action")).alias("usual_action"),
            F.max("n").alias("n_usual"),
            F.sum("n").alias("n_hosts"),
        )
    )
    return (
        Dimension.of(most_common_actions, ["key_combo"])
        .join(bindings)
        .where(col("action") != col("usual_action"))
        .select("host", "key_combo", "action", "usual_action", "n_usual", "n_hosts")
    )


def binding_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find key bindings added, removed or rebound between consecutive revisions of a host's configuration."""
    revisions = _revisions(spark, data_dir).where(col("text").isNotNull())
    entry = struct(col("key_combo").alias("key"), col("action").alias("value"))
    bindings_by_file = (
        _get_effective_bindings(revisions)
        .groupBy("file_id")
        .agg(collect_list(entry).alias("bindings"))
    )
    keymaps = revisions.select(*REVISION_KEYS).join(bindings_by_file, "file_id", "left")
    keymaps = materialize(keymaps.withColumn("bindings", coalesce("bindings", array())))
    consecutive_keymaps = Timeline.with_previous(
        keymaps, ["host"], configs.REVISION_ORDER, "bindings"
    ).rows
    return diff_entries(
        consecutive_keymaps, REVISION_KEYS, col("previous.bindings"), col("bindings")
    ).select(
        "file_id",
        col("key").alias("key_combo"),
        "host",
        "saved_at",
        change_type("added", "removed", "rebound").alias("change_type"),
        col("old.value").alias("old_action"),
        col("new.value").alias("new_action"),
    )


def config_window_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the criteria and actions of the window rules in every configuration."""
    return configs.parse_window_rules(_revisions(spark, data_dir))


def config_variables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully expand the variables in every configuration and flag circular definitions."""
    definitions = configs.parse_variable_definitions(
        _revisions(spark, data_dir)
    ).repartition("file_id")
    return resolve_variables(
        newest(definitions, ["file_id", "name"], ["line_no"]), ["file_id"]
    )


def _revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.revisions(read_table(spark, data_dir, "config_files"), "wm")


def _read_latest_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return configs.get_latest_revisions(
        read_table(spark, data_dir, "config_files"), "wm"
    )


def _get_effective_bindings(revisions: DataFrame) -> DataFrame:
    """Return the last non-null action bound to each key combination in each file."""
    bindings = configs.config_bindings(revisions)
    last_action = max_by("action", when(col("action").isNotNull(), col("line_no")))
    return (
        bindings.groupBy("file_id", "host", "key_combo")
        .agg(last_action.alias("action"))
        .dropna(subset="action")
    )
