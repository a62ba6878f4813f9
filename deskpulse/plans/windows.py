"""Jobs over window layout snapshots. Floating windows and snapshots that fail to parse are excluded."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    count_distinct,
    least,
    lit,
    struct,
    transform,
)

from deskpulse.functions.text import last_item
from deskpulse.functions.times import MICROS, micros_between, utc_day, is_within_seconds
from deskpulse.operators import rings
from deskpulse.operators.choices import with_first_free_slot
from deskpulse.operators.diffs import change_type, diff_entries
from deskpulse.operators.selection import newest
from deskpulse.operators.timeline import Timeline
from deskpulse.operators.trees import aggregate_containers, sibling_any
from deskpulse.parsers.devices import parse_workspace_numbers
from deskpulse.parsers.layouts import (
    SNAPSHOT_KEYS,
    SNAPSHOT_ORDER,
    application,
    deduplicate_snapshots,
    explode_windows,
    is_valid,
    parse_layout_nodes,
    build_layout_spec,
    repartition_snapshots,
    with_windows,
)
from deskpulse.sources.schemas import MESSAGE_KEYS
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_table
from deskpulse.sources.versioned import publish

NEIGHBOR_COLUMNS = ("next_window", "prev_window", "next_overall", "prev_overall")


def flatten_tree(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten each layout into one row per visible node, in document order and with its workspace."""
    attributes = ("node_type", "name", "window_id", "focused", "fullscreen_mode")
    return parse_layout_nodes(
        _read_distinct_snapshots(spark, data_dir), *attributes, visible_only=True
    ).select(
        "tree_id",
        "path",
        "depth",
        "position",
        "node_id",
        "parent_id",
        *attributes,
        "workspace",
        "is_leaf"
    )


def subtree_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each container's subtree into node and window counts, height and a focus flag."""

    def is_window(node: Mapping[str, object]) -> bool:
        return node["is_leaf"] and node["window_id"] is not None

    totals = aggregate_containers(
        _read_distinct_snapshots(spark, data_dir),
        build_layout_spec(
            ("node_type", "window_id", "focused", "fullscreen_mode"), visible_only=False
        ),
        n_nodes=lambda node: True,
        n_windows=is_window,
        n_fullscreen=lambda node: is_window(node) and node["fullscreen_mode"],
        n_focused=lambda node: node["focused"],
    )
    has_focus = (col("n_focused") > 0).alias("has_focus")
    return totals.select(
        "tree_id",
        "path",
        "node_type",
        "n_nodes",
        "n_windows",
        "n_fullscreen",
        has_focus,
        "height",
    )


def fullscreen_siblings(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each container with a focused child, flag whether moving focus within it requires exiting fullscreen."""
    nodes = parse_layout_nodes(
        _read_snapshots_with_duplicates(spark, data_dir),
        "focused",
        "fullscreen_mode",
        visible_only=False,
    )
    parents = sibling_any(
        nodes, ["tree_id"], anchor=col("focused"), flag=col("fullscreen_mode") != 0
    )
    return parents.withColumnRenamed("any_flag", "any_fullscreen")


def cyclic_neighbor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each window's next and previous window in cyclic order, within its workspace and across workspaces."""
    neighbors = _with_cyclic_neighbors(
        explode_windows(
            with_windows(_read_distinct_snapshots(spark, data_dir), visible_only=True)
        )
    )
    return neighbors.select(
        "tree_id",
        col("place").alias("position"),
        "workspace",
        "window_id",
        *NEIGHBOR_COLUMNS
    )


def window_switch_targets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find the target of each window-switching key, starting from each layout's focused window.

    The result is written to the table ``targets``, and snapshots that fail to parse to ``invalid_payloads``.
    """
    layouts = materialize(
        with_windows(
            _read_distinct_snapshots(spark, data_dir), "focused", visible_only=True
        )
    )
    folder = get_job_folder(spark, output_dir, "window_switch_targets")
    publish(
        layouts.where(~is_valid()).select(*SNAPSHOT_KEYS), folder / "invalid_payloads"
    )
    focused = _with_cyclic_neighbors(explode_windows(layouts)).where("focused")
    targets = focused.select(
        *SNAPSHOT_KEYS,
        "position",
        "workspace",
        col("window_id").alias("focused_window"),
        *NEIGHBOR_COLUMNS
    )
    return publish(
        newest(targets, ["tree_id"], ["position"]).drop("position"), folder / "targets"
    )


def first_free_workspace(
    spark: SparkSession, data_dir: str, *, max_workspaces: int = 20
) -> DataFrame:
    """Return the lowest unused workspace number for each listing, or null if all are in use."""
    listings = parse_workspace_numbers(read_table(spark, data_dir, "captures"))
    return (
        with_first_free_slot(listings, "used", max_workspaces)
        .select(*MESSAGE_KEYS, "slot", "error")
        .distinct()
    )


def window_changes(
    spark: SparkSession, data_dir: str, *, max_gap_s: int = 1800
) -> DataFrame:
    """Return windows that opened, closed or changed workspace between a host's consecutive snapshots.

    Snapshots more than ``max_gap_s`` apart belong to different sessions and aren't compared.
    """
    layouts = with_windows(
        _read_snapshots_with_duplicates(spark, data_dir), visible_only=True
    ).where(is_valid())
    distinct_windows = F.filter(
        "windows", lambda window, i: array_position("ids", window.window_id) == i + 1
    )
    placements = transform(
        distinct_windows,
        lambda w: struct(w.window_id.alias("key"), w.group.alias("value")),
    )
    snapshots = materialize(
        layouts.withColumn("ids", col("windows.window_id")).select(
            *SNAPSHOT_KEYS, placements.alias("placements")
        )
    )
    snapshot_pairs = Timeline.with_previous(
        snapshots, ["host"], SNAPSHOT_ORDER, "placements"
    ).rows
    same_session_pairs = snapshot_pairs.where(
        is_within_seconds("previous.ts", "ts", max_gap_s)
    )
    return diff_entries(
        same_session_pairs, SNAPSHOT_KEYS, col("previous.placements"), col("placements")
    ).select(
        "tree_id",
        col("key").alias("window_id"),
        "host",
        "ts",
        change_type("opened", "closed", "moved").alias("change_type"),
        col("old.value").alias("old_workspace"),
        col("new.value").alias("new_workspace"),
    )


def app_focus_time(
    spark: SparkSession, data_dir: str, *, longest_s: int = 300
) -> DataFrame:
    """Return fleet-wide focus time in seconds per application and day.

    The time until the host's next snapshot is attributed to the focused window, capped at ``longest_s``.
    """
    layouts = with_windows(
        _read_snapshots_with_duplicates(spark, data_dir),
        "focused",
        "window_class",
        visible_only=False,
    )
    app = last_item(
        transform(F.filter("windows", lambda window: window.focused), application)
    )
    focused_apps = materialize(
        layouts.where(is_valid()).select(*SNAPSHOT_KEYS, app.alias("app"))
    )
    duration_us = least(
        coalesce(micros_between("ts", "next.ts"), lit(0)), lit(longest_s * MICROS)
    )
    return (
        Timeline.with_next(focused_apps, ["host"], SNAPSHOT_ORDER)
        .rows.where(col("app").isNotNull())
        .groupBy(utc_day("ts").alias("day"), "app")
        .agg(
            count("*").alias("n_snapshots"),
            count_distinct("host").alias("n_hosts"),
            F.sum(duration_us / MICROS).alias("focus_s"),
        )
    )


def frequent_titles_approx(
    spark: SparkSession, data_dir: str, *, min_share: float = 0.01
) -> DataFrame:
    """Return the titles that account for at least ``min_share`` of all visible window occurrences.

    Partial aggregation before the shuffle makes exact counts cheap enough regardless of
    title cardinality.
    """
    windows = explode_windows(
        with_windows(
            _read_distinct_snapshots(spark, data_dir), "name", visible_only=True
        )
    )
    titled_windows = windows.where(col("name") != "")
    counts = materialize(
        titled_windows.groupBy(col("name").alias("title")).agg(
            count("*").alias("sightings")
        )
    )
    return counts.where(
        col("sightings") / counts.agg(F.sum("sightings")).scalar() >= min_share
    )


def _read_distinct_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_snapshots(read_table(spark, data_dir, "window_trees"))


def _read_snapshots_with_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read snapshots without deduplication, for jobs that deduplicate later on much smaller rows."""
    return repartition_snapshots(read_table(spark, data_dir, "window_trees"))


def _with_cyclic_neighbors(windows: DataFrame) -> DataFrame:
    """Add each window's four neighbors and its position (``place``) in the layout's cycle, grouped by workspace."""
    positioned = rings.with_grouped_position(
        windows.repartition("tree_id"), ["tree_id"], "workspace", "position", "place"
    )
    overall_neighbors = rings.cyclic_neighbor(
        positioned, ["tree_id"], ["place"], "window_id", "next_overall", "prev_overall"
    )
    return rings.cyclic_neighbor(
        overall_neighbors,
        ["tree_id", "workspace"],
        ["place"],
        "window_id",
        "next_window",
        "prev_window",
    )
