"""Parsers for snapshots of a host's window layout."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, inline, lit, lower

from deskpulse.functions.text import null_if_empty
from deskpulse.operators.selection import newest
from deskpulse.operators.trees import TreeSpec, flatten_tree, parse_tree_nodes
from deskpulse.sources.storage import materialize

SNAPSHOT_KEYS = ("tree_id", "host", "ts")
SNAPSHOT_ORDER = ("ts", "tree_id")

# Columns that can be extracted from a node, mapped to their source field and data type.
NODE_ATTRIBUTES = {
    "node_type": ("type", "string"),
    "name": ("name", "string"),
    "window_id": ("window", "bigint"),
    "focused": ("focused", "boolean"),
    "fullscreen_mode": ("fullscreen_mode", "int"),
    "window_class": ("window_properties.class", "string"),
    "window_instance": ("window_properties.instance", "string"),
    "window_role": ("window_properties.window_role", "string"),
}

# Layout nodes that a user can't switch to: the output for hidden windows, and docks.
HIDDEN_NODE_FILTERS = {"name": "__i3", "type": "dockarea"}


def repartition_snapshots(trees: DataFrame) -> DataFrame:
    """Ensure the snapshots have at least one partition per core for parsing. Duplicates are kept.

    Layouts compress very well, so a table with few file splits can still be expensive to parse. A
    large table keeps its input partitioning, so its payloads are not shuffled.
    """
    snapshots = trees.select(*SNAPSHOT_KEYS, "payload")
    parallelism = trees.sparkSession.sparkContext.defaultParallelism
    return (
        snapshots.repartition(parallelism, "tree_id")
        if snapshots.rdd.getNumPartitions() < parallelism
        else snapshots
    )


def deduplicate_snapshots(trees: DataFrame) -> DataFrame:
    """Deduplicate snapshots by ``tree_id``. This shuffles payloads, so use it when the output is similarly large."""
    return repartition_snapshots(trees).dropDuplicates(["tree_id"])


def parse_layout_nodes(
    snapshots: DataFrame, *attributes: str, visible_only: bool
) -> DataFrame:
    """Flatten each valid snapshot into one row per tiled node, with its ``workspace`` and the given attributes."""
    return flatten_tree(
        snapshots, build_layout_spec(attributes, visible_only)
    ).withColumnRenamed("group", "workspace")


def with_windows(
    snapshots: DataFrame, *attributes: str, visible_only: bool
) -> DataFrame:
    """Replace each payload with a ``windows`` array in layout order; null if the payload is invalid.

    Each window's ``group`` field holds its workspace.
    """
    leaves = parse_tree_nodes(
        "payload",
        build_layout_spec(("window_id", *attributes), visible_only),
        leaves_only=True,
    )
    windows = F.filter("leaves", lambda leaf: leaf.window_id.isNotNull())
    return (
        snapshots.withColumn("leaves", leaves)
        .withColumn("windows", windows)
        .drop("payload", "leaves")
    )


def get_latest_layouts(trees: DataFrame, *attributes: str) -> DataFrame:
    """Return the latest valid snapshot for each host, with its visible windows.

    Only the latest snapshot is parsed, except for the few hosts whose latest snapshot is invalid.
    """
    snapshots = trees.select(*SNAPSHOT_KEYS, "payload")
    latest_layouts = materialize(
        with_windows(
            newest(snapshots, ["host"], SNAPSHOT_ORDER), *attributes, visible_only=True
        )
    )
    fallback_snapshots = snapshots.join(
        latest_layouts.where(~is_valid()).select("host"), "host", "left_semi"
    )
    fallback_layouts = with_windows(
        fallback_snapshots, *attributes, visible_only=True
    ).where(is_valid())
    return latest_layouts.where(is_valid()).unionByName(
        newest(fallback_layouts, ["host"], SNAPSHOT_ORDER)
    )


def explode_windows(snapshots: DataFrame) -> DataFrame:
    """Explode each snapshot's ``windows`` array into one row per window."""
    return snapshots.select(*SNAPSHOT_KEYS, inline("windows")).withColumnRenamed(
        "group", "workspace"
    )


def is_valid() -> Column:
    """Return whether the payload of a ``with_windows`` row was parsed successfully."""
    return col("windows").isNotNull()


def application(window: Column) -> Column:
    """Return a window's application name, or ``unknown``. The window must have a ``window_class`` field."""
    return coalesce(null_if_empty(lower(window.window_class)), lit("unknown"))


def build_layout_spec(attributes: tuple[str, ...], visible_only: bool) -> TreeSpec:
    """Build the ``TreeSpec`` that extracts the given attributes from layout nodes."""
    return TreeSpec(
        {name: NODE_ATTRIBUTES[name] for name in attributes},
        prune=HIDDEN_NODE_FILTERS if visible_only else {},
        group_type="workspace",
    )
