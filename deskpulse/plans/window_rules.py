"""Jobs that match window layouts against fleet-wide and per-host rules."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    inline,
    lit,
    struct,
    substr,
    transform,
)

from deskpulse.functions.lookups import lookup
from deskpulse.functions.patterns import all_patterns_match
from deskpulse.operators import rules
from deskpulse.operators.selection import get_first_match
from deskpulse.parsers import configs
from deskpulse.parsers.layouts import (
    get_latest_layouts,
    deduplicate_snapshots,
    explode_windows,
    with_windows,
)
from deskpulse.sources.storage import get_job_folder
from deskpulse.sources.tables import read_table
from deskpulse.sources.versioned import publish

# Maps each rule pattern column to the window property it is matched against.
RULE_FIELDS = {
    "class_pattern": "window_class",
    "instance_pattern": "window_instance",
    "role_pattern": "window_role",
    "title_pattern": "name",
}

# The same mapping for config file criteria, followed by the criteria that match every tiled window.
CRITERION_FIELDS = {
    "class": "window_class",
    "instance": "window_instance",
    "window_role": "window_role",
    "title": "name",
}
ALWAYS_TRUE_CRITERIA = ("all", "tiling")

ASSIGNMENT_PREFIX = "assign "


def match_rules(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Join the windows of each layout, including hidden ones, to all matching window rules.

    The result is written to the table ``matches``, and patterns that fail to compile to ``invalid_rules``.
    """
    window_rules = read_table(spark, data_dir, "window_rules")
    folder = get_job_folder(spark, output_dir, "match_rules")
    publish(rules.invalid_rules(window_rules, RULE_FIELDS), folder / "invalid_rules")
    snapshots = deduplicate_snapshots(read_table(spark, data_dir, "window_trees"))
    windows = explode_windows(
        with_windows(snapshots, *RULE_FIELDS.values(), visible_only=False)
    )
    matches = rules.match_rules(windows, window_rules, RULE_FIELDS)
    return publish(
        matches.select("tree_id", "path", "rule_id", "window_id", "action"),
        folder / "matches",
    )


def misplaced_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return windows in each host's latest layout that aren't on the workspace set by their first assignment rule."""
    windows = explode_windows(
        get_latest_layouts(
            read_table(spark, data_dir, "window_trees"), *RULE_FIELDS.values()
        )
    )
    assignments = read_table(spark, data_dir, "window_rules").where(
        col("action").startswith(ASSIGNMENT_PREFIX)
    )
    matches = rules.match_rules(windows, assignments, RULE_FIELDS).select(
        "tree_id",
        "path",
        "host",
        "window_id",
        "rule_id",
        "workspace",
        substr("action", lit(len(ASSIGNMENT_PREFIX) + 1)).alias("wanted_workspace"),
    )
    first_matches = get_first_match(matches, ["host", "path"], ["rule_id"], lit(True))
    return first_matches.where(~col("workspace").eqNullSafe(col("wanted_workspace")))


def own_rule_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the visible windows of each host's latest layout to the matching rules in that host's config.

    An unknown criterion, or one with an invalid pattern, matches no windows.
    """
    config_files = configs.get_latest_revisions(
        read_table(spark, data_dir, "config_files"), "wm"
    )
    host_rules = (
        configs.parse_window_rules(config_files)
        .groupBy("host", "line_no", "directive", "action")
        .agg(collect_list(struct("criterion", "pattern")).alias("criteria"))
        .groupBy("host")
        .agg(
            collect_list(struct("line_no", "directive", "action", "criteria")).alias(
                "rules"
            )
        )
    )

    def pair_pattern_with_value(condition: Column) -> Column:
        value = lookup(
            condition.criterion,
            {name: col(column) for name, column in CRITERION_FIELDS.items()},
        )
        return struct(condition.pattern.alias("pattern"), value.alias("value"))

    layouts = get_latest_layouts(
        read_table(spark, data_dir, "window_trees"), *CRITERION_FIELDS.values()
    )
    conditions = transform(
        F.filter("criteria", lambda c: ~c.criterion.isin(*ALWAYS_TRUE_CRITERIA)),
        pair_pattern_with_value,
    )
    candidates = (
        explode_windows(layouts).join(host_rules, "host").select("*", inline("rules"))
    )
    matches = candidates.where(all_patterns_match(conditions, unicode=True))
    return matches.select("host", "path", "window_id", "line_no", "directive", "action")
