"""Keymap jobs that resolve every binding as the window manager would and detect broken bindings."""

from collections import defaultdict

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_join,
    array_sort,
    arrow_udf,
    col,
    collect_list,
    collect_set,
    explode,
    get,
    lit,
    lower,
    map_from_entries,
    regexp_extract_all,
    replace,
    split,
    struct,
    substr,
    substring_index,
    transform,
    when,
)

from deskpulse.functions.lookups import lookup
from deskpulse.functions.text import MULTILINE_FLAGS, fields
from deskpulse.functions.times import utc_day
from deskpulse.operators.selection import newest
from deskpulse.operators.variables import resolve_variables, substitute_variables
from deskpulse.parsers import configs
from deskpulse.parsers.configs import DEFAULT_MODE
from deskpulse.sources.sinks import AppendTable
from deskpulse.sources.storage import get_job_folder, materialize
from deskpulse.sources.tables import read_table

KEYMAP_COLUMNS = (
    "file_id",
    "line_no",
    "host",
    "mode_name",
    "directive",
    "flags",
    "key_combo",
    "action",
)

# Window manager modifiers mapped to their terminal names, and the pattern for a shortcut in the terminal config.
TERMINAL_MODIFIERS = {"mod1": "alt", "mod4": "super"}
TERMINAL_SHORTCUT_PATTERN = MULTILINE_FLAGS + r"^[ \t]*map[ \t]+([^ \t\n]+)"
MODE_SWITCH_PREFIX = "mode "


def full_keymap(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store the keysym and keycode bindings of every config, with continuation lines joined and variables resolved."""
    files = configs.revisions(read_table(spark, data_dir, "config_files"), "wm")
    bindings = _build_keymap(files).select(
        *KEYMAP_COLUMNS, utc_day("saved_at").alias("day")
    )
    table = AppendTable(
        get_job_folder(spark, output_dir, "full_keymap"),
        bindings.schema,
        key=("file_id", "line_no"),
    )
    table.add(bindings)
    return table.read().select(*KEYMAP_COLUMNS)


def broken_bindings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find broken bindings in each host's current config, returning one row per binding and problem.

    A binding is broken if it has no action, has an unresolved variable in its key, runs a missing program,
    switches to a mode without bindings, belongs to an unreachable mode, or shadows a terminal shortcut.
    """
    files = read_table(spark, data_dir, "config_files")
    action = col("action")
    mode = col("mode_name")
    target = col("target")
    parsed_target = replace(substr(action, lit(len(MODE_SWITCH_PREFIX) + 1)), lit('"'))
    keymap = _build_keymap(configs.get_latest_revisions(files, "wm"))
    bindings = materialize(
        keymap.withColumn(
            "target", when(action.startswith(MODE_SWITCH_PREFIX), parsed_target)
        )
    )
    modes = bindings.groupBy("host").agg(
        collect_set(mode).alias("bound_modes"),
        collect_set(struct(mode, target)).alias("switches"),
    )
    shortcuts = transform(
        regexp_extract_all("text", lit(TERMINAL_SHORTCUT_PATTERN), 1),
        lambda keys: _normalize_key_set(keys),
    )
    host_context = (
        modes.select(
            "host", "bound_modes", _reachable_modes("switches").alias("reachable")
        )
        .join(
            read_table(spark, data_dir, "hosts").select("host", "programs"),
            "host",
            "left",
        )
        .join(
            configs.get_latest_revisions(files, "terminal").select(
                "host", shortcuts.alias("shortcuts")
            ),
            "host",
            "left",
        )
    )

    command = get(
        F.filter(
            fields(action), lambda token: (token != "exec") & ~token.startswith("--")
        ),
        0,
    )
    program = when(get(fields(action), 0) == "exec", substring_index(command, "/", -1))
    is_terminal_shortcut = array_contains(
        "shortcuts", _normalize_key_set(col("key_combo"), TERMINAL_MODIFIERS)
    )
    checks = {
        "no_action": action.isNull(),
        "unresolved_key": col("key_combo").contains("$"),
        "missing_program": ~array_contains(array_compact("programs"), program),
        "unknown_mode": (target != DEFAULT_MODE)
        & ~array_contains("bound_modes", target),
        "unreachable": ~array_contains("reachable", mode),
        "shadows_terminal": (mode == DEFAULT_MODE)
        & (col("directive") == "bindsym")
        & is_terminal_shortcut,
    }
    problems = array_compact(
        array(*(when(condition, problem) for problem, condition in checks.items()))
    )
    enriched = bindings.join(host_context, "host")
    return enriched.select(
        "file_id", "line_no", explode(problems).alias("problem"), "host", "key_combo"
    )


def _build_keymap(files: DataFrame) -> DataFrame:
    lines = materialize(configs.extract_keymap_lines(files))
    definitions = newest(
        configs.parse_definition_lines(lines).repartition("file_id"),
        ["file_id", "name"],
        ["line_no"],
    )
    variable_map = map_from_entries(collect_list(struct("name", "resolved"))).alias(
        "texts"
    )
    variables = (
        resolve_variables(definitions, ["file_id"]).groupBy("file_id").agg(variable_map)
    )
    resolved_columns = {
        "key_combo": configs.normalize_key_combo(
            substitute_variables("combination", "texts")
        ),
        "action": substitute_variables("action", "texts"),
    }
    return (
        configs.parse_binding_lines(lines)
        .join(variables, "file_id", "left")
        .withColumns(resolved_columns)
        .drop("texts")
    )


def _normalize_key_set(
    key_combo: Column, aliases: dict[str, str] | None = None
) -> Column:
    keys = transform(
        split(lower(key_combo), r"\+"), lambda key: lookup(key, aliases or {}, key)
    )
    return array_join(array_sort(array_distinct(keys)), "+")


def _reachable_modes(switches_col: str) -> Column:
    """Return the default mode and every mode reachable from it through a file's mode switches."""

    def traverse_modes(file_switches: list[dict]) -> list[str]:
        targets_by_mode = defaultdict(list)
        for switch in file_switches:
            targets_by_mode[switch["mode_name"]].append(switch["target"])
        reachable = [DEFAULT_MODE]
        for mode in reachable:
            reachable += targets_by_mode.pop(mode, ())
        return list(set(reachable) - {None})

    def traverse_modes_batch(batch: pa.Array) -> pa.Array:
        return pa.array(map(traverse_modes, batch.to_pylist()), pa.list_(pa.string()))

    return arrow_udf(traverse_modes_batch, "array<string>")(switches_col)
