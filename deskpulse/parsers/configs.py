"""Parsers for saved configuration files of the window manager (kind ``wm``) and the status bar (kind ``bar``)."""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    btrim,
    coalesce,
    col,
    concat,
    get,
    last,
    lit,
    lower,
    posexplode,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    substring_index,
    transform,
    when,
)

from deskpulse.functions.text import (
    MULTILINE_FLAGS,
    extract_last,
    extract_number,
    fields,
    lines,
    null_if_empty,
    trim_whitespace,
)
from deskpulse.operators.selection import newest

REVISION_ORDER = ("saved_at", "file_id")

# Syntax of window-manager config files.
FLAG_PATTERN = r"-(?:-\w++)++"
LINE_END_PATTERN = r"(?<!\\)\n"
BINDING_PATTERN = r"\Abind(?:sym|code)[ \t]"
MODE_START_PATTERN = r'(?s)\Amode "(.*)" \{\z'
DEFINITION_PATTERN = r"(?s)\Aset[ \t]+\$(\w+)[ \t]+(.+)\z"
CRITERION_PATTERN = r'[A-Za-z_]++(?:=(?:"[^"]*+"|[^ \t"\]]++))?+'
WINDOW_RULE_PATTERN = rf"(?s)\A(assign|for_window)[ \t]+\[({CRITERION_PATTERN}(?:[ \t]+{CRITERION_PATTERN})*+)\](.+)\z"

# Display names for modifier keys.
KEY_NAMES = {"Mod1": "Alt"}
DEFAULT_MODE = "default"

# Matches the newline before a "[block]" header in a status-bar file.
BLOCK_BOUNDARY_PATTERN = r"(?d)\n(?=\[.*\](?:\n|\z))"


def revisions(files: DataFrame, kind: str) -> DataFrame:
    """Return every saved revision of the given kind of file."""
    return files.where(col("kind") == kind).drop("kind")


def get_latest_revisions(files: DataFrame, kind: str) -> DataFrame:
    """Return each host's latest revision of the given kind of file."""
    return newest(revisions(files, kind), ["host"], REVISION_ORDER)


def explode_lines(files: DataFrame) -> DataFrame:
    """Explode each file's ``text`` into one row per ``line``, with a 1-based ``line_no``."""
    exploded_df = files.select(
        "*", posexplode(lines("text")).alias("line_no", "line")
    ).drop("text")
    return exploded_df.withColumn("line_no", col("line_no") + 1)


def config_bindings(
    files: DataFrame, variables: tuple[str, ...] = ("mod",)
) -> DataFrame:
    """Extract ``key_combo`` and ``action`` from every top-level key binding, formatted for a cheat sheet.

    Flags and the ``exec`` keyword are removed, modifiers use their display names, and each of
    ``variables`` is replaced by its first definition in the file. Other input columns are preserved.
    """
    definitions = {
        f"_{name}": regexp_extract(
            "text", MULTILINE_FLAGS + rf"^set \$\Q{name}\E (.*)", 1
        )
        for name in variables
    }
    binding_text = regexp_replace("line", FLAG_PATTERN, "")
    for name in variables:
        binding_text = replace(binding_text, lit(f"${name}"), col(f"_{name}"))
    for modifier, display_name in KEY_NAMES.items():
        binding_text = replace(binding_text, lit(modifier), lit(display_name))
    for keyword in ("exec ", "bindsym "):
        binding_text = array_join(split(binding_text, keyword, 2), "")
    return (
        explode_lines(files.withColumns(definitions))
        .where(col("line").startswith("bindsym"))
        .withColumn(
            "_parts",
            split(trim_whitespace(regexp_replace(binding_text, " {2,}", " ")), " ", 2),
        )
        .withColumns(
            {
                "key_combo": get("_parts", 0),
                "action": null_if_empty(trim_whitespace(get("_parts", 1))),
            }
        )
        .drop("line", "_parts", *definitions)
    )


def parse_modal_bindings(files: DataFrame) -> DataFrame:
    """Return every key binding with its ``mode_name`` and a normalized ``key_combo``."""
    line = col("line")
    key_combo = get(F.filter(fields(line), lambda token: ~token.startswith("--")), 1)
    return (
        _explode_trimmed_lines(files)
        .where(line.rlike(r"\A(?:bindsym[ \t]|mode |\})"))
        .withColumn("mode_name", _mode_name())
        .where(line.startswith("bindsym"))
        .withColumn("key_combo", normalize_key_combo(key_combo))
        .where(col("key_combo").isNotNull())
        .select("file_id", "host", "line_no", "mode_name", "key_combo")
    )


def normalize_key_combo(key_combo: Column) -> Column:
    """Lowercase a key combination and sort its keys."""
    return array_join(sort_array(split(lower(key_combo), r"\+")), "+")


def extract_keymap_lines(files: DataFrame) -> DataFrame:
    """Extract each file's bindings and definitions as trimmed lines with their ``mode_name``.

    Lines continued with a trailing backslash are joined and keep the ``line_no`` of the first line.
    """
    line, raw_line = col("line"), col("written")
    logical_lines_df = files.select(
        "*", posexplode(split("text", LINE_END_PATTERN)).alias("line_no", "written")
    ).withColumns(
        {
            "line": trim_whitespace(replace(raw_line, lit("\\\n"))),
            "n_joined": regexp_count(raw_line, lit("\n")),
        }
    )
    n_prior_continuations = F.sum("n_joined").over(_line_order_window()) - col(
        "n_joined"
    )
    return (
        logical_lines_df.drop("text", "written")
        .where(
            line.rlike(rf"{BINDING_PATTERN}|\A(?:set[ \t]|mode |\}})")
            | (col("n_joined") > 0)
        )
        .withColumns(
            {
                "mode_name": _mode_name(),
                "line_no": (col("line_no") + n_prior_continuations + 1).cast("int"),
            }
        )
        .drop("n_joined")
    )


def parse_binding_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``directive``, ``flags``, ``combination`` and ``action`` from each ``bindsym`` or ``bindcode`` line."""
    tokens = col("words")
    combo_index = col("place")
    non_flag_mask = transform(
        tokens, lambda token, index: (index > 0) & ~token.startswith("--")
    )
    binding_columns = {
        "directive": get(tokens, 0),
        "flags": array_join(
            F.filter(tokens, lambda _, index: index.between(1, combo_index - 1)), " "
        ),
        "combination": get(tokens, combo_index),
        "action": null_if_empty(
            array_join(F.filter(tokens, lambda _, index: index > combo_index), " ")
        ),
    }
    return (
        lines_df.where(col("line").rlike(BINDING_PATTERN))
        .withColumn("words", fields("line"))
        .withColumn("place", array_position(non_flag_mask, True).cast("int") - 1)
        .where(combo_index > 0)
        .withColumns(binding_columns)
        .drop("line", "words", "place")
    )


def parse_window_rules(files: DataFrame) -> DataFrame:
    """Return one row per criterion of every ``assign`` and ``for_window`` line, with the line's action."""
    line = col("line")
    raw_criterion = col("written")
    criteria = regexp_extract_all(
        regexp_extract(line, WINDOW_RULE_PATTERN, 2), lit(CRITERION_PATTERN), 0
    )
    return (
        _explode_trimmed_lines(files)
        .where(line.rlike(WINDOW_RULE_PATTERN))
        .withColumns(
            {
                "directive": regexp_extract(line, WINDOW_RULE_PATTERN, 1),
                "action": trim_whitespace(regexp_extract(line, WINDOW_RULE_PATTERN, 3)),
            }
        )
        .select("*", posexplode(criteria).alias("at", "written"))
        .select(
            "file_id",
            "line_no",
            (col("at") + 1).alias("criterion_no"),
            "host",
            "directive",
            substring_index(raw_criterion, "=", 1).alias("criterion"),
            btrim(get(split(raw_criterion, "=", 2), 1), lit('"')).alias("pattern"),
            "action",
        )
    )


def parse_variable_definitions(files: DataFrame) -> DataFrame:
    """Parse ``name`` and ``raw_value`` from every ``set`` line in the files."""
    return parse_definition_lines(_explode_trimmed_lines(files))


def parse_definition_lines(lines_df: DataFrame) -> DataFrame:
    """Parse ``name`` and ``raw_value`` from every ``set`` line in a DataFrame of trimmed lines."""
    return lines_df.where(col("line").rlike(DEFINITION_PATTERN)).select(
        "file_id",
        "line_no",
        regexp_extract("line", DEFINITION_PATTERN, 1).alias("name"),
        regexp_extract("line", DEFINITION_PATTERN, 2).alias("raw_value"),
    )


def parse_bar_blocks(files: DataFrame) -> DataFrame:
    """Parse each status-bar file into one row per block. Blocks inherit properties set before the first block."""
    properties = ("command", "label", "instance", "interval")

    def extract_last_value(section: Column | str, name: str) -> Column:
        return extract_last(section, MULTILINE_FLAGS + f"^{name}=(.*)")

    # Prepend a newline so that section 0 is the global section even if the file starts with a block.
    sections = split(concat(lit("\n"), "text"), BLOCK_BOUNDARY_PATTERN)
    return (
        files.withColumn("sections", sections)
        .withColumns(
            {name: extract_last_value(get("sections", 0), name) for name in properties}
        )
        .select(
            "file_id",
            "host",
            *properties,
            posexplode("sections").alias("block_no", "section"),
        )
        .where(col("block_no") > 0)
        .withColumns(
            {
                name: coalesce(extract_last_value("section", name), name)
                for name in properties
            }
        )
        .select(
            "file_id",
            "block_no",
            "host",
            regexp_extract("section", r"(?d)\A\[(.*)\]", 1).alias("block_name"),
            "command",
            "label",
            "instance",
            extract_number("interval", r"\A([0-9]+)\z", "int").alias("interval_s"),
            col("interval").eqNullSafe("persist").alias("persistent"),
        )
    )


def _explode_trimmed_lines(files: DataFrame) -> DataFrame:
    return explode_lines(files).withColumn("line", trim_whitespace("line"))


def _line_order_window() -> WindowSpec:
    return Window.partitionBy("host", "file_id").orderBy("line_no")


def _mode_name() -> Column:
    """Return the name of the enclosing mode for each trimmed line of a file."""
    line = col("line")
    mode_change = when(line == "}", DEFAULT_MODE).when(
        line.rlike(MODE_START_PATTERN), regexp_extract(line, MODE_START_PATTERN, 1)
    )
    return coalesce(
        last(mode_change, ignorenulls=True).over(_line_order_window()),
        lit(DEFAULT_MODE),
    )
