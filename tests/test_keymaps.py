"""Tests for full keymap parsing and broken binding detection, using synthetic config files."""

from deskpulse.plans.keymaps import broken_bindings, full_keymap
from tests.comparing import data_files, collect_rows


def test_joins_continuation_lines_and_resolves_variables(spark, tables, output_dir):
    lines = [
        "set $mod Mod1",
        "bindsym --release --border Shift+$mod+Q exec \\",
        '\t--flag  "$term" $modest $loop',
        "# a comment goes on \\",
        "bindsym x swallowed",
        'mode "resize" {',
        "  bindcode 36",
        "}",
        "bindsym --release",
        "bindsyms a b",
        "bindsym $$mod nop",
        "set $mod Mod4",
        "set $term kit\\",
        "ty $mod",
        "set $loop $loop",
    ]
    files = [
        {"kind": "wm", "text": "\n".join(lines)},
        {"kind": "wm"},
        {"kind": "bar", "text": "bindsym a b"},
    ]
    data_dir = tables(config_files=files)
    keymap_df = full_keymap(spark, data_dir, output_dir)
    assert collect_rows(
        keymap_df, "line_no mode_name directive flags key_combo action", by="line_no"
    ) == [
        (
            2,
            "default",
            "bindsym",
            "--release --border",
            "mod4+q+shift",
            'exec --flag "kitty Mod4" $modest $loop',
        ),
        (7, "resize", "bindcode", "", "36", None),
        (11, "default", "bindsym", "", "$mod4", "nop"),
    ]
    files_before = data_files(output_dir)
    full_keymap(spark, data_dir, output_dir)
    assert data_files(output_dir) == files_before


def test_detects_each_broken_binding_type(spark, tables):
    problems_by_line = {
        "bindsym a": ["no_action"],
        "bindsym $undefined+b exec --quiet exec /usr/bin/absent": [
            "missing_program",
            "unresolved_key",
        ],
        "bindsym c exec /bin/present absent": [],
        "bindsym d exec --quiet": [],
        'bindsym e mode "first"': [],
        "bindsym f mode nowhere": ["unknown_mode"],
        "bindsym T+Mod1 nop": ["shadows_terminal"],
        "bindcode Mod1+t nop": [],
        'mode "first" {': [],
        "bindsym Mod1+t mode second": [],
        'mode "second" {': [],
        "bindsym g mode default": [],
        'mode "island" {': [],
        "bindsym h mode island": ["unreachable"],
    }
    files = [
        {"kind": "wm", "text": "bindsym outdated"},
        {"kind": "wm", "text": "\n".join(problems_by_line)},
        {"kind": "terminal", "text": "map  Alt+t new_tab\n# map c nothing"},
        {"kind": "wm", "text": "bindsym a exec anything", "host": 2},
    ]
    result = broken_bindings(
        spark, tables(config_files=files, hosts=[{"programs": ["present", None]}])
    )
    expected = [
        (line_no, problem)
        for line_no, problems in enumerate(problems_by_line.values(), start=1)
        for problem in problems
    ]
    assert collect_rows(result, "line_no problem", by="line_no problem") == expected
