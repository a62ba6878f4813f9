"""Tests for config parsing, settings resolution and the status bar, using synthetic config files."""

import re

import pytest

from deskpulse.parsers import configs as parsers
from deskpulse.plans import bar, configs, devices
from tests.comparing import collect_rows, run_sql
from tests.tables import at


def test_config_bindings_are_normalized(frame):
    text = "set $mod Mod1\nset $term sh\nbindsym $mod+z exec --no-startup-id  $term\n  bindsym a b\nbindsym q"
    files_df = frame("config_files", [{"kind": "wm", "text": text}])
    assert collect_rows(
        parsers.config_bindings(files_df), "line_no key_combo action", by="line_no"
    ) == [
        (3, "Alt+z", "$term"),
        (5, "q", None),
    ]
    assert collect_rows(
        parsers.config_bindings(files_df, ("mod", "term")), "action", by="line_no"
    ) == ["sh", None]


def expand_recursively(
    raw_values: dict[str, str], name: str, ancestors: tuple[str, ...] = ()
) -> tuple[str | None, int | None]:
    """Return a variable's expanded text and depth, or (None, None) if expansion reaches a cycle."""
    if name in ancestors:
        return None, None
    text, depth = "", 0
    for token in re.split(r"(\$[A-Za-z0-9_]+)", raw_values[name]):
        if token.startswith("$") and token[1:] in raw_values:
            token, child_depth = expand_recursively(
                raw_values, token[1:], (*ancestors, name)
            )
            if token is None:
                return None, None
            depth = max(depth, child_depth + 1)
        text += token
    return text, depth


@pytest.mark.parametrize("fleet", ["sample", "awkward"])
def test_config_variables_match_recursive_reference(spark, samples, awkward_dir, fleet):
    data_dir = awkward_dir if fleet == "awkward" else str(samples / "sf0.01")
    expected = []
    for file in run_sql(
        "FROM config_files WHERE kind = 'wm' AND text NOT NULL ORDER BY file_id",
        data_dir,
    ).to_pylist():
        lines = (line.strip(" \t\r") for line in file["text"].split("\n"))
        raw_values = dict(
            m.groups()
            for line in lines
            if (m := re.fullmatch(r"set[ \t]+\$(\w+)[ \t]+(.+)", line, re.ASCII))
        )
        for name in sorted(raw_values):
            text, depth = expand_recursively(raw_values, name)
            expected.append(
                (file["file_id"], name, raw_values[name], text, text is None, depth)
            )
    result = configs.config_variables(spark, data_dir)
    assert {circular for *_, circular, _ in expected} == {True, False}
    assert (
        collect_rows(
            result, "file_id name raw_value resolved circular depth", by="file_id name"
        )
        == expected
    )


def test_resolves_long_variable_chain(spark, tables):
    text = "\n".join(f"set $v{n} $v{n + 1}" for n in range(3_000))
    result = configs.config_variables(
        spark, tables(config_files=[{"kind": "wm", "text": text}])
    )
    assert collect_rows(result.where("name = 'v0'"), "resolved depth", by="name") == [
        ("$v3000", 2_999)
    ]


def test_null_empty_and_zero_overrides_are_handled_per_setting(spark, tables):
    names = ("cpu_warn", "dt", "temp_warn")
    layers = {1: "0", 2: "", 3: None}
    overrides = [
        {"name": name, "precedence": precedence, "value": value}
        for name in names
        for precedence, value in layers.items()
    ]
    result = configs.resolve_settings(
        spark, tables(hosts=[{}], host_settings=overrides)
    )
    assert collect_rows(
        result.where(result.name.isin(*names)), "value precedence", by="name"
    ) == [
        ("", 2),
        ("0", 1),
        ("70", 0),
    ]


def test_chooses_first_installed_launcher(spark, tables):
    result = devices.launcher_choice(
        spark,
        tables(
            hosts=[{"launcher_prefs": ["b", None, "a", "b"], "programs": [None, "a"]}]
        ),
    )
    assert collect_rows(result, "item preference chosen", by="preference") == [
        ("b", 1, False),
        ("a", 2, True),
    ]


def test_status_bar(spark, tables):
    text = "label=>\n[temperature]\n[memory]\n[cpu]\nlabel=CPU \n[temperature]\nlabel="
    data_dir = tables(
        config_files=[
            {"kind": "bar", "text": "[cpu]"},
            {"kind": "bar", "text": text},
            {"host": 2, "kind": "bar"},
        ],
        readings=[
            {"metric": "cpu", "value": 99, "ts": 1},
            {"metric": "cpu", "value": 6.5, "ts": 2},
            {"metric": "temperature", "value": 40.15, "ts": 3},
            {"metric": "temperature", "value": float("nan"), "ts": 4},
        ],
    )
    assert collect_rows(
        bar.status_bar(spark, data_dir), "bar_text n_shown as_of", by="host"
    ) == [
        (">40.2°C | CPU 06% | 40.2°C", 3, at(3)),
        ("", 0, None),
    ]
