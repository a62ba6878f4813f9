"""Tests for window layouts and window rules, using complete and truncated synthetic trees."""

import json
import random
import tracemalloc

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from deskpulse.functions.deep_json import decode_with_stack, strict_decoder
from deskpulse.functions.patterns import compile_pattern
from deskpulse.operators import rules
from deskpulse.operators.trees import TreeSpec, flatten_tree, parse_tree_nodes
from deskpulse.plans import window_rules, windows
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import SnapshotTable
from tests.comparing import collect_rows


def workspace(name, *nodes):
    return {"type": "workspace", "name": name, "nodes": nodes}


SPLIT = {
    "id": 7,
    "nodes": [{"window": 102, "fullscreen_mode": 1}, {"window": 103, "focused": True}],
}
LAYOUT = json.dumps(
    {
        "nodes": [
            {"name": "__i3", "nodes": [{"window": 900}]},
            {"type": "dockarea", "nodes": [{"window": 901}]},
            workspace("1", {"window": 101}, SPLIT),
            workspace("2", {"window": 201}),
            workspace("3"),
        ]
    }
)


def test_computes_switch_targets_and_reports_invalid_payloads(
    spark, tables, output_dir
):
    data_dir = tables(
        window_trees=[
            {"payload": text} for text in (LAYOUT, LAYOUT[:-1], None, "[]", "{}")
        ]
    )
    targets_df = windows.window_switch_targets(spark, data_dir, output_dir)
    assert collect_rows(
        targets_df, "focused_window " + " ".join(windows.NEIGHBOR_COLUMNS), by="tree_id"
    ) == [(103, 101, 102, 201, 102)]
    invalid_df = SnapshotTable(
        Folder(spark, f"{output_dir}/window_switch_targets/invalid_payloads")
    ).read()
    assert collect_rows(invalid_df, "tree_id", by="tree_id") == [2, 3, 4]


def test_pruning_preserves_original_path_indices(spark, tables):
    nodes_df = windows.flatten_tree(spark, tables(window_trees=[{"payload": LAYOUT}]))
    assert collect_rows(
        nodes_df.where("is_leaf"), "position path workspace window_id", by="position"
    ) == [
        (3, "/2/0", "1", 101),
        (5, "/2/1/0", "1", 102),
        (6, "/2/1/1", "1", 103),
        (8, "/3/0", "2", 201),
        (9, "/4", "3", None),
    ]


def test_fullscreen_sibling_and_rollup(spark, tables):
    data_dir = tables(window_trees=[{"payload": LAYOUT}])
    siblings_df = windows.fullscreen_siblings(spark, data_dir)
    assert collect_rows(
        siblings_df, "parent_path parent_id any_fullscreen", by="tree_id"
    ) == [("/2/1", 7, True)]
    rollup = collect_rows(
        windows.subtree_rollup(spark, data_dir),
        "path n_nodes n_windows has_focus height",
        by="path",
    )
    assert rollup[0] == ("", 12, 6, True, 3)


def test_flattens_deep_tree_with_custom_spec(spark):
    payload = '{"parts":[' * 1_500 + '{"size":{"kb":3}}' + "]}" * 1_500
    spec = TreeSpec({"kb": ("size.kb", "int")}, children="parts")
    nodes_df = flatten_tree(spark.createDataFrame([(payload,)], "payload string"), spec)
    assert collect_rows(nodes_df.where("is_leaf"), "depth kb", by="depth") == [
        (1_500, 3)
    ]


def make_nested_layout(depth):
    return '{"nodes":[' * depth + '{"window":7,"focused":true}' + "]}" * depth


def test_switch_targets_handle_deeply_nested_layouts(spark, tables, output_dir):
    data_dir = tables(
        window_trees=[
            {"payload": make_nested_layout(10_000)},
            {"payload": make_nested_layout(10_000)[:-1]},
        ]
    )
    targets_df = windows.window_switch_targets(spark, data_dir, output_dir)
    assert collect_rows(targets_df, "tree_id focused_window", by="tree_id") == [(1, 7)]
    invalid_df = SnapshotTable(
        Folder(spark, f"{output_dir}/window_switch_targets/invalid_payloads")
    ).read()
    assert collect_rows(invalid_df, "tree_id", by="tree_id") == [2]


def test_rollup_handles_deeply_nested_layout(spark, tables):
    rollup_df = windows.subtree_rollup(
        spark, tables(window_trees=[{"payload": make_nested_layout(2_000)}])
    )
    assert collect_rows(rollup_df, "height n_nodes n_windows", by="height") == [
        (n, n, 1) for n in range(1, 2_001)
    ]


def test_stack_decoder_matches_standard_decoder():
    def try_decode(decode, *args):
        try:
            return [decode(*args)]
        except ValueError:
            return None

    rng, decoder = random.Random(0), strict_decoder()
    for _ in range(5_000):
        chars = list(' {"a" : [1.5, {}, [[], null], "]"], "b":{"c":true}} ')
        for _ in range(rng.randrange(3)):
            chars[rng.randrange(len(chars))] = rng.choice([*'{}[],:" 1', "", "NaN"])
        assert try_decode(decode_with_stack, decoder, "".join(chars)) == try_decode(
            decoder.decode, "".join(chars)
        )


PATTERNS = [
    "(?i)player",
    "player",
    "(Player",
    None,
    "^[[:upper:]]+$",
    r"^Play.er$",
    "[a-",
]


@pytest.mark.parametrize("page_size", [200, 7, 3])
def test_rule_matches_are_independent_of_page_size(spark, frame, page_size):
    rules_df = frame(
        "window_rules",
        [{"class_pattern": pattern, "action": "float"} for pattern in PATTERNS],
    )
    input_df = spark.createDataFrame(
        [(1, "PLAYER"), (2, None), (3, "Play\rer")], "id int, kind string"
    )
    field_mapping = {"class_pattern": "kind"}
    matched_df = rules.match_rules(input_df, rules_df, field_mapping, page_size)
    assert collect_rows(matched_df, "id rule_id", by="id rule_id") == [
        (1, 1),
        (1, 4),
        (1, 5),
        (2, 4),
        (3, 4),
        (3, 6),
    ]
    assert collect_rows(
        rules.invalid_rules(rules_df, field_mapping), "pattern", by="rule_id"
    ) == ["(Player", "[a-"]


def test_invalid_rules_are_reported_and_match_nothing(spark, tables, output_dir):
    data_dir = tables(
        window_trees=[{"payload": LAYOUT}],
        window_rules=[{"role_pattern": "(", "action": "x"}],
    )
    assert window_rules.match_rules(spark, data_dir, output_dir).isEmpty()
    report_df = SnapshotTable(
        Folder(spark, f"{output_dir}/match_rules/invalid_rules")
    ).read()
    assert collect_rows(report_df, "field problem", by="rule_id") == [
        ("role_pattern", "missing )")
    ]


def test_only_host_config_rules_use_unicode_case_folding(spark, tables):
    data_dir = tables(
        window_trees=[
            {
                "payload": json.dumps(
                    {"window": 1, "window_properties": {"class": "Éditeur"}}
                )
            }
        ],
        window_rules=[{"class_pattern": "(?i)éditeur", "action": "assign 2"}],
        config_files=[
            {
                "kind": "wm",
                "text": 'assign [class="(?i)éditeur"] 2\nassign [floating] 3',
            }
        ],
    )
    assert collect_rows(
        window_rules.own_rule_matches(spark, data_dir), "action", by="line_no"
    ) == ["2"]
    assert window_rules.match_rules(spark, data_dir).isEmpty()


@pytest.mark.parametrize(
    ("pattern", "found_in", "not_in"),
    [
        ("[[]draft", "[draft] x", "draft"),
        ("a{", "a{", "a"),
        ("^a{e}", "a{e}", "b"),
        ("^a{2,}$", "aaa", "a"),
        ("[:alpha:]", "h", "zzz"),
        ("[[:alpha:]]", "zzz", "12"),
        ("[]a]", "]", "b"),
        ("[^]a]", "b", "]"),
        ("[a&&b]", "&", "c"),
        (r"\Q(a.\E+", "(a..", "(ab"),
        (r"\x{263A}\h", "☺\t", "☺"),
        (r"a\Z", "a\n", "ab"),
        (r"a\z", "a", "a\n"),
        (r"\v", "\r", " "),
        (r"(?<twice>.)\k<twice>", "xx", "xy"),
        (r"^\p{Lu}[\p{Ll}]", "Éé", "éé"),
        ("a(?i)b", "aB", "AB"),
    ],
)
def test_patterns_follow_perl_regex_semantics(pattern, found_in, not_in):
    assert compile_pattern(pattern).search(found_in)
    assert not compile_pattern(pattern).search(not_in)


def test_matches_very_long_title(spark, tables):
    data_dir = tables(
        window_trees=[{"payload": json.dumps({"window": 1, "name": "ab " * 7_000})}],
        window_rules=[{"title_pattern": r"^(\w|\s)*$", "action": "float"}],
        config_files=[{"kind": "wm", "text": r'for_window [title="^(\w|\s)*$"] float'}],
    )
    for job in (window_rules.match_rules, window_rules.own_rule_matches):
        assert collect_rows(job(spark, data_dir), "action", by="path") == ["float"]


def test_large_batch_is_not_fully_materialized_as_python_objects(spark, monkeypatch):
    udf_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: udf_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    parse_tree_nodes("payload", TreeSpec())
    batch = pa.array(
        json.dumps({"id": n, "nodes": [{"name": "x" * 2000}]}) for n in range(5000)
    )
    tracemalloc.start()
    try:
        nodes = udf_funcs[0](batch)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert [[node["parent_id"] for node in tree] for tree in nodes.to_pylist()] == [
        [None, n] for n in range(5000)
    ]
    assert peak_bytes < batch.nbytes / 5
