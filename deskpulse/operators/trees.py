"""Flatten and aggregate hierarchies stored as nested JSON.

Spark has no recursive type, and unnesting one level per pass would parse every byte once per level.
Instead, a small Arrow UDF flattens each document into nodes, and all further work uses those rows.
"""

import json
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, bool_or, col, inline, regexp_replace
from pyspark.sql.pandas.types import from_arrow_type

from deskpulse.functions.deep_json import decode, strict_decoder

# Python objects use several times the memory of Arrow values, so documents are converted in small batches.
_DOCUMENT_BATCH_SIZE = 128

# Columns emitted for every node. ``path`` holds the child indexes from the root, as in "/1/0/2".
_STRUCTURE_COLUMNS = {
    "path": pa.string(),
    "depth": pa.int32(),
    "position": pa.int32(),
    "node_id": pa.int64(),
    "parent_id": pa.int64(),
    "group": pa.string(),
    "is_leaf": pa.bool_(),
}


def _as_integer(value: object, bits: int = 64) -> int | None:
    return (
        value
        if type(value) is int and -(1 << bits - 1) <= value < 1 << bits - 1
        else None
    )


def _as_string(value: object) -> str | None:
    if type(value) is not str:
        return None if value is None else json.dumps(value, separators=(",", ":"))
    # JSON can contain unpaired surrogates, which UTF-8 can't encode.
    return value if value.isascii() else value.encode(errors="replace").decode()


# Arrow type and converter for each attribute type. Integer and boolean attributes are null on a type mismatch.
_ATTRIBUTE_TYPES = {
    "string": (pa.string(), _as_string),
    "bigint": (pa.int64(), _as_integer),
    "int": (pa.int32(), lambda value: _as_integer(value, bits=32)),
    "boolean": (pa.bool_(), lambda value: value if type(value) is bool else None),
}


@dataclass(frozen=True)
class TreeSpec:
    """Parsing options for one type of document.

    ``attributes`` maps column names to a dotted field path and a type (string, bigint, int or
    boolean). ``prune`` maps fields to the value that excludes a node and its subtree. A node whose
    ``type`` is ``group_type`` supplies its ``name`` as the ``group`` of itself and its descendants.
    """

    attributes: Mapping[str, tuple[str, str]] = field(default_factory=dict)
    children: str = "nodes"
    prune: Mapping[str, str] = field(default_factory=dict)
    group_type: str | None = None
    top_group: str = "root"


def parse_tree_nodes(
    document: Column | str, spec: TreeSpec, leaves_only: bool = False
) -> Column:
    """Parse a document into an array of node structs in depth-first preorder.

    The result is null unless the document is one complete JSON object.
    """
    return _apply_document_udf(
        document,
        _node_column_types(spec),
        lambda root: _traverse_tree(root, spec, leaves_only),
    )


def flatten_tree(
    documents: DataFrame, spec: TreeSpec, column: str = "payload"
) -> DataFrame:
    """Return one row per node of every valid document, preserving the other input columns."""
    return _explode_nodes(documents, column, parse_tree_nodes(column, spec))


def sibling_any(
    nodes: DataFrame, keys: Sequence[str], anchor: Column, flag: Column
) -> DataFrame:
    """For each parent of an ``anchor`` node, return whether ``flag`` is true for any of its direct children."""
    parent_path = regexp_replace("path", r"/[0-9]+\z", "").alias("parent_path")
    return (
        nodes.where((col("depth") > 0) & (anchor | flag))
        .groupBy(*keys, parent_path, "parent_id")
        .agg(
            bool_or(anchor).alias("_anchored"),
            bool_or(flag.eqNullSafe(True)).alias("any_flag"),
        )
        .where("_anchored")
        .drop("_anchored")
    )


def aggregate_containers(
    documents: DataFrame,
    spec: TreeSpec,
    column: str = "payload",
    **predicates: Callable[[Mapping[str, object]], object],
) -> DataFrame:
    """Like ``flatten_tree``, but return only non-leaf nodes, each with its ``height`` and a count per named predicate.

    Each predicate receives a node's columns, and its count is the number of matching descendants. Counts
    are accumulated bottom-up while the document is in memory, so each node is evaluated once.
    """
    column_types = _node_column_types(spec)
    zero_totals = (0,) * (len(predicates) + 1)

    def iter_container_rows(root: dict) -> Iterator[tuple]:
        totals_by_depth = {}
        for row in reversed(_traverse_tree(root, spec, leaves_only=False)):
            node = dict(zip(column_types, row))
            height, *descendant_counts = totals_by_depth.pop(
                node["depth"] + 1, zero_totals
            )
            if height:
                yield *row, height, *descendant_counts
            max_height, *sibling_counts = totals_by_depth.get(
                node["depth"], zero_totals
            )
            node_matches = (bool(predicate(node)) for predicate in predicates.values())
            totals_by_depth[node["depth"]] = max(max_height, height + 1), *map(
                sum, zip(descendant_counts, sibling_counts, node_matches)
            )

    containers = _apply_document_udf(
        column,
        column_types | dict.fromkeys(["height", *predicates], pa.int32()),
        iter_container_rows,
    )
    return _explode_nodes(documents, column, containers)


def _node_column_types(spec: TreeSpec) -> dict[str, pa.DataType]:
    return _STRUCTURE_COLUMNS | {
        name: _ATTRIBUTE_TYPES[type_name][0]
        for name, (_, type_name) in spec.attributes.items()
    }


def _apply_document_udf(
    document: Column | str,
    column_types: Mapping[str, pa.DataType],
    extract_rows: Callable[[dict], Iterable[tuple]],
) -> Column:
    result_type = pa.list_(pa.struct(column_types))

    def parse_batch(documents: pa.Array) -> pa.Array:
        decoder = strict_decoder()
        roots = (_parse_object(decoder, document) for document in documents.to_pylist())
        return pa.array(
            [None if root is None else list(extract_rows(root)) for root in roots],
            result_type,
        )

    def parse_documents(documents: pa.Array) -> pa.Array:
        offsets = range(0, len(documents) or 1, _DOCUMENT_BATCH_SIZE)
        return pa.concat_arrays(
            [
                parse_batch(documents.slice(offset, _DOCUMENT_BATCH_SIZE))
                for offset in offsets
            ]
        )

    # Mark the UDF nondeterministic, or Spark would reparse each document for every filter pushed below it.
    return arrow_udf(
        parse_documents, from_arrow_type(result_type)
    ).asNondeterministic()(document)


def _explode_nodes(documents: DataFrame, column: str, nodes: Column) -> DataFrame:
    other_columns = [name for name in documents.columns if name != column]
    return documents.withColumn("_nodes", nodes).select(
        *other_columns, inline("_nodes")
    )


def _parse_object(decoder: json.JSONDecoder, document: str | None) -> dict | None:
    try:
        root = decode(decoder, document or "")
    except ValueError:
        return None
    return root if type(root) is dict else None


def _traverse_tree(root: dict, spec: TreeSpec, leaves_only: bool) -> list[tuple]:
    converters = [
        (path.split("."), _ATTRIBUTE_TYPES[type_name][1])
        for path, type_name in spec.attributes.values()
    ]
    prune_rules = spec.prune.items()
    rows = []
    position = 0
    stack = [(root, "", 0, None, spec.top_group)]
    while stack:
        node, path, depth, parent_id, group = stack.pop()
        if type(node) is not dict or not prune_rules.isdisjoint(node.items()):
            continue
        position += 1
        node_id = _as_integer(node.get("id"))
        if spec.group_type and node.get("type") == spec.group_type:
            group = _as_string(node.get("name"))
        children = node.get(spec.children)
        children = children if type(children) is list else []
        if not (leaves_only and children):
            values = [
                convert(_get_nested_field(node, field_path))
                for field_path, convert in converters
            ]
            rows.append(
                (
                    path,
                    depth,
                    position,
                    node_id,
                    parent_id,
                    group,
                    not children,
                    *values,
                )
            )
        for index in reversed(range(len(children))):
            stack.append(
                (children[index], f"{path}/{index}", depth + 1, node_id, group)
            )
    return rows


def _get_nested_field(value: object, field_path: Sequence[str]) -> object:
    for name in field_path:
        value = value.get(name) if type(value) is dict else None
    return value
