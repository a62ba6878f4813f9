"""Resolve variables that reference other variables."""

import re
from collections.abc import Sequence
from contextlib import suppress
from graphlib import CycleError, TopologicalSorter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    length,
    map_from_entries,
    regexp_extract,
    split,
    struct,
    substr,
    transform,
    try_element_at,
)
from pyspark.sql.pandas.types import from_arrow_type

_VARIABLE_PATTERN = re.compile(r"\$([A-Za-z0-9_]+)")
_EXPANSIONS_TYPE = pa.list_(
    pa.struct(
        {
            "name": pa.string(),
            "raw_value": pa.string(),
            "resolved": pa.string(),
            "depth": pa.int32(),
        }
    )
)


def resolve_variables(definitions: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Expand each ``raw_value`` using the other definitions in its ``scope``, where ``name`` must be unique.

    ``depth`` is the length of a variable's longest dependency chain. A variable that depends on a cycle
    is marked ``circular``, with null ``resolved`` and ``depth``. Undefined references are left unchanged.

    A scope is one file, so its definitions fit in a single row. Expanding them there takes one pass,
    whereas a self-join would need a shuffle for every level.
    """

    def expand_scopes(scopes: pa.Array) -> pa.Array:
        return pa.array(
            [_expand_definitions(dict(entries)) for entries in scopes.to_pylist()],
            _EXPANSIONS_TYPE,
        )

    expand_udf = arrow_udf(expand_scopes, from_arrow_type(_EXPANSIONS_TYPE))
    scopes_df = definitions.groupBy(*scope).agg(
        map_from_entries(collect_list(struct("name", "raw_value"))).alias(
            "_definitions"
        )
    )
    return scopes_df.select(*scope, inline(expand_udf("_definitions"))).select(
        *scope,
        "name",
        "raw_value",
        "resolved",
        col("depth").isNull().alias("circular"),
        "depth",
    )


def substitute_variables(text: Column | str, values: Column | str) -> Column:
    """Substitute variable references from the ``values`` map, non-recursively. Undefined ones are left unchanged."""

    def substitute_segment(segment: Column) -> Column:
        name = regexp_extract(segment, rf"\A{_VARIABLE_PATTERN.pattern}", 1)
        return coalesce(
            concat(try_element_at(values, name), substr(segment, length(name) + 2)),
            segment,
        )

    return array_join(transform(split(text, r"(?=\$)"), substitute_segment), "")


def _expand_definitions(raw_values: dict[str, str]) -> list[tuple]:
    dependencies = {
        name: raw_values.keys() & _VARIABLE_PATTERN.findall(text)
        for name, text in raw_values.items()
    }
    sorter = TopologicalSorter(dependencies)
    # After raising CycleError, the sorter still returns every variable that isn't blocked by a cycle.
    with suppress(CycleError):
        sorter.prepare()
    resolved, depths = {}, {}
    while ready := sorter.get_ready():
        for name in ready:
            resolved[name] = _VARIABLE_PATTERN.sub(
                lambda match: resolved.get(match[1], match[0]), raw_values[name]
            )
            depths[name] = max(
                (depths[dependency] + 1 for dependency in dependencies[name]), default=0
            )
        sorter.done(*ready)
    return [
        (name, text, resolved.get(name), depths.get(name))
        for name, text in raw_values.items()
    ]
