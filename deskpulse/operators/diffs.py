"""Derive change events from consecutive snapshots."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_except,
    col,
    explode,
    map_from_arrays,
    map_zip_with,
    struct,
    when,
)


def diff_entries(
    df: DataFrame, keep: Sequence[str], old: Column, new: Column
) -> DataFrame:
    """Return one row per ``key`` that differs between two snapshots, passing through the ``keep`` columns.

    A snapshot is an array of ``(key, value)`` structs with unique keys. The result contains ``old``
    and ``new`` structs, each null if the key is missing from that snapshot. Unchanged entries are
    removed from the arrays first, so only changes are exploded.
    """
    changes = df.select(
        *keep,
        array_except(old, new).alias("_old"),
        array_except(new, old).alias("_new"),
    )

    def index_by_key(entries_col: str) -> Column:
        return map_from_arrays(col(f"{entries_col}.key"), entries_col)

    paired = map_zip_with(
        index_by_key("_old"),
        index_by_key("_new"),
        lambda _, v1, v2: struct(v1.alias("old"), v2.alias("new")),
    )
    return changes.select(*keep, explode(paired).alias("key", "_pair")).select(
        *keep, "key", "_pair.*"
    )


def change_type(added: str, removed: str, changed: str) -> Column:
    """Classify a ``diff_entries`` row using the given ``added``, ``removed`` and ``changed`` labels."""
    return (
        when(col("old").isNull(), added)
        .when(col("new").isNull(), removed)
        .otherwise(changed)
    )
