"""As-of (point-in-time) joins."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct, when

from deskpulse.functions.times import is_within_seconds
from deskpulse.operators.timeline import Timeline, max_aggregate
from deskpulse.sources.schemas import EVENT_ORDER


def as_of_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    value_cols: Sequence[str],
    rank: Sequence[str] = EVENT_ORDER,
    max_age_s: int | None = None,
) -> DataFrame:
    """Add ``value_cols`` from ``right`` to each distinct ``left`` row as of its ``ts``, or null if there is no match.

    Each value comes from the ``right`` row with the greatest ``rank`` among those with matching
    join keys, a non-null value and a ``ts`` at or before the left row's. If that match is more
    than ``max_age_s`` seconds old, the value is null.

    Both sides must have ``ts`` and ``seq``. They are unioned into a single timeline, so the
    join never fans out.
    """
    rank_cols = list(dict.fromkeys([*rank, "ts"]))
    candidates = (
        when(
            col(name).isNotNull(), struct(*rank_cols, col(name).alias("_value"))
        ).alias(f"_offer_{name}")
        for name in value_cols
    )
    right_tagged = right.select(
        *join_keys, *EVENT_ORDER, lit(False).alias("_asks"), *candidates
    )
    unioned = left.withColumn("_asks", lit(True)).unionByName(
        right_tagged, allowMissingColumns=True
    )
    filled = Timeline.of(unioned, join_keys, ["ts", "_asks", "seq"]).through(
        **{name: max_aggregate(col(f"_offer_{name}")) for name in value_cols}
    )

    def null_if_stale(name: str) -> Column:
        value = col(f"{name}._value")
        return (
            value
            if max_age_s is None
            else when(is_within_seconds(f"{name}.ts", "ts", max_age_s), value)
        )

    return filled.rows.where("_asks").select(
        *left.columns, *(null_if_stale(name).alias(name) for name in value_cols)
    )
