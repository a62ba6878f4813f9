"""Trailing time-window aggregates whose cost is independent of the number of rows per window.

A sliding range frame re-aggregates its rows at every step, and an interval join emits every
pair, so both are quadratic for a host that polls frequently. This module buckets time into blocks
of the window length. Each window then consists of the tail of one block and the head of the next,
both of which are running aggregates (van Herk 1992; Gil and Werman 1993).
"""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, lit, pmod, unix_micros, when

from deskpulse.functions.times import MICROS
from deskpulse.operators.timeline import MergeableAggregate, Timeline

# At equal offsets, samples sort before the query row (_ASKS), so a window includes its end but not its start.
_TAIL, _HEAD, _ASKS = 0, 1, 2


def add_trailing_aggregates(
    df: DataFrame,
    samples: DataFrame | None,
    keys: Sequence[str],
    span_s: int,
    include_start: bool = False,
    **aggregates: MergeableAggregate,
) -> DataFrame:
    """For each distinct row, add aggregates over its key's samples in the ``span_s`` seconds up to its ``ts``.

    Samples at the row's own ``ts`` are included; those exactly ``span_s`` earlier only with
    ``include_start``. Both inputs need ``ts`` and ``seq``, and duplicates count once. Aggregates must be
    order-independent. If ``samples`` is None, ``df`` supplies the samples and one scan serves both sides.
    """
    span_us = span_s * MICROS + int(include_start)

    def build_role_aggregates(role: int, prefix: str) -> dict[str, MergeableAggregate]:
        return {
            prefix
            + name: replace(agg, value=when(col("_role") == role, col(f"_{name}")))
            for name, agg in aggregates.items()
        }

    values = [agg.value.alias(f"_{name}") for name, agg in aggregates.items()]
    if samples is None:
        tagged_df = df.select(
            "*", *values, explode(lit([_TAIL, _HEAD, _ASKS])).alias("_role")
        )
    else:
        tagged_samples_df = samples.select(
            *keys, "ts", "seq", *values, explode(lit([_TAIL, _HEAD])).alias("_role")
        )
        tagged_df = df.withColumn("_role", lit(_ASKS)).unionByName(
            tagged_samples_df, allowMissingColumns=True
        )
    # Each sample contributes to the head aggregate in its own block and the tail aggregate used by the next block.
    time_us = unix_micros("ts") + when(col("_role") == _TAIL, span_us).otherwise(0)
    offset = pmod(time_us, lit(span_us))
    bucketed_df = tagged_df.withColumns({"_block": time_us - offset, "_offset": offset})
    aggregated_df = (
        Timeline.of(bucketed_df, [*keys, "_block"], ["_offset", "_role", "seq"])
        .before(**build_role_aggregates(_HEAD, "_head_"))
        .where(col("_role") != _HEAD)
        .after(**build_role_aggregates(_TAIL, "_tail_"))
        .rows.where(col("_role") == _ASKS)
    )
    result_columns = (
        agg.merge(col(f"_head_{name}"), col(f"_tail_{name}")).alias(name)
        for name, agg in aggregates.items()
    )
    return aggregated_df.select(*df.columns, *result_columns)
