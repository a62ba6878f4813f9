"""Running totals that are clamped at every step, which window aggregates cannot express.

Each step transforms a level ``x`` to ``clamp(sign * x + shift, floor, ceiling)``. These transforms are closed
under composition, so any sequence of steps reduces to four parameters, independent of the initial level.
This allows slices of a long history to be scanned in parallel, one Arrow batch at a time.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lag, lit, max_by, row_number, struct

from deskpulse.functions.numbers import clamp
from deskpulse.operators.timeline import IS_SLICED, SLICE, Timeline

_TRANSFORM_FIELDS = ("sign", "shift", "floor", "ceiling")


@dataclass(frozen=True)
class SaturatingCounter:
    """An integer counter clamped to ``lo..hi`` and incremented by each row's ``delta``. Null deltas are ignored.

    When ``flips`` is true, the level ``x`` is first inverted to ``lo + hi - x``, which toggles a 0/1 counter.
    """

    initial: int
    lo: int
    hi: int
    delta: Column
    flips: Column | bool = False

    def __post_init__(self) -> None:
        if not self.lo <= self.initial <= self.hi:
            raise ValueError(
                f"the initial level {self.initial} is outside {self.lo}..{self.hi}"
            )


def with_capped_running_total(
    timeline: Timeline, initial: int, lo: int, hi: int, **deltas: Column
) -> Timeline:
    """Add a clamped running total, including the current row, for each named column of integer deltas.

    Every key starts at ``initial``. The total is clamped to ``lo..hi`` after each step, so with ``hi=100``,
    three increments and one decrement from 99 end at 99. Null deltas are ignored.
    """
    return with_saturating_counters(
        timeline,
        **{
            name: SaturatingCounter(initial, lo, hi, delta)
            for name, delta in deltas.items()
        },
    )


def with_saturating_counters(
    timeline: Timeline, **levels: SaturatingCounter
) -> Timeline:
    """Add each named counter's level after every row, computing all counters in the same scan."""
    timeline = timeline.without_copies()
    transforms = {}
    for name, counter in levels.items():
        flips = lit(counter.flips).eqNullSafe(True).cast("int")
        shift = coalesce(counter.delta, lit(0)) + flips * (counter.lo + counter.hi)
        params = (1 - 2 * flips, shift, lit(counter.lo), lit(counter.hi))
        transforms |= {
            col: param.cast("bigint")
            for col, param in zip(_map_column_names(name), params)
        }
    steps = timeline.with_columns(**transforms)
    scanned = replace(
        timeline,
        frame=_compose_in_order(
            steps.frame, timeline.groups, timeline.order, list(levels)
        ),
    )

    starts = {name: lit(counter.initial) for name, counter in levels.items()}
    if timeline.sliced:
        scanned = scanned.attach(
            _get_slice_initial_levels(steps.where(IS_SLICED), starts)
        )
        starts = {
            name: coalesce(f"_start_{name}", initial)
            for name, initial in starts.items()
        }
    with_levels = scanned.frame.withColumns(
        {name: _apply_clamp_map(name, start) for name, start in starts.items()}
    )
    return replace(
        timeline,
        frame=with_levels.drop(*transforms, *(f"_start_{name}" for name in levels)),
    )


def _get_slice_initial_levels(
    sliced: Timeline, starts: Mapping[str, Column]
) -> DataFrame:
    """Compute the initial levels for each slice of a hot key by running the same scan with one step per slice."""
    sort_key = struct(*sliced.order)
    names = list(starts)
    slice_transforms = (
        _compose_in_order(sliced.frame, sliced.groups, sliced.order, names)
        .groupBy(*sliced.groups)
        .agg(
            *(
                max_by(col, sort_key).alias(col)
                for name in names
                for col in _map_column_names(name)
            )
        )
    )
    window = Window.partitionBy(*sliced.keys).orderBy(SLICE)
    return _compose_in_order(slice_transforms, sliced.keys, [SLICE], names).select(
        *sliced.groups,
        *(
            lag(_apply_clamp_map(name, start)).over(window).alias(f"_start_{name}")
            for name, start in starts.items()
        ),
    )


def _map_column_names(name: str) -> list[str]:
    return [f"_{field}_{name}" for field in _TRANSFORM_FIELDS]


def _apply_clamp_map(name: str, level: Column) -> Column:
    sign, shift, floor, ceiling = map(F.col, _map_column_names(name))
    return clamp(sign * level + shift, floor, ceiling)


def _compose_in_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], names: Sequence[str]
) -> DataFrame:
    """Replace each row's transforms with their cumulative composition within the group, including that row."""

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        carry = {
            name: np.zeros((len(_TRANSFORM_FIELDS), 1), dtype=np.int64)
            for name in names
        }
        for batch in batches:
            n_preceding = np.concatenate([[0], batch["_n_earlier"].to_numpy()])
            columns = dict(zip(batch.schema.names, batch.columns))
            for name in names:
                transforms = np.stack(
                    [batch[col].to_numpy() for col in _map_column_names(name)]
                )
                composed = _compose_prefixes(
                    np.hstack([carry[name], transforms]), n_preceding
                )
                carry[name] = composed[:, -1:]
                columns.update(
                    zip(_map_column_names(name), map(pa.array, composed[:, 1:]))
                )
            yield pa.RecordBatch.from_arrays(
                list(columns.values()), schema=batch.schema
            )

    # The scan relies on the window leaving each group contiguous and sorted.
    numbered = df.withColumn(
        "_n_earlier",
        row_number().over(Window.partitionBy(*keys).orderBy(*order_by)) - 1,
    ).sortWithinPartitions(*keys, *order_by)
    return numbered.mapInArrow(scan_batches, numbered.schema).drop("_n_earlier")


def _compose_prefixes(transforms: np.ndarray, n_preceding: np.ndarray) -> np.ndarray:
    """Compose each column of ``transforms`` with the previous ``n_preceding`` using a stride-doubling prefix scan."""
    n_preceding = np.minimum(n_preceding, np.arange(len(n_preceding)))
    stride = 1
    while (indices := np.flatnonzero(n_preceding >= stride)).size:
        sign, shift, floor, ceiling = transforms[:, indices]
        composed = transforms[:, indices - stride] * sign
        composed[1:] += shift
        composed[2:] = np.clip(
            [composed[2:].min(axis=0), composed[2:].max(axis=0)], floor, ceiling
        )
        transforms[:, indices] = composed
        stride *= 2
    return transforms
