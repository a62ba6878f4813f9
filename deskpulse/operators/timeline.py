"""Per-key window operations that stay parallel under data skew.

A window partitioned by host sends all of a host's rows to one task, and one test bench can produce
more rows than thousands of desktops. A ``Timeline`` splits skewed keys into slices and evaluates its
windows per slice. Adjacent slices overlap by one row, which is enough for lag and lead. Running
aggregates are merged with a summary that has one row per slice. If no key is skewed, this reduces
to a plain window. Either way the rows are shuffled once.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    desc,
    greatest,
    lag,
    last,
    lead,
    least,
    max_by,
    min_by,
    struct,
    when,
)

from deskpulse.operators.slicing import (
    CLOSES,
    EDGE,
    IS_SLICED,
    OPENS,
    SLICE,
    Cuts,
    join_per_slice,
)


@dataclass(frozen=True)
class MergeableAggregate:
    """An aggregate that can be computed from partial results. Nulls are ignored; empty input yields null.

    ``running`` aggregates over a window frame, and ``merge`` combines two partial results, the one nearer
    to the current row first. The flags indicate whether the aggregate is sensitive to order or to duplicates.
    """

    value: Column
    running: Callable[[Column], Column]
    merge: Callable[[Column, Column], Column]
    order_matters: bool = False
    copies_matter: bool = False


def nearest(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the nearest non-null value."""
    return MergeableAggregate(
        value,
        lambda column: last(column, ignorenulls=True),
        coalesce,
        order_matters=True,
    )


def max_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the maximum value."""
    return MergeableAggregate(value, F.max, greatest)


def min_aggregate(value: Column) -> MergeableAggregate:
    """Build an aggregate that returns the minimum value."""
    return MergeableAggregate(value, F.min, least)


def total(value: Column) -> MergeableAggregate:
    """Build an aggregate that sums the values."""
    return MergeableAggregate(
        value,
        F.sum,
        lambda left, right: coalesce(left + right, left, right),
        copies_matter=True,
    )


@dataclass(frozen=True)
class Timeline:
    """Rows ordered within each key. Create one with a class method and read the result from ``rows``.

    Rows with the same key and order values are treated as duplicates and count once. Creating a
    timeline scans the input once to estimate key sizes, so materialize input that is expensive to
    compute or nondeterministic.
    """

    frame: DataFrame
    keys: tuple[str, ...]
    order: tuple[str, ...]
    sliced: bool
    has_copies: bool = True

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> "Timeline":
        """Create a timeline partitioned by ``keys`` and sorted by ``order``."""
        return cls._arrange(df, keys, order, overlap=False)

    @classmethod
    def with_previous(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
    ) -> "Timeline":
        """Create a timeline with a ``previous`` struct: the preceding row's ``order`` and ``columns``, or null."""
        return cls._arrange(df, keys, order, overlap=True)._with_neighbor(
            "previous", lag, columns, OPENS
        )

    @classmethod
    def with_next(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], *columns: str
    ) -> "Timeline":
        """Create a timeline with a ``next`` struct: the following row's ``order`` and ``columns``, or null."""
        return cls._arrange(df, keys, order, overlap=True)._with_neighbor(
            "next", lead, columns, CLOSES
        )

    @property
    def rows(self) -> DataFrame:
        """The deduplicated rows with all columns added so far."""
        return self.without_copies().frame.drop(SLICE, IS_SLICED)

    @property
    def groups(self) -> tuple[str, ...]:
        """The columns that identify a window partition small enough for one task."""
        return (*self.keys, IS_SLICED, SLICE) if self.sliced else self.keys

    def with_columns(self, **columns: Column) -> "Timeline":
        """Add or replace columns other than the key and order columns."""
        return replace(self, frame=self.frame.withColumns(columns))

    def where(self, condition: Column | str) -> "Timeline":
        """Filter the rows. Later steps see only the matching rows."""
        return replace(self, frame=self.frame.where(condition))

    def before(self, **aggregates: MergeableAggregate) -> "Timeline":
        """Add running aggregates over the key's preceding rows."""
        return self._fold(aggregates, backwards=False, last_row=-1)

    def through(self, **aggregates: MergeableAggregate) -> "Timeline":
        """Add running aggregates over the key's preceding rows and the current row."""
        return self._fold(aggregates, backwards=False, last_row=Window.currentRow)

    def after(self, **aggregates: MergeableAggregate) -> "Timeline":
        """Add running aggregates over the key's following rows."""
        return self._fold(aggregates, backwards=True, last_row=-1)

    def without_copies(self) -> "Timeline":
        """Deduplicate at this step. Duplicates are adjacent after sorting, so no extra shuffle is needed."""
        if not self.has_copies:
            return self
        deduplicated_df = self.with_columns(_is_copy=self._is_copy()).frame.where(
            ~col("_is_copy")
        )
        return replace(self, frame=deduplicated_df.drop("_is_copy"), has_copies=False)

    def attach(self, per_slice_df: DataFrame) -> "Timeline":
        """Left-join a table with one row per slice of the sliced keys. Its columns are null for other keys."""
        return replace(
            self, frame=join_per_slice(self.frame, per_slice_df, self.groups)
        )

    @classmethod
    def _arrange(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str], overlap: bool
    ) -> "Timeline":
        boundaries = Cuts.find(df, keys, order)
        return cls(
            boundaries.assign(df, overlap) if boundaries else df,
            tuple(keys),
            tuple(order),
            bool(boundaries),
        )

    def _window(self, backwards: bool = False) -> WindowSpec:
        return Window.partitionBy(*self.groups).orderBy(
            *map(desc if backwards else asc, self.order)
        )

    def _is_copy(self) -> Column:
        position = struct(*self.order)
        return position.eqNullSafe(lag(position).over(self._window()))

    def _with_neighbor(
        self,
        name: str,
        offset_fn: Callable[[Column], Column],
        columns: Sequence[str],
        edge_to_drop: int,
    ) -> "Timeline":
        paired_df = self.frame.withColumn(
            name, offset_fn(struct(*self.order, *columns)).over(self._window())
        )
        is_duplicate = struct(*self.order) == struct(
            *(f"{name}.{column}" for column in self.order)
        )
        deduplicated_df = paired_df.where(col(name).isNull() | ~is_duplicate)
        if self.sliced:
            # Boundary rows appear twice. Drop the one with no neighbor in its slice; it only served as lag/lead input.
            deduplicated_df = deduplicated_df.where(
                ~col(EDGE).eqNullSafe(edge_to_drop)
            ).drop(EDGE)
        return replace(self, frame=deduplicated_df, has_copies=False)

    def _fold(
        self, aggregates: dict[str, MergeableAggregate], backwards: bool, last_row: int
    ) -> "Timeline":
        # Defer deduplication if duplicates can't affect their first occurrence, so the summary can use unshuffled rows.
        deduplicate_first = backwards or any(
            agg.copies_matter for agg in aggregates.values()
        )
        source = self.without_copies() if deduplicate_first else self
        # Reverse the sort to aggregate following rows: Spark recomputes a shrinking frame for every row.
        window = self._window(backwards).rowsBetween(
            Window.unboundedPreceding, last_row
        )
        partial_columns = {
            name: agg.running(agg.value).over(window)
            for name, agg in aggregates.items()
        }
        partial_timeline = source.with_columns(**partial_columns).without_copies()
        if not self.sliced:
            return partial_timeline
        merged_df = partial_timeline.attach(
            source._carries(aggregates, backwards)
        ).frame.withColumns(
            {
                name: agg.merge(col(name), col(f"_carried_{name}"))
                for name, agg in aggregates.items()
            }
        )
        return replace(
            partial_timeline,
            frame=merged_df.drop(*(f"_carried_{name}" for name in aggregates)),
        )

    def _carries(
        self, aggregates: dict[str, MergeableAggregate], backwards: bool
    ) -> DataFrame:
        """For each slice of a sliced key, aggregate all preceding slices (following slices if ``backwards``)."""

        def aggregate_slice(agg: MergeableAggregate) -> Column:
            if not agg.order_matters:
                return agg.running(agg.value)
            position = when(agg.value.isNotNull(), struct(*self.order))
            return (min_by if backwards else max_by)(agg.value, position)

        slices = self.frame.where(IS_SLICED).groupBy(*self.groups)
        preceding_window = (
            Window.partitionBy(*self.keys)
            .orderBy(desc(SLICE) if backwards else asc(SLICE))
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return slices.agg(
            *(aggregate_slice(agg).alias(name) for name, agg in aggregates.items())
        ).select(
            *self.groups,
            *(
                agg.running(col(name)).over(preceding_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
