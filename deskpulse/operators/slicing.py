"""Split skewed keys that are too large for one task into contiguous slices of roughly equal size.

Slice boundaries (cuts) are randomly sampled rows, so they follow the data distribution. Unlike time
buckets, they can split a burst of rows that share one timestamp. Boundaries only affect
partitioning: no rows are dropped, and any choice of boundaries gives the same results.
"""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_set,
    count,
    get,
    inline,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from deskpulse.sources.storage import cached

log = logging.getLogger(__name__)

# Keys with fewer rows than this session setting are not split.
SLICE_ROWS_SETTING = "spark.deskpulse.sliceRows"
DEFAULT_SLICE_ROWS = 25_000

# Approximate cap on the number of boundaries; slices grow with the input to stay within it. This limits
# the boundary table, and any table with one row per slice, to a few megabytes regardless of input size.
MAX_CUTS = 20_000
_SAMPLES_PER_SLICE = 25

SLICE = "_slice"
IS_SLICED = "_is_cut"
EDGE = "_edge"
CLOSES, OPENS = 0, 1


@dataclass(frozen=True)
class Cuts:
    """Slice boundaries for a DataFrame's skewed keys. ``table`` holds the sorted boundaries of each one."""

    table: DataFrame
    keys: Sequence[str]
    order: Sequence[str]
    most_per_key: int
    has_piles: bool

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], order: Sequence[str]
    ) -> "Cuts | None":
        """Sample boundaries in one pass over the key and order columns. Return None if no key needs splitting."""
        spark = df.sparkSession
        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        stride = min(_SAMPLES_PER_SLICE, slice_rows)
        with cached(
            df.select(*keys, *order).sample(stride / slice_rows, seed=0)
        ) as sample_df:
            n_sampled, max_key_count = (
                sample_df.groupBy(*keys)
                .count()
                .agg(F.sum("count"), F.max("count"))
                .first()
            )
            if not max_key_count or max_key_count <= stride:
                return None
            boundaries_df = (
                sample_df.sample(min(1.0, MAX_CUTS * stride / n_sampled), seed=1)
                .withColumn(
                    "_rank",
                    row_number().over(Window.partitionBy(*keys).orderBy(*order)),
                )
                .where(col("_rank") % stride == 0)
                .groupBy(*keys)
                .agg(
                    sort_array(collect_set(struct(*order))).alias("_cuts"),
                    count("*").alias("_drawn"),
                )
            )
            # Collect to the driver so every plan branch and task retry sees the same boundaries.
            collected = boundaries_df.toArrow()
        counts = [len(positions) for positions in collected["_cuts"]]
        if not counts:
            return None
        log.info(
            "cutting %d long keys of (%s) in %d places",
            len(counts),
            ", ".join(keys),
            sum(counts),
        )
        # A boundary can only be sampled twice if duplicates of a single row fill an entire slice.
        has_heavy_duplicates = sum(counts) < sum(collected["_drawn"].to_pylist())
        return cls(
            spark.createDataFrame(collected, boundaries_df.schema).drop("_drawn"),
            keys,
            order,
            max(counts),
            has_heavy_duplicates,
        )

    def assign(self, df: DataFrame, overlap: bool = False) -> DataFrame:
        """Add each row's ``SLICE`` index and an ``IS_SLICED`` flag that marks rows of skewed keys.

        A boundary row is the last row of its slice. With ``overlap`` it is repeated as the first row
        of the next slice. ``EDGE`` distinguishes the two and is null for all other rows.
        """
        position = struct(*self.order)
        slice_index = col("_n_passed")
        # Boundaries cannot separate identical rows, so deduplicate heavily repeated rows map-side first.
        joined_df = join_per_slice(
            df.distinct() if self.has_piles else df, self.table, self.keys
        )
        joined_df = joined_df.withColumns(
            {IS_SLICED: col("_cuts").isNotNull(), "_n_passed": lit(0)}
        )
        for bit in reversed(range(self.most_per_key.bit_length())):
            candidate_index = slice_index + 2**bit
            is_past_boundary = get("_cuts", candidate_index - 1) < position
            joined_df = joined_df.withColumn(
                "_n_passed",
                when(is_past_boundary, candidate_index).otherwise(slice_index),
            )

        def build_assignment(index: Column, edge: int | None) -> Column:
            return struct(index.alias(SLICE), lit(edge).cast("int").alias(EDGE))

        assignments = array(build_assignment(slice_index, None))
        if overlap:
            boundary_assignments = array(
                build_assignment(slice_index, CLOSES),
                build_assignment(slice_index + 1, OPENS),
            )
            assignments = when(
                get("_cuts", slice_index) == position, boundary_assignments
            ).otherwise(assignments)
        # The slice index must come from a generator even without overlap. Otherwise the optimizer
        # would inline the binary search into an expression that triples in size with every step.
        assigned_df = joined_df.select(*df.columns, IS_SLICED, inline(assignments))
        return assigned_df if overlap else assigned_df.drop(EDGE)


def join_per_slice(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Broadcast and left-join a table bounded by ``MAX_CUTS``. The join is null-safe, like window partitioning."""
    right_keys = {name: f"_their_{name}" for name in join_keys}
    condition = [
        col(left_key).eqNullSafe(col(right_key))
        for left_key, right_key in right_keys.items()
    ]
    joined_df = df.join(
        broadcast(lookup_df.withColumnsRenamed(right_keys)), condition, "left"
    )
    return joined_df.drop(*right_keys.values())
