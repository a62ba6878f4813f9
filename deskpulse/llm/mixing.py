"""Mix sources to target sizes, where a document may belong to several sources."""

import json
import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    greatest,
    lit,
    pmod,
    sequence,
    shiftright,
    struct,
    to_json,
    transform,
    xxhash64,
)

from deskpulse.llm.flow import Pattern, Source, solve_min_cost_flow
from deskpulse.sources.storage import materialize

# The flow is solved on the driver, with one node per pattern.
MAX_PATTERNS = 200_000

_ROUTE_SCHEMA = pa.schema(
    {
        "pattern": pa.string(),
        "pattern_size": pa.int64(),
        "to": pa.list_(pa.string()),
        "ends": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class SourcePool:
    """Documents with their sizes aggregated by pattern, which is the set of sources that a document belongs to.

    Each pattern's documents are ordered by a seeded hash and split into about sqrt(row count) buckets,
    so that no single task has to compute the running total of a large source.
    """

    placed: DataFrame
    buckets: DataFrame
    pattern_sizes: dict[str, int]

    @classmethod
    def of(
        cls, docs: DataFrame, sources: Column, size: Column, seed: int = 0
    ) -> "SourcePool":
        """Build the pool eagerly, given an array of source names and a size for each document.

        A null name is treated as a regular source. A document with a null or empty array belongs to no source, and
        a null or negative size counts as zero. Duplicate rows and rows without an id count as separate documents.
        Raises ``ValueError`` if there are more than ``MAX_PATTERNS`` patterns.
        """
        sized = docs.select(
            struct("*").alias("document"),
            coalesce(to_json(array_sort(array_distinct(sources))), lit("[]")).alias(
                "pattern"
            ),
            greatest(size.cast("bigint"), lit(0)).alias("size"),
        )
        hashed = sized.withColumn(
            "draw", xxhash64(lit(seed), "document.doc_id", "size")
        )
        bucketed = hashed.withColumn(
            "bucket", pmod("draw", lit(math.isqrt(docs.count()) + 1))
        )
        buckets = materialize(
            bucketed.groupBy("pattern", "bucket").agg(F.sum("size").alias("size"))
        )
        patterns = (
            buckets.groupBy("pattern")
            .agg(F.sum("size"))
            .orderBy("pattern")
            .limit(MAX_PATTERNS + 1)
            .collect()
        )
        if len(patterns) > MAX_PATTERNS:
            raise ValueError(
                f"the documents have more than {MAX_PATTERNS} different sets of sources"
            )
        return cls(bucketed, buckets, dict(patterns))

    @property
    def source_sizes(self) -> dict[Source, int]:
        """The total size of each source. A document counts in full for every source that it belongs to."""
        sizes = Counter()
        for pattern, size in self.pattern_sizes.items():
            sizes.update(dict.fromkeys(_parse_pattern(pattern), size))
        return dict(sizes)

    def mix(self, targets: Mapping[Source, float], max_repeats: int) -> DataFrame:
        """Sample documents to meet each source's target, repeating them as little and as evenly as possible.

        A min-cost flow routes each pattern's tokens to its sources. The sources then get consecutive ranges of
        the pattern's ordered tokens, wrapping around if needed, and each document is assigned to the range that
        contains its midpoint. Each range boundary is therefore off by at most half a document.

        Returns every row with ``size``, ``taken_for`` (one source per sampled copy) and ``copies``, which
        replace any existing columns with those names. A document of size zero is never sampled.
        """
        if max_repeats < 1:
            raise ValueError("documents must be allowed at least once")
        preceding_rows = Window.rowsBetween(Window.unboundedPreceding, -1)

        def sum_preceding_sizes(order_col: str, *keys: str) -> Column:
            return coalesce(
                F.sum("size").over(
                    preceding_rows.partitionBy(*keys).orderBy(order_col)
                ),
                lit(0),
            )

        offsets = self.buckets.select(
            "pattern", "bucket", sum_preceding_sizes("bucket", "pattern").alias("start")
        )
        midpoint = (
            col("start")
            + sum_preceding_sizes("draw", "pattern", "bucket")
            + shiftright("size", 1)
        )
        with_midpoints = self.placed.join(offsets, ["pattern", "bucket"]).withColumn(
            "middle", midpoint
        )

        passes = sequence(lit(0), lit(max_repeats - 1))
        positions = transform(
            passes, lambda pass_index: col("middle") + pass_index * col("pattern_size")
        )
        range_ids = transform(
            positions,
            lambda position: F.size(F.filter("ends", lambda end: end <= position)),
        )
        sampled_range_ids = F.filter(
            range_ids, lambda range_id: (range_id < F.size("ends")) & (col("size") > 0)
        )
        routed = with_midpoints.join(
            broadcast(self._routes(targets, max_repeats)), "pattern"
        ).withColumn(
            "taken_for",
            transform(sampled_range_ids, lambda range_id: get("to", range_id)),
        )
        new_cols = {
            "size": col("size"),
            "taken_for": col("taken_for"),
            "copies": F.size("taken_for"),
        }
        input_names = self.placed.schema["document"].dataType.names
        passthrough_cols = {
            name: col("document")[name]
            for name in input_names
            if name.lower() not in new_cols
        }
        return routed.select(
            *(
                column.alias(name)
                for name, column in (passthrough_cols | new_cols).items()
            )
        )

    def _routes(self, targets: Mapping[Source, float], max_repeats: int) -> DataFrame:
        """Build the routing table: the sources that each pattern supplies and the end offsets of their ranges."""
        sizes = {
            _parse_pattern(pattern): size
            for pattern, size in self.pattern_sizes.items()
        }
        flows = solve_min_cost_flow(
            sizes,
            {source: round(target) for source, target in targets.items()},
            max_repeats,
        )
        routes = {
            "pattern": list(self.pattern_sizes),
            "pattern_size": list(self.pattern_sizes.values()),
            "to": [list(flow) for flow in flows.values()],
            "ends": [list(accumulate(flow.values())) for flow in flows.values()],
        }
        return self.placed.sparkSession.createDataFrame(pa.table(routes, _ROUTE_SCHEMA))


def explode_repeats(mixed: DataFrame) -> DataFrame:
    """Explode the mix into one row per sampled copy of a document, with its source in ``taken_for``."""
    return mixed.withColumn("taken_for", explode("taken_for"))


def _parse_pattern(pattern: str) -> Pattern:
    return tuple(json.loads(pattern))
