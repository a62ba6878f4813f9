"""Approximate maximum inner product search using query-aware LSH with collision counting (Huang et al., 2015)."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    exists,
    explode,
    forall,
    lit,
    pmod,
    row_number,
    sequence,
    size,
)

from deskpulse.functions.numbers import is_finite
from deskpulse.sources.storage import materialize

SHARD_SIZE = 16_384

# Vectors are mapped onto the unit sphere, so no distance exceeds its diameter.
_LEAST_RADIUS, _DIAMETER = 1 / 64, 2.0
# Searches start just below the median top-k radius of this many probe vectors from the shard.
_RADIUS_PROBES = 9
# Half-width of the window around the query, as a multiple of the search radius.
_WINDOW_RADII = 1.2
_THRESHOLD_TRIALS = 2000
# Windows cover whole pages of a sorted array. Page numbers must fit in a byte.
_PAGES = 255
# Reading one entry of a sorted array costs about this many page number comparisons.
_COMPARISONS_PER_ENTRY = 20


class CollisionIndex:
    """An LSH index of vectors sorted by their projections onto random lines.

    An extra coordinate gives all vectors the same norm, so that a larger inner product means a smaller
    distance. A vector collides with a query on a line if its projection lies in a window centered on the query's.
    Widening the windows replaces rehashing with larger buckets (virtual rehashing).
    """

    def __init__(
        self,
        ids: np.ndarray,
        vectors: np.ndarray,
        n_lines: int,
        miss_rate: float,
        seed: int,
    ):
        self.ids, self.vectors = ids, vectors
        norms = np.hypot.reduce(vectors, axis=1, initial=0)
        self.longest = norms.max()
        augmented = np.column_stack(
            [vectors / self.longest, np.sqrt(1 - (norms / self.longest) ** 2)]
        )
        rng = np.random.default_rng(seed)
        dim = augmented.shape[1]
        # Orthogonal projections separate near and far vectors better than independent ones do.
        shape = (dim, min(dim, n_lines))
        n_bases = math.ceil(n_lines / dim)
        bases = [np.linalg.qr(rng.standard_normal(shape))[0] for _ in range(n_bases)]
        self.lines = np.hstack(bases)[:, :n_lines] * math.sqrt(dim)

        # Shift each line's projections into a disjoint range, so that one binary search serves all lines.
        self.shifts = (
            np.arange(n_lines) * 2 * (math.sqrt(dim) + _WINDOW_RADII * _DIAMETER + 1)
        )
        projected = (augmented @ self.lines + self.shifts).T
        self.sorted_members = np.argsort(projected, axis=1)
        self.page_size = math.ceil(len(ids) / _PAGES)
        self.page_values = np.take_along_axis(
            projected, self.sorted_members[:, :: self.page_size], axis=1
        )
        self.page_of = np.empty(projected.shape, np.uint8)
        np.put_along_axis(
            self.page_of,
            self.sorted_members,
            np.arange(len(ids)) // self.page_size,
            axis=1,
        )

        # Estimate the collision count that a vector one radius away reaches with probability 1 - ``miss_rate``.
        directions = rng.standard_normal((_THRESHOLD_TRIALS, dim))
        projected_distances = np.abs(directions @ self.lines) / np.linalg.norm(
            directions, axis=1, keepdims=True
        )
        self.threshold = np.quantile(
            (projected_distances <= _WINDOW_RADII).sum(axis=1),
            miss_rate,
            method="lower",
        )

    def first_radius(self, k: int) -> float:
        """Estimate an initial radius that lets most searches skip the iterations that would find nothing."""
        probes = self.vectors[:: math.ceil(len(self.ids) / _RADIUS_PROBES)]
        distances = [
            self._distance(probe, np.sort(self.vectors @ probe)[-k:][0])
            for probe in probes
        ]
        return max(_LEAST_RADIUS, 0.9 * np.median(distances))

    def search(
        self, query: np.ndarray, query_id: int, k: int, radius: float = _LEAST_RADIUS
    ) -> tuple[np.ndarray, np.ndarray, int]:
        """Return the ids and exact scores of the top ``k`` candidates, and the number of vectors verified.

        The radius doubles until the ``k``-th best candidate lies within it.
        """
        centers = query / math.hypot(*query) @ self.lines[:-1] + self.shifts
        windows = np.tile(self._windows(centers, 0)[0], (2, 1))
        collisions = np.zeros(len(self.ids), np.int64)
        unverified = self.ids != query_id
        ids = self.ids[:0]
        scores = np.zeros(0)
        n_verified = 0
        while True:
            prev_windows = windows
            windows = self._windows(centers, radius)
            collisions = self._recount(collisions, prev_windows, windows)
            candidates = np.flatnonzero(
                unverified
                & (collisions >= (self.threshold if radius < _DIAMETER else 0))
            )
            unverified[candidates] = False
            n_verified += len(candidates)
            ids = np.concatenate([ids, self.ids[candidates]])
            # Sum row by row so that equal vectors get equal scores, which a matrix product doesn't guarantee.
            scores = np.concatenate(
                [scores, (self.vectors.take(candidates, axis=0) * query).sum(axis=1)]
            )
            top_k = (
                np.flatnonzero(scores >= np.partition(scores, -k)[-k])
                if len(ids) > k
                else np.arange(len(ids))
            )
            top_k = top_k[np.lexsort((ids[top_k], -scores[top_k]))[:k]]
            ids, scores = ids[top_k], scores[top_k]

            kth_distance = (
                self._distance(query, scores[-1]) if len(ids) == k else math.inf
            )
            if kth_distance <= radius or radius >= _DIAMETER:
                return ids, scores, n_verified
            radius = min(2 * radius, kth_distance, _DIAMETER)

    def _distance(self, query: np.ndarray, score: float) -> float:
        """Convert an inner product score to the Euclidean distance from the query on the unit sphere."""
        return math.sqrt(max(0, 2 - 2 * score / math.hypot(*query) / self.longest))

    def _windows(self, centers: np.ndarray, radius: float) -> np.ndarray:
        """Return the window's start page (inclusive) and end page (exclusive) on each line."""
        values = self.page_values.ravel()
        half_width = _WINDOW_RADII * radius
        bounds = [
            np.searchsorted(values, centers - half_width) - 1,
            np.searchsorted(values, centers + half_width),
        ]
        return np.maximum(
            bounds - np.arange(0, len(values), self.page_values.shape[1]), 0
        )

    def _recount(
        self, collisions: np.ndarray, prev_windows: np.ndarray, windows: np.ndarray
    ) -> np.ndarray:
        """Update collision counts incrementally, or recompute them from the page numbers if that is faster."""
        if (
            np.abs(windows - prev_windows).sum() * _COMPARISONS_PER_ENTRY
            > self.page_values.size
        ):
            start_pages, end_pages = windows.astype(np.uint8)[:, :, None]
            in_window = self.page_of - start_pages < end_pages - start_pages
            return in_window.view(np.uint8).sum(
                axis=0, dtype=np.min_scalar_type(len(start_pages))
            )
        bounds = np.vstack([prev_windows, windows]).T * self.page_size
        new_members = [
            members[added_range]
            for members, (prev_start, prev_end, start, end) in zip(
                self.sorted_members, bounds.tolist()
            )
            for added_range in (slice(start, prev_start), slice(prev_end, end))
        ]
        return collisions + np.bincount(
            np.concatenate(new_members), minlength=len(collisions)
        )


def find_nearest_neighbors(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 20,
    n_lines: int = 128,
    miss_rate: float = 0.05,
    seed: int = 0,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Find each query's approximate top ``k`` vectors by inner product, excluding the vector with the query's id.

    Both inputs have ``vec_id`` and ``embedding``. Returns ``query_id``, ``rank``, ``vec_id`` and the exact
    ``score``; ties go to the smaller id. A true neighbor is missed with probability at most ``miss_rate``.
    Each vector is indexed in one shard. Query blocks are replicated to every shard, and neither side is broadcast.

    Rows are dropped if the id is null, or if the vector is null, all zeros, or contains a null or non-finite value.
    Rows are deduplicated by id, keeping the smallest vector. Only vectors of the same dimension are compared.
    """
    if k < 1:
        raise ValueError("at least one neighbour must be asked for")
    vectors = materialize(_clean_vectors(vectors))
    queries = materialize(_clean_vectors(queries))
    n_shards = max(1, math.ceil(vectors.count() / shard_size))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    n_blocks = max(
        math.ceil(queries.count() / shard_size), math.ceil(parallelism / n_shards)
    )

    def partition_and_replicate(
        df: DataFrame, hash_col: str, n_buckets: int, replica_col: str, n_replicas: int
    ):
        bucketed = df.withColumns(
            {
                hash_col: pmod(F.hash("vec_id"), lit(n_buckets)),
                "width": size("embedding"),
            }
        )
        replicated = bucketed.withColumn(
            replica_col, explode(sequence(lit(0), lit(n_replicas - 1)))
        )
        return replicated.groupBy("width", "shard", "block")

    def search_shard(shard: pa.Table, block: pa.Table) -> pa.Table:
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(shard) and len(block):
            index = CollisionIndex(
                *_as_matrix(shard.sort_by("vec_id")), n_lines, miss_rate, seed
            )
            radius = index.first_radius(k)
            for query_id, query in zip(*_as_matrix(block)):
                ids, scores, _ = index.search(query, query_id, k, radius)
                results.append((np.full(len(ids), query_id), ids, scores))
        return pa.table(
            [np.concatenate(column) for column in zip(*results)],
            ["query_id", "vec_id", "score"],
        )

    shards = partition_and_replicate(vectors, "shard", n_shards, "block", n_blocks)
    blocks = partition_and_replicate(queries, "block", n_blocks, "shard", n_shards)
    candidates = shards.cogroup(blocks).applyInArrow(
        search_shard, "query_id bigint, vec_id bigint, score double"
    )
    rank = row_number().over(
        Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
    )
    return candidates.select("query_id", rank.alias("rank"), "vec_id", "score").where(
        col("rank") <= k
    )


def _clean_vectors(df: DataFrame) -> DataFrame:
    all_finite = forall(
        "embedding", lambda value: coalesce(is_finite(value), lit(False))
    )
    valid = df.where(
        col("vec_id").isNotNull()
        & all_finite
        & exists("embedding", lambda value: value != 0)
    )
    return valid.groupBy(col("vec_id").cast("bigint").alias("vec_id")).agg(
        F.min("embedding").alias("embedding")
    )


def _as_matrix(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    values = table["embedding"].combine_chunks().flatten().to_numpy()
    return table["vec_id"].to_numpy(), values.astype(np.float64).reshape(len(table), -1)
