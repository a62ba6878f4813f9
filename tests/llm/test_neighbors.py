"""Tests for approximate nearest neighbor search against brute-force inner product search."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from deskpulse.llm import jobs, neighbors
from deskpulse.llm.neighbors import CollisionIndex, find_nearest_neighbors
from tests.comparing import collect_rows


def compute_recall(
    result_df, ids: np.ndarray, vectors: np.ndarray, k: int = 20
) -> float:
    """Return mean recall@k, also validating the ranks and scores of the returned neighbors."""
    result_pdf = result_df.toPandas().sort_values("rank")
    hit_counts = []
    for query_idx in np.flatnonzero(ids % 20 == 0):
        matches = result_pdf[result_pdf.query_id == ids[query_idx]]
        scores = {
            vec_id: score
            for vec_id, score in zip(ids, vectors @ vectors[query_idx])
            if vec_id != ids[query_idx]
        }
        assert (
            matches["rank"].tolist() == list(range(1, k + 1))
            and matches.score.is_monotonic_decreasing
        )
        assert matches.score.tolist() == pytest.approx(
            [scores[vec_id] for vec_id in matches.vec_id], rel=1e-12
        )
        hit_counts.append(
            len(set(matches.vec_id) & set(sorted(scores, key=scores.get)[-k:]))
        )
    return np.mean(hit_counts) / k


def make_clustered_vectors(n_vectors: int) -> np.ndarray:
    rng = np.random.default_rng(0)
    return rng.standard_normal((40, 24))[
        rng.integers(40, size=n_vectors)
    ] + 0.2 * rng.standard_normal((n_vectors, 24))


def test_recall_on_sample_data(spark, samples):
    table = pq.read_table(samples / "sf0.1" / "embeddings.parquet")
    result_df = jobs.nearest_neighbors(spark, str(samples / "sf0.1"))
    assert (
        compute_recall(
            result_df,
            table["vec_id"].to_numpy(),
            np.array(table["embedding"].to_pylist()),
        )
        >= 0.95
    )


def test_recall_across_shards_with_widely_varying_norms(spark):
    vectors = make_clustered_vectors(1500) * np.random.default_rng(1).lognormal(
        size=(1500, 1)
    )
    ids = np.arange(-700, 800)
    vectors_df = spark.createDataFrame(
        pa.table({"vec_id": ids, "embedding": list(vectors)})
    )
    assert (
        compute_recall(
            find_nearest_neighbors(
                vectors_df, vectors_df.where("vec_id % 20 = 0"), shard_size=400
            ),
            ids,
            vectors,
        )
        >= 0.95
    )


def test_search_prunes_candidates_and_collision_counting_strategies_agree(monkeypatch):
    vectors = make_clustered_vectors(4000)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    index = CollisionIndex(
        np.arange(4000), vectors, n_lines=128, miss_rate=0.05, seed=0
    )
    strategy_results = []
    for comparisons_per_entry in (0, 10**9):
        monkeypatch.setattr(neighbors, "_COMPARISONS_PER_ENTRY", comparisons_per_entry)
        search_results = [
            index.search(vectors[query_id], query_id, 10) for query_id in range(30)
        ]
        strategy_results.append(
            [(ids.tolist(), n_verified) for ids, _, n_verified in search_results]
        )
    assert strategy_results[0] == strategy_results[1]
    assert max(n_verified for _, n_verified in strategy_results[0]) < 200


def test_breaks_ties_and_skips_invalid_vectors(spark):
    valid_rows = [
        (0, [1.0, 0.0]),
        (4, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (3, [2.0, 1.0]),
        (5, [-1.0, 9.0]),
        (5, [7.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *valid_rows,
        (None, [9.0, 9.0]),
        (6, [1.0, 1.0, 1.0]),
        *zip(range(20, 200, 20), invalid_vectors),
    ]
    vectors_df = spark.createDataFrame(
        rows, "vec_id bigint, embedding array<float>"
    ).selectExpr("*", "1 shard", "2 score")
    result_df = find_nearest_neighbors(vectors_df, vectors_df.where("vec_id % 20 = 0"))
    assert collect_rows(result_df, "query_id rank vec_id score", by="rank") == [
        (0, 1, 3, 2.0),
        (0, 2, 4, 2.0),
        (0, 3, 5, -1.0),
    ]
    assert (
        find_nearest_neighbors(vectors_df.limit(0), vectors_df.limit(0)).collect() == []
    )
