"""Tests for source mixing: target allocation, min-cost flow and document sampling."""

import random
from collections import Counter
from itertools import product

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from deskpulse.llm import jobs
from deskpulse.llm.corpus import word_count
from deskpulse.llm.flow import allocate_capped_targets, solve_min_cost_flow
from deskpulse.llm.mixing import SourcePool, explode_repeats
from tests.llm.rows import count_row_occurrences


def test_redistributes_excess_until_no_source_exceeds_cap():
    sizes = {"a": 10, "b": 30, "c": 60, "unweighted": 5}
    weights = {"a": 5, "b": 2, "c": 1}
    assert allocate_capped_targets(sizes, weights, 16, 2) == {
        "a": 10,
        "b": 4,
        "c": 2,
        "unweighted": 0,
    }
    assert allocate_capped_targets(sizes, weights, 150, 2) == {
        "a": 20,
        "b": 60,
        "c": 70,
        "unweighted": 0,
    }
    assert allocate_capped_targets(sizes, weights, 999, 2) == {
        "a": 20,
        "b": 60,
        "c": 120,
        "unweighted": 0,
    }


def test_assigns_shared_documents_to_minimize_repeats():
    sizes = {("a", "b"): 100, ("a",): 100}
    assert solve_min_cost_flow(sizes, {"a": 100, "b": 100}, 3) == {
        ("a", "b"): {"b": 100},
        ("a",): {"a": 100},
    }


@pytest.mark.parametrize("seed", range(25))
def test_flow_matches_brute_force_optimum(seed):
    rng = random.Random(seed)
    sizes = {
        pattern: rng.randint(1, 2)
        for pattern in rng.sample([*"abc", "ab", "bc", "ac"], 3)
    }
    sizes = {tuple(pattern): size for pattern, size in sizes.items()}
    quotas = {source: rng.randint(0, 4) for source in "abc"}
    arcs = [(pattern, source) for pattern in sizes for source in pattern]

    def score_flow(amounts) -> tuple:
        outflow, inflow = Counter(), Counter()
        for (pattern, source), amount in zip(arcs, amounts):
            outflow[pattern] += amount
            inflow[source] += amount
        is_feasible = inflow <= Counter(quotas) and all(
            outflow[pattern] <= 2 * sizes[pattern] for pattern in sizes
        )
        cost = sum(
            ((token + 1) / sizes[pattern]) ** 2
            for pattern in sizes
            for token in range(outflow[pattern])
        )
        return is_feasible, sum(amounts), -cost

    flow = solve_min_cost_flow(sizes, quotas, 2)
    best_score = max(map(score_flow, product(range(5), repeat=len(arcs))))
    assert (
        score_flow([flow[pattern].get(source, 0) for pattern, source in arcs])
        == best_score
    )


def test_overlapping_sources_meet_targets(spark):
    rng = random.Random(0)
    tags = rng.choices(
        [["web"], ["web", "news"], ["news", "web", "web"], ["books"], [], None], k=900
    )
    table = pa.table(
        {
            "doc_id": range(900),
            "tags": tags,
            "words": [rng.randint(1, 20) for _ in tags],
        }
    )
    docs_df = spark.createDataFrame(table)
    targets = {"web": 1000, "news": 4000, "books": 500}

    def sample_mix(df, seed: int) -> Counter:
        mixed_df = SourcePool.of(df, col("tags"), col("words"), seed).mix(targets, 3)
        return count_row_occurrences(explode_repeats(mixed_df), "doc_id taken_for size")

    mix_counts = sample_mix(docs_df, 1)
    for source, target in targets.items():
        assert (
            abs(
                sum(
                    size
                    for _, taken_for, size in mix_counts.elements()
                    if taken_for == source
                )
                - target
            )
            <= 20
        )
    assert all(source in tags[doc_id] for doc_id, source, _ in mix_counts)
    assert {
        len(tags[doc_id]) for doc_id, source, _ in mix_counts if source == "web"
    } == {1}
    assert {
        source for (_, source, _), n_copies in mix_counts.items() if n_copies > 1
    } == {"news"}
    assert sample_mix(docs_df.repartition(5), 1) == mix_counts != sample_mix(docs_df, 2)


def test_standard_mix_handles_edge_cases(documents):
    rows = [
        (1, "a b", None, "B"),
        (1, "a b", None, "B"),
        (2, None, None, "B"),
        (3, " ", None, "é"),
    ]
    rows += [(None, "a", None, "a")] * 10 + [
        (10 + n, "a b", None, None) for n in range(43)
    ]
    mixed_df = jobs.build_standard_mix(documents(rows), word_count())
    assert count_row_occurrences(
        mixed_df, "source source_size target size copies pattern"
    ) == {
        ("B", 4, 8.0, 2, 2, "clash"): 2,
        ("B", 4, 8.0, 0, 0, "clash"): 1,
        ("a", 10, 20.0, 1, 2, "clash"): 10,
        ("é", 0, 0.0, 0, 0, "clash"): 1,
        (None, 86, 122.0, 2, 2, "clash"): 18,
        (None, 86, 122.0, 2, 1, "clash"): 25,
    }


def test_standard_mix_handles_long_text_and_empty_input(documents):
    assert count_row_occurrences(
        jobs.build_standard_mix(documents([(1, "a " * 10**6)]), word_count()),
        "size copies",
    ) == {(10**6, 1): 1}
    assert jobs.build_standard_mix(documents([]), word_count()).collect() == []


def test_sample_data_sources_are_within_half_a_document_of_target(
    spark, samples, sample_rows
):
    mix_pdf = jobs.source_mix(spark, str(samples / "sf0.001")).toPandas()
    assert dict(zip(mix_pdf.doc_id, mix_pdf["size"])) == {
        i: len(text.encode().split()) for i, text, *_ in sample_rows
    }
    source_stats = mix_pdf.groupby("source").agg(
        {"taken": "sum", "target": "first", "size": "max"}
    )
    assert source_stats.target.sum() == pytest.approx(1.5 * mix_pdf["size"].sum())
    assert (
        (source_stats.taken - source_stats.target).abs() <= source_stats["size"] / 2 + 1
    ).all()
    assert (mix_pdf.taken <= 2 * mix_pdf["size"]).all()
