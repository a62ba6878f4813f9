"""Tests for SimHash fingerprints, edges and connected components against a brute-force pairwise reference."""

import random
import re
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash

from deskpulse.llm import jobs
from deskpulse.llm.components import connected_components
from deskpulse.llm.simhash import (
    block_masks,
    find_near_duplicate_edges,
    find_near_duplicates,
)
from tests.llm.rows import count_row_occurrences, id_order


def fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def find_reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return components


def group_by_hamming_distance(fingerprints) -> dict:
    pairs = combinations(fingerprints, 2)
    return find_reference_components(
        fingerprints,
        (
            (left, right)
            for left, right in pairs
            if ((left ^ right) % 2**64).bit_count() <= 4
        ),
    )


def expected_components(rows: list[tuple]) -> list[tuple]:
    fingerprints = [(doc_id, fingerprint(text)) for doc_id, text, *_ in rows]
    components = group_by_hamming_distance({value for _, value in fingerprints})
    return [
        (
            i,
            value,
            min(
                (j for j, other in fingerprints if other in components[value]),
                key=id_order,
            ),
        )
        for i, value in fingerprints
    ]


def to_signed_int64(value: int) -> int:
    return value - (value >> 63 << 64)


def test_simhash_groups_match_reference_on_sample(spark, samples, sample_rows):
    expected = Counter(
        (i, f"{value:016x}", component_id)
        for i, value, component_id in expected_components(sample_rows)
    )
    assert (
        count_row_occurrences(
            jobs.simhash_groups(spark, str(samples / "sf0.001")),
            "doc_id fingerprint component_id",
        )
        == expected
    )


def test_groups_edge_case_rows_and_near_duplicates(documents, odd_rows):
    words = [f"w{index}" for index in range(600)]
    rows = [
        *odd_rows,
        *(
            (100 + n, " ".join([*words[: 20 * n], "EDIT", *words[20 * n :]]))
            for n in range(25)
        ),
    ]
    groups = find_near_duplicates(documents(rows))
    expected = expected_components(rows)
    assert count_row_occurrences(groups, "doc_id fingerprint component_id") == Counter(
        (i, to_signed_int64(v), component_id) for i, v, component_id in expected
    )
    assert (
        len({value for _, value, component_id in expected if component_id == 100}) > 5
    )
    retained_counts = count_row_occurrences(
        groups.where("kept AND (doc_id IS NULL OR doc_id <= 100)"), "doc_id"
    )
    assert retained_counts == {
        (-4,): 1,
        (1,): 1,
        (5,): 1,
        (9,): 2,
        (100,): 1,
        (None,): 2,
    }


def test_empty_input_produces_no_groups(documents):
    assert find_near_duplicates(documents([])).collect() == []


@pytest.mark.parametrize(("corpus", "n_masks"), [(1000, 5), (10**8, 15), (10**10, 35)])
def test_any_four_bit_flips_leave_a_blocking_key_unchanged(corpus, n_masks):
    masks = block_masks(corpus, 4)
    rng = random.Random(0)
    assert len(masks) == n_masks
    for _ in range(3000):
        flip_mask = sum(1 << bit for bit in rng.sample(range(64), 4))
        assert any(mask & flip_mask == 0 for mask in masks)


def test_skewed_buckets_preserve_connectivity(spark):
    rng = random.Random(0)
    centres = [rng.getrandbits(64) for _ in range(3)]
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(34, 64), 5)) for _ in range(400)
    ]
    fingerprints = list(
        {to_signed_int64(rng.choice(centres) ^ flip_mask) for flip_mask in flip_masks}
    )
    roots = connected_components(
        find_near_duplicate_edges(
            spark.createDataFrame(pa.table({"fingerprint": fingerprints})),
            4,
            tile_size=8,
        )
    )
    components = group_by_hamming_distance(fingerprints)
    assert 10 < len({min(members) for members in components.values()}) < 300
    assert count_row_occurrences(roots, "node root") == Counter(
        (node, min(components[node]))
        for node in fingerprints
        if node != min(components[node])
    )


def test_connected_components_merge_across_shards(spark):
    nodes = random.Random(0).sample(range(-500, 500), 130)
    edges = [
        *zip(nodes[:40], nodes[1:40]),
        *((nodes[40], leaf) for leaf in nodes[41:100]),
    ]
    edges += [*zip(nodes[100::2], nodes[101::2]), *edges[:5]]
    table = pa.table({"node": list(map(max, edges)), "root": list(map(min, edges))})
    roots = connected_components(spark.createDataFrame(table), links_per_shard=30)
    components = find_reference_components(nodes, edges)
    assert count_row_occurrences(roots, "node root") == Counter(
        (node, min(components[node])) for node in nodes if node != min(components[node])
    )
