"""Near-duplicate detection using SimHash (Charikar, 2002) with pigeonhole blocks (Manku, Jain and Das Sarma, 2007)."""

from collections.abc import Iterator
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from deskpulse.llm.arrays import rebatch_by_bytes
from deskpulse.llm.components import (
    EDGE_SCHEMA,
    connected_components,
    build_star_forest,
)
from deskpulse.llm.corpus import doc_order, text_hash, texts
from deskpulse.operators.joins import Dimension, salted_join
from deskpulse.sources.storage import materialize

BITS = 64
HASH_SEED = 42

# Approximate number of fingerprints per tile. A task compares one pair of tiles at a time.
TILE_SIZE = 1024
# Bucket keys are sized so that at most this many fingerprints are expected to collide by chance.
_EXPECTED_BUCKET_SIZE = 256
_SHINGLES_PER_CHUNK = 2**16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    tile_size: int = TILE_SIZE,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming distance ``max_distance``.

    Returns one row per input row with ``doc_id``, ``text_hash``, ``fingerprint`` (signed), ``component_id``
    (the smallest id in the component) and ``kept`` (true for that document). Fingerprints are deduplicated before
    the search, so exact duplicates add no candidate pairs. No match between distinct fingerprints is missed.

    Null, empty and blank texts have fingerprint zero and are matched like any other. Rows with a null id sort
    last in their component, and duplicate rows get the same result.
    """
    fingerprints = materialize(compute_fingerprints(docs, shingle_words))
    sort_key = struct(doc_order().alias("order"), "text_hash", "doc_id")
    deduped = materialize(
        fingerprints.groupBy("fingerprint").agg(
            F.min(sort_key).alias("first"), count("*").alias("count")
        )
    )
    roots = connected_components(
        find_near_duplicate_edges(
            deduped.select("fingerprint"), max_distance, tile_size
        )
    )
    members = materialize(
        deduped.join(
            roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left"
        ).select("fingerprint", "first", coalesce("root", "fingerprint").alias("root"))
    )
    canonical_docs = members.groupBy("root").agg(F.min("first").alias("first"))
    components = salted_join(members.drop("first"), canonical_docs, ["root"])
    return salted_join(
        fingerprints, components, ["fingerprint"], counts=deduped
    ).select(
        "doc_id",
        "text_hash",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (sort_key == col("first")).alias("kept"),
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return ``doc_id``, ``text_hash`` and the SimHash ``fingerprint`` for each row.

    A fingerprint bit is set if it is set in the XXH64 hash of more than half the text's shingles, counting
    duplicates. Only ASCII letters are lowercased first. A text shorter than ``shingle_words`` is a single shingle.
    """
    if shingle_words < 1:
        raise ValueError("a shingle must have at least one word")

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            fingerprints = [
                _fingerprint(text, shingle_words)
                for text in batch["text"].cast(pa.binary()).to_pylist()
            ]
            yield batch.drop_columns("text").append_column(
                "fingerprint", pa.array(fingerprints, pa.int64())
            )

    hashed_docs = texts(docs).withColumn("text_hash", text_hash())
    return hashed_docs.mapInArrow(
        fingerprint_batches, "doc_id bigint, text_hash bigint, fingerprint bigint"
    )


def block_masks(n_fingerprints: int, max_distance: int) -> list[int]:
    """Return signed bit masks such that any two fingerprints within ``max_distance`` match under at least one.

    At most ``max_distance`` blocks can differ, so there is one mask per combination of the remaining number of
    blocks. A larger corpus uses more blocks, giving more and longer keys, which keeps buckets small.
    """
    if not 0 <= max_distance < BITS // 4:
        raise ValueError(f"the distance must be from 0 to {BITS // 4 - 1} bits")
    n_key_blocks = 1
    while n_fingerprints > _EXPECTED_BUCKET_SIZE * 2 ** (
        BITS * n_key_blocks / (n_key_blocks + max_distance)
    ):
        n_key_blocks += 1
    n_blocks = n_key_blocks + max_distance
    blocks = [
        sum(1 << bit for bit in range(offset, BITS, n_blocks))
        for offset in range(n_blocks)
    ]
    return (
        np.array(
            [sum(subset) for subset in combinations(blocks, n_key_blocks)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def find_near_duplicate_edges(
    fingerprints: DataFrame, max_distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges that give the same connected components as all fingerprint pairs within ``max_distance``.

    Expects distinct ``fingerprint`` values and buckets them by mask and key. Oversized buckets are split into tiles,
    and each pair of tiles is a unit of work. Each task verifies distances in bulk and emits only a spanning forest.
    """
    masks = array(
        *(
            lit(mask).cast("bigint")
            for mask in block_masks(fingerprints.count(), max_distance)
        )
    )
    bucketed = fingerprints.select("fingerprint", explode(masks).alias("mask")).select(
        "fingerprint",
        xxhash64("mask", col("fingerprint").bitwiseAND(col("mask"))).alias("bucket"),
    )
    tile_counts = bucketed.groupBy("bucket").agg(
        ceil(count("*") / tile_size).alias("n_tiles")
    )
    tiles = (
        Dimension.of(materialize(tile_counts.where("n_tiles > 1")), ["bucket"])
        .join(bucketed, "left")
        .fillna({"n_tiles": 1})
        .groupBy(
            "bucket", "n_tiles", pmod(xxhash64("fingerprint"), "n_tiles").alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )
    # Replicate each tile into one cell per other tile in its bucket, plus one cell for the self-comparison.
    replicated = tiles.where("n_tiles > 1").withColumn(
        "other", explode(sequence(lit(0), col("n_tiles") - 1))
    )
    tiled_cells = replicated.groupBy(
        "bucket", least("tile", "other"), greatest("tile", "other")
    ).agg(collect_list("members").alias("cell"))
    untiled_cells = tiles.where("n_tiles = 1 AND size(members) > 1").select(
        array("members").alias("cell")
    )

    def verify_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if forests := [
                forest
                for cell in batch["cell"]
                if (forest := _build_cell_forest(cell, max_distance))
            ]:
                yield pa.record_batch(
                    list(build_star_forest(*map(np.concatenate, zip(*forests)))),
                    ["node", "root"],
                )

    return untiled_cells.union(tiled_cells.select("cell")).mapInArrow(
        verify_candidates, EDGE_SCHEMA
    )


def _fingerprint(text: bytes, shingle_words: int) -> int:
    # bytes.lower() and bytes.split() only recognize ASCII letters and whitespace.
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED))
    bit_counts = np.zeros(BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_PER_CHUNK), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )


def _build_cell_forest(
    cell: pa.ListScalar, max_distance: int
) -> tuple[np.ndarray, np.ndarray] | None:
    """Return a spanning forest of the matches between a cell's two tiles (or within its only tile), or None."""
    left = cell[0].values.to_numpy()
    right = cell[-1].values.to_numpy()
    distances = np.bitwise_count(left.view(np.uint64)[:, None] ^ right.view(np.uint64))
    rows, columns = np.nonzero((distances <= max_distance) & (distances > 0))
    return build_star_forest(left[rows], right[columns]) if len(rows) else None
