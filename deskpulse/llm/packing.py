"""Pack documents into training sequences, splitting only those that exceed the sequence capacity."""

import math
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    struct,
)

from deskpulse.llm.arrays import rebatch_by_bytes, from_binary, concat_ranges, to_binary
from deskpulse.llm.corpus import texts
from deskpulse.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer

SHARD_BYTES = 32 * 2**20

_PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint"


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    eos_id: int,
    capacity: int = 2048,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize documents, append ``eos_id`` to each, and bin-pack them into sequences of at most ``capacity`` tokens.

    Only documents longer than ``capacity`` are split: the first piece holds the remainder and the rest are full.
    Returns one row per piece with ``doc_id``, ``piece``, ``start`` (within the document), ``length``,
    ``sequence_id``, ``offset`` (within the sequence) and ``ids`` (little-endian uint32).

    Pieces are repartitioned round-robin into shards of about ``shard_bytes`` of text. Every shard therefore gets the
    same mix of lengths and sources, regardless of input order or skew, and is packed independently.

    A null or empty text yields only ``eos_id``. Every row is packed, including duplicates and rows with a null id.
    """
    if capacity < 1:
        raise ValueError("a sequence must hold at least one token")
    docs, tokenizer = texts(docs), SharedTokenizer.load(
        docs.sparkSession, tokenizer_path
    )
    id_type = tokenizer.id_type(eos_id)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", TOKENIZER_BATCH_BYTES):
            token_ids, bounds = tokenizer.encoder().encode(batch["text"], eos_id)
            yield _split_into_pieces(
                batch["doc_id"], token_ids.astype(id_type), bounds, capacity
            )

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard := list(batches):
            yield from _pack_shard(
                pa.Table.from_batches(shard),
                TaskContext.get().partitionId(),
                capacity,
                id_type,
            )

    # Add a fixed per-row overhead, since even an empty text produces a piece.
    n_bytes = docs.agg(F.sum(octet_length("text").cast("bigint") + 256)).first()[0] or 1
    pieces = docs.mapInArrow(
        tokenize_and_split, f"{_PIECE_SCHEMA}, ids binary"
    ).repartition(math.ceil(n_bytes / shard_bytes))
    return pieces.mapInArrow(
        pack_partition,
        f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint, ids binary",
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence: ``sequence_id``, ``length``, ``ids`` and piece ``offsets``."""
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"),
        array_sort(collect_list(struct("offset", "ids"))).alias("pieces"),
    )
    token_ids = aggregate(
        "pieces.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return sequences.select(
        "sequence_id",
        "length",
        token_ids.alias("ids"),
        col("pieces.offset").alias("offsets"),
    )


def assign_bins(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Bin-pack the items and return a (bin id, offset) pair for each.

    A bin holds at most two items larger than a third of its capacity, so those are paired first: the largest
    remaining item with the largest that still fits. The rest are packed using best-fit decreasing.
    """
    sorted_items = sorted(range(len(lengths)), key=lengths.__getitem__)
    n_small = bisect_right(sorted_items, capacity // 3, key=lengths.__getitem__)
    small_items = sorted_items[:n_small]
    large_items = sorted_items[n_small:]
    assignments = [(0, 0)] * len(lengths)
    bin_loads = []

    def add_to_bin(item: int, bin_id: int) -> None:
        if bin_id == len(bin_loads):
            bin_loads.append(0)
        assignments[item] = bin_id, bin_loads[bin_id]
        bin_loads[bin_id] += lengths[item]

    while large_items:
        add_to_bin(large_items.pop(), len(bin_loads))
        if n_fitting := bisect_right(
            large_items, capacity - bin_loads[-1], key=lengths.__getitem__
        ):
            add_to_bin(large_items.pop(n_fitting - 1), len(bin_loads) - 1)

    open_bins = sorted(
        (capacity - load, bin_id)
        for bin_id, load in enumerate(bin_loads)
        if load < capacity
    )
    for item in reversed(small_items):
        best_fit = bisect_left(open_bins, (lengths[item], 0))
        bin_id = (
            open_bins.pop(best_fit)[1] if best_fit < len(open_bins) else len(bin_loads)
        )
        add_to_bin(item, bin_id)
        if bin_loads[bin_id] < capacity:
            insort(open_bins, (capacity - bin_loads[bin_id], bin_id))
    return assignments


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, bounds: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_full, remainder = np.divmod(np.diff(bounds) - 1, capacity)
    doc_idx = np.repeat(np.arange(len(doc_ids)), n_full + 1)
    piece_idx = concat_ranges(0, n_full + 1)
    end = remainder[doc_idx] + 1 + piece_idx * capacity
    start = np.maximum(end - capacity, 0)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_idx),
            "piece": piece_idx.astype(np.int32),
            "start": start,
            "length": end - start,
            "ids": to_binary(token_ids, np.append(bounds[doc_idx] + start, bounds[-1])),
        }
    )


def _pack_shard(
    pieces: pa.Table, shard: int, capacity: int, id_type: str
) -> Iterator[pa.RecordBatch]:
    # Row order is nondeterministic after a shuffle. Sort so that task retries produce the same packing.
    pieces = pieces.sort_by(
        [(name, "ascending") for name in ("doc_id", "piece", "start", "ids")]
    )
    bins, offsets = np.array(
        assign_bins(pieces["length"].to_pylist(), capacity), np.int64
    ).T
    packed = pieces.append_column("sequence_id", [bins + (shard << 32)]).append_column(
        "offset", [offsets]
    )
    for batch in rebatch_by_bytes(packed.to_batches(), "ids"):
        token_ids, bounds = from_binary(batch["ids"], id_type)
        yield batch.drop_columns("ids").append_column(
            "ids", to_binary(token_ids.astype("<u4"), bounds)
        )
