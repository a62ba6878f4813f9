"""Shuffle narrow integer rows by shard, packing many rows into each shuffle record.

For such rows, Spark's per-row overhead costs more bytes and time than the data itself. Each task therefore sends
all its rows for a shard as one compressed block. Within a task, they are an int64 array of shape (columns, rows).
"""

import struct
from collections.abc import Callable, Iterable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from deskpulse.llm.arrays import lengths_to_offsets

BLOCK_SCHEMA = "shard int, kind int, sender int, block binary"

_ARROW_SCHEMA = pa.schema(
    {
        "shard": pa.int32(),
        "kind": pa.int32(),
        "sender": pa.int32(),
        "block": pa.binary(),
    }
)
_HEADER_FORMAT = "<HI"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)


def pack(columns: Sequence[np.ndarray]) -> bytes:
    """Losslessly compress columns, delta-encoding the ascending ones and storing each at its minimum byte width."""
    values = np.array(columns, np.int64, order="C")
    ascending = (values[:, 1:] >= values[:, :-1]).all(axis=1)
    values[ascending, 1:] = np.diff(values[ascending])
    zigzag = (values << 1 ^ values >> 63).view(np.uint64).astype("<u8", copy=False)
    widths = bytes(
        (max_value.bit_length() + 7) // 8
        for max_value in zigzag.max(axis=1, initial=0).tolist()
    )
    parts = []
    for column, width, is_ascending in zip(zigzag, widths, ascending):
        value_bytes = column.view(np.uint8).reshape(-1, 8)[:, :width]
        # Hashes repeat as whole values, whereas small integers compress better with their bytes transposed.
        parts.append(
            (value_bytes.T if is_ascending or width < 8 else value_bytes).tobytes()
        )
    header = struct.pack(_HEADER_FORMAT, *values.shape) + widths + ascending.tobytes()
    return header + pa.compress(b"".join(parts), "zstd", asbytes=True)


def unpack(block: bytes) -> np.ndarray:
    """Decode a block produced by ``pack`` into the original columns."""
    n_columns, n_rows = struct.unpack_from(_HEADER_FORMAT, block)
    widths, ascending = (
        np.frombuffer(block, np.uint8, 2 * n_columns, _HEADER_BYTES)
        .reshape(2, -1)
        .tolist()
    )
    data = pa.decompress(
        block[_HEADER_BYTES + 2 * n_columns :], sum(widths) * n_rows, "zstd"
    )
    remaining = np.frombuffer(data, np.uint8)
    value_bytes = np.zeros((n_columns, n_rows, 8), np.uint8)
    for column, width, is_ascending in zip(value_bytes, widths, ascending):
        part = remaining[: width * n_rows]
        remaining = remaining[width * n_rows :]
        column[:, :width] = (
            part.reshape(width, n_rows).T
            if is_ascending or width < 8
            else part.reshape(n_rows, 8)
        )
    zigzag = value_bytes.view("<u8")[:, :, 0]
    values = (zigzag >> 1).view(np.int64) ^ -(zigzag & 1).view(np.int64)
    for column_index in np.flatnonzero(ascending):
        np.cumsum(values[column_index], out=values[column_index])
    return values


def partition_into_blocks(
    kind: int, shards: np.ndarray | int, columns: Sequence[np.ndarray], sender: int = 0
) -> pa.RecordBatch:
    """Pack rows into one block of the given ``kind`` per non-empty shard, preserving row order within each shard."""
    shards = np.broadcast_to(shards, len(columns[0]))
    shard_sizes = np.bincount(shards)
    order = np.argsort(
        shards.astype(np.min_scalar_type(len(shard_sizes))), kind="stable"
    )
    offsets = lengths_to_offsets(shard_sizes)
    non_empty = np.flatnonzero(shard_sizes).tolist()
    sorted_columns = np.empty((len(columns), len(order)), np.int64)
    for sorted_column, column in zip(sorted_columns, columns):
        sorted_column[:] = column[order]
    blocks = [
        pack(sorted_columns[:, offsets[shard] : offsets[shard + 1]])
        for shard in non_empty
    ]
    return pa.record_batch(
        [non_empty, [kind] * len(non_empty), [sender] * len(non_empty), blocks],
        _ARROW_SCHEMA,
    )


def filter_blocks_by_kind(blocks: pa.Table, kind: int) -> pa.Table:
    """Return the blocks of the given kind, sorted by sender."""
    return blocks.filter(pc.equal(blocks["kind"], kind)).sort_by("sender")


def received(blocks: pa.Table, kind: int, n_columns: int) -> np.ndarray:
    """Unpack and concatenate all blocks of the given kind, in sender order."""
    parts = [
        unpack(block.as_py()) for block in filter_blocks_by_kind(blocks, kind)["block"]
    ]
    return np.hstack([np.empty((n_columns, 0), np.int64), *parts])


def map_shards(
    blocks: DataFrame,
    n_shards: int,
    func: Callable[[int, pa.Table], Iterable[pa.RecordBatch]],
    schema: str = BLOCK_SCHEMA,
) -> DataFrame:
    """Call ``func`` with each shard's id and blocks, using one task for each of ``n_shards`` consecutive shards."""

    def process_shard(key: tuple, group: pa.Table) -> pa.Table:
        return pa.Table.from_batches(list(func(key[0].as_py(), group)))

    return (
        blocks.repartitionById(n_shards, "shard")
        .groupBy("shard")
        .applyInArrow(process_shard, schema)
    )


def blocks_to_rows(
    blocks: DataFrame, kind: int, column_names: Sequence[str]
) -> DataFrame:
    """Unpack the blocks of the given kind into regular DataFrame rows."""

    def unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch["block"]:
                yield pa.record_batch(list(unpack(block.as_py())), list(column_names))

    matching_blocks = blocks.where(blocks["kind"] == kind).select("block")
    return matching_blocks.mapInArrow(
        unpack_batches, ", ".join(f"{name} bigint" for name in column_names)
    )


def plan_passes(spark: SparkSession, n_shards: int, n_passes: int) -> list[range]:
    """Split the shards into ``n_passes`` ranges, or fewer if that many would leave cores idle."""
    n_passes = max(1, min(n_passes, n_shards // spark.sparkContext.defaultParallelism))
    return [
        range(*bounds)
        for bounds in pairwise(n_shards * i // n_passes for i in range(n_passes + 1))
    ]
