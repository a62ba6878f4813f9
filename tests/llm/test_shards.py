"""Round-trip tests for packing integer columns into shard blocks."""

import numpy as np
import pyarrow as pa
import pytest

from deskpulse.llm.shards import pack, received, partition_into_blocks, unpack


@pytest.mark.parametrize("n_rows", [0, 1, 2, 1000])
def test_pack_unpack_round_trip(n_rows):
    hashes = np.random.default_rng(0).integers(-(2**63), 2**63, n_rows)
    extremes = np.resize([-(2**63), 2**63 - 1, 0, -1], n_rows)
    columns = [
        hashes,
        np.sort(hashes),
        extremes,
        np.sort(extremes),
        hashes >> 40,
        hashes % 3,
        hashes * 0,
    ]
    assert np.array_equal(unpack(pack(columns)), columns)


def test_partitioning_preserves_row_order_within_shards():
    blocks = pa.Table.from_batches(
        [
            partition_into_blocks(
                7, np.array([300, 0, 300, 2, 0]), [np.array([5, 4, 3, 2, 1])]
            )
        ]
    )
    actual = {
        blocks["shard"][row].as_py(): received(blocks.slice(row, 1), 7, 1).tolist()
        for row in range(len(blocks))
    }
    assert actual == {0: [[4, 1]], 2: [[2]], 300: [[5, 3]]}
    assert received(blocks, 8, 1).shape == (1, 0)
