"""Vectorized word splitting and hashing for batches of texts."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from deskpulse.llm.arrays import from_binary, find_true_runs, mix64

# Words are hashed in eight-byte lanes, and each text is padded with one lane of spaces.
LANE_BYTES = 8
_LANE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(LANE_BYTES + 1)], np.uint64)
_LONG_WORD_BYTES = 64


@dataclass(frozen=True)
class Words:
    """Word spans for a batch. ``starts`` and ``ends`` are byte offsets into ``data``; ``bounds`` groups them by text."""

    data: np.ndarray
    text_starts: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Split non-null texts on ASCII whitespace."""
        padding = pa.scalar(" " * LANE_BYTES, texts.type)
        separator = pa.scalar("", texts.type)
        data, text_starts = from_binary(
            pc.binary_join_element_wise(texts, padding, separator)
        )
        starts, ends = find_true_runs((data != 0x20) & ((data < 0x09) | (data > 0x0D)))
        return cls(
            data, text_starts, starts, ends, np.searchsorted(starts, text_starts)
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word, computed over all of its bytes."""
        lanes = np.ndarray(
            len(self.data) - LANE_BYTES + 1, "<u8", self.data, strides=(1,)
        )
        lengths = self.ends - self.starts
        first_lanes = lanes[self.starts] & _LANE_MASKS[np.minimum(lengths, LANE_BYTES)]
        hashes = mix64(first_lanes) + lengths.view(np.uint64)
        pending = np.flatnonzero(lengths > LANE_BYTES)
        for offset in range(LANE_BYTES, _LONG_WORD_BYTES, LANE_BYTES):
            remaining_bytes = lengths[pending] - offset
            lane = (
                lanes[self.starts[pending] + offset]
                & _LANE_MASKS[np.minimum(remaining_bytes, LANE_BYTES)]
            )
            hashes[pending] = mix64(mix64(hashes[pending]) ^ lane)
            pending = pending[remaining_bytes > LANE_BYTES]
        for word_idx in pending:
            hashes[word_idx] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[word_idx] : self.ends[word_idx]]
            )
        return hashes
