"""Sparse word-level suffix array: select the suffixes to index and find duplicate spans within a sorted shard.

A *run* is an n-gram of ``min_words`` words. Its *anchor* is the start position of the phrase with the smallest
hash among its first ``window`` short phrases (its minimiser; Roberts et al., 2004). Equal runs have equal anchors,
and adjacent runs usually share one, so only a few suffixes need sorting and no duplicate is missed.
"""

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa

from deskpulse.llm.arrays import from_binary, concat_ranges, mix64, to_binary
from deskpulse.llm.words import Words

SUFFIX_SCHEMA = "doc_order bigint, text_hash bigint, place bigint, shard bigint, is_split boolean, suffix binary, before binary"
MATCH_SCHEMA = "doc_order bigint, text_hash bigint, start bigint, end bigint, is_later boolean, open_run bigint"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class Anchors:
    """The anchors in a batch of texts as word indices, with the first and last run that each anchor covers."""

    word_hashes: np.ndarray
    min_words: int
    places: np.ndarray
    phrases: np.ndarray
    first_runs: np.ndarray
    last_runs: np.ndarray

    @classmethod
    def of(cls, words: Words, min_words: int, window: int) -> "Anchors":
        """Find the anchor of every run, breaking ties by leftmost position."""
        word_hashes = words.hashes()
        phrase_hashes = word_hashes.copy()
        for offset in range(1, min_words - window + 1):
            phrase_hashes *= _HASH_MULTIPLIER
            phrase_hashes[:-offset] += word_hashes[offset:]
        phrase_hashes = mix64(phrase_hashes)

        # Pack the position into the low bits so the sliding minimum also gives the argmin. Its width doubles each pass.
        sliding_min = phrase_hashes >> 32 << 32 | np.arange(
            len(phrase_hashes), dtype=np.uint64
        )
        width = 1
        while step := min(width, window - width):
            sliding_min = np.minimum(sliding_min[:-step], sliding_min[step:])
            width += step
        run_starts = concat_ranges(
            words.bounds[:-1], np.maximum(words.counts - min_words + 1, 0)
        )
        anchors = (sliding_min[run_starts] & 0xFFFFFFFF).view(np.int64)
        first = np.flatnonzero(np.diff(anchors, prepend=-1))
        last = np.flatnonzero(np.diff(anchors, append=-1))
        return cls(
            word_hashes,
            min_words,
            anchors[first],
            phrase_hashes[anchors[first]],
            run_starts[first],
            run_starts[last],
        )

    def contexts(self, positions: np.ndarray) -> dict[str, pa.Array]:
        """Return each given anchor's ``suffix`` and reversed left context (``before``), limited to its runs."""
        indices = np.searchsorted(self.places, positions)
        hashes = self.word_hashes.astype("<u4")
        n_after = self.last_runs[indices] + self.min_words - positions
        n_before = positions - self.first_runs[indices]
        return {
            "suffix": to_binary(
                hashes[concat_ranges(positions, n_after)],
                np.append(0, np.cumsum(n_after)),
            ),
            "before": to_binary(
                hashes[-concat_ranges(1 - positions, n_before)],
                np.append(0, np.cumsum(n_before)),
            ),
        }


def find_matches_in_shard(shard: pa.Table, min_words: int, window: int) -> pa.Table:
    """Sort a shard's suffixes, compare adjacent ones, and extend their matches to the right and left.

    Returns the word spans that occur more than once. ``is_later`` marks those with an earlier occurrence.
    An anchor flagged ``is_split`` also has suffixes in other shards, so the first local occurrence of each of
    its runs is left unresolved and emitted as a span with the run's hash in ``open_run``.
    """
    shard = shard.sort_by("suffix")
    after, n_after = _as_matrix(shard["suffix"], min_words + 1)
    before, n_before = _as_matrix(shard["before"], window)
    is_equal = (after[1:] == after[:-1]) & (
        np.arange(min_words + 1) < np.minimum(n_after[1:], n_after[:-1])[:, None]
    )
    common_prefix_lengths = np.append(0, is_equal.argmin(axis=1))

    doc_order, text_hash, position = (
        shard[name].to_numpy() for name in ("doc_order", "text_hash", "place")
    )
    corpus_order = np.lexsort((position, text_hash, doc_order))
    is_split = shard["is_split"].to_numpy()

    def build_spans(
        rows: np.ndarray,
        n_left,
        n_right,
        is_later: bool,
        open_run: np.ndarray | None = None,
    ) -> pa.Table:
        return pa.table(
            {
                "doc_order": doc_order[rows],
                "text_hash": text_hash[rows],
                "start": position[rows] - n_left,
                "end": position[rows] + n_right,
                "is_later": np.full(len(rows), is_later),
                "open_run": (
                    pa.nulls(len(rows), pa.int64())
                    if open_run is None
                    else open_run.view(np.int64)
                ),
            }
        )

    # Match extents per suffix: index 0 against any other occurrence, index 1 against an earlier one.
    left, right = np.zeros((2, 2, len(shard)), np.int64)
    left_context = np.zeros(len(shard), np.uint64)
    matches = []
    position_weights = mix64(np.arange(1, min_words + 1, dtype=np.uint64)) | 1
    for n_left in range(window):
        n_right = min_words - n_left
        # Adjacent suffixes with a long enough common prefix form a block, which is then split by left context.
        block_ids = np.cumsum(common_prefix_lengths < n_right, dtype=np.uint64)
        rows = corpus_order[((n_before >= n_left) & (n_after >= n_right))[corpus_order]]
        run_keys = pd.Index(mix64(block_ids[rows]) ^ left_context[rows])
        is_later = run_keys.duplicated()
        for match_type, matched in enumerate(
            [rows[run_keys.duplicated(keep=False)], rows[is_later]]
        ):
            left[match_type, matched] = n_left
            right[match_type, matched] = np.maximum(right[match_type, matched], n_right)
        unresolved = rows[is_split[rows] & ~is_later]
        run_hashes = mix64(
            left_context[unresolved]
            + after[unresolved, :n_right] @ position_weights[:n_right]
        )
        matches.append(build_spans(unresolved, n_left, n_right, False, run_hashes))
        left_context = mix64(left_context + before[:, n_left] + _HASH_MULTIPLIER)

    later = np.flatnonzero(right[1])
    wider = np.flatnonzero((left[0] > left[1]) | (right[0] > right[1]))
    matches += [
        build_spans(wider, left[0, wider], right[0, wider], False),
        build_spans(later, left[1, later], right[1, later], True),
    ]
    return pa.concat_tables(matches).combine_chunks()


def _as_matrix(column: pa.ChunkedArray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the word hashes as a matrix zero-padded to ``width``, along with the unpadded row lengths."""
    values, offsets = from_binary(column, "<u4")
    matrix = np.zeros((len(column), width), np.uint32)
    lengths = np.diff(offsets)
    matrix[np.arange(width) < lengths[:, None]] = values
    return matrix, lengths
