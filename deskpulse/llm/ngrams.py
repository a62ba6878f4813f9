"""N-gram extraction and exact sharded counting.

N-grams are sharded by their last two words (Brants et al., 2007), which co-locates each one with the longer n-grams
that end in it. Only unigram and context sums span shards, and one extra shuffle aggregates those.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, desc, lit, octet_length, xxhash64

from deskpulse.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    mix64,
)
from deskpulse.llm.shards import (
    BLOCK_SCHEMA,
    filter_blocks_by_kind,
    map_shards,
    received,
    partition_into_blocks,
)
from deskpulse.llm.words import Words
from deskpulse.operators.joins import MAX_HOT_KEYS
from deskpulse.operators.slicing import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING

# Hot keys are detected on a 1-in-N sample of texts. This only affects partitioning, never counts or scores.
TEXTS_PER_SAMPLE = 64
# A batch's n-grams use about 30x the memory of its text, and a shard's use twice that.
BATCH_BYTES = 2**21
_SHARD_BYTES = 2**21
# Discounting treats all counts at or above this value the same.
COUNT_CAP = 5

# Block kinds.
(
    WINDOWS,
    PARTIAL_SUMS,
    OTHER_SUMS,
    WORDS,
    TALLIES,
    WEIGHTS,
    TIERS,
    CELLS,
    LOOKUPS,
    SCORES,
) = range(10)
# Sums per n-gram: its count, the total count of its continuations, and how many of those have count 1, 2 and 3+.
N_SUMS = 5
TALLY_COLUMNS = ("model", "length", "capped", "n", "total")

_START, _END, _ODD_STEP = 1, 2, 0x9E3779B97F4A7C15


def text_key() -> Column:
    """Return a hash key that identifies a (``model``, ``text``) pair."""
    return xxhash64("model", "text")


def empty_ngram_hashes(models: np.ndarray) -> np.ndarray:
    """Return the hash of the empty n-gram for each model."""
    return mix64(models.view(np.uint64) + _ODD_STEP).view(np.int64)


def sum_by_group(
    group_ids: np.ndarray, n_groups: int, columns: Sequence[np.ndarray]
) -> np.ndarray:
    """Sum each column by group id."""
    sums = np.zeros((len(columns), n_groups), np.int64)
    for column_sums, column in zip(sums, columns):
        np.add.at(column_sums, group_ids, column.astype(np.int64, copy=False))
    return sums


@dataclass(frozen=True)
class Ngrams:
    """Tokens and n-gram hashes for a batch of texts, with each text wrapped in start and end tokens.

    ``keys[n]`` holds the hash of the n-gram ending at each token. It is valid where ``place``, the token's position
    in its text, is at least n - 1.
    """

    tokens: np.ndarray
    keys: list[np.ndarray]
    place: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, batch: pa.RecordBatch, order: int) -> "Ngrams":
        """Tokenize each row's ``text`` and hash its n-grams, seeded by its ``model``."""
        words = Words.of(batch["text"])
        lengths = words.counts + 2
        bounds = lengths_to_offsets(lengths)
        tokens = np.full(bounds[-1], _END, np.uint64)
        tokens[bounds[:-1]] = _START
        tokens[concat_ranges(bounds[:-1] + 1, words.counts)] = words.hashes()
        repeats = np.flatnonzero(tokens[1:] == tokens[:-1]) + 1
        run_starts = np.maximum.accumulate(
            np.where(np.diff(repeats, prepend=-1) > 1, repeats - 1, 0)
        )
        tokens[repeats] += (repeats - run_starts).view(np.uint64) * _ODD_STEP

        tokens = tokens.view(np.int64)
        keys = [np.repeat(empty_ngram_hashes(batch["model"].to_numpy()), lengths)]
        for length in range(1, order + 1):
            keys.append(
                _extend_hashes(np.roll(keys[-1], 1) if length > 1 else keys[0], tokens)
            )
        return cls(tokens, keys, concat_ranges(0, lengths), bounds)


@dataclass(frozen=True)
class Layout:
    """Shard assignment for the n-grams of ``models``. Blocks refer to a model by its index in that array.

    A hot bigram, one with many distinct preceding words, is split: n-grams ending in it are sharded by their last
    three words. Its ``anchor`` is one such trigram that stays in the bigram's own shard, so that shard still sees it.
    """

    order: int
    models: np.ndarray
    n_shards: int
    split_pairs: pd.Index
    anchors: np.ndarray

    @classmethod
    def of(cls, texts: DataFrame, order: int) -> "Layout":
        """Compute the shard count and detect hot bigrams. Runs Spark jobs eagerly."""
        spark = texts.sparkSession
        bytes_by_model = dict(
            texts.groupBy("model").agg(F.sum(octet_length("text"))).collect()
        )
        n_shards = max(
            spark.sparkContext.defaultParallelism,
            sum(bytes_by_model.values()) // _SHARD_BYTES + 1,
        )

        def extract_trigrams(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
                ngrams = Ngrams.of(batch, 3)
                yield pa.record_batch(
                    [keys[ngrams.place >= 2] for keys in ngrams.keys[2:]],
                    ["pair", "triple"],
                )

        slice_rows = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
        hot_bigrams = (
            texts.where(lit(order >= 3) & (text_key() % TEXTS_PER_SAMPLE == 0))
            .mapInArrow(extract_trigrams, "pair bigint, triple bigint")
            .groupBy("pair")
            .agg(
                count_distinct("triple").alias("count"), F.min("triple").alias("anchor")
            )
            .where(col("count") >= max(COUNT_CAP, slice_rows / TEXTS_PER_SAMPLE))
            .orderBy(desc("count"))
            .limit(MAX_HOT_KEYS)
            .toArrow()
        )
        models = np.array(sorted(bytes_by_model), np.int64)
        return cls(
            order,
            models,
            n_shards,
            pd.Index(hot_bigrams["pair"].to_numpy()),
            hot_bigrams["anchor"].to_numpy(),
        )

    def shards(self, ngrams: Ngrams, length: int) -> np.ndarray:
        """Return the shard id of the n-gram of the given length ending at each token."""
        keys = ngrams.keys[min(length, 2)]
        if length > 2 and len(self.split_pairs):
            slots = self.split_pairs.get_indexer(keys)
            keys = keys.copy()
            split_idx = np.flatnonzero(slots >= 0)
            keys[split_idx] ^= (
                ngrams.keys[3][split_idx] ^ self.anchors[slots[split_idx]]
            )
        return keys % self.n_shards


@dataclass
class NgramLevel:
    """A shard's distinct n-grams of one length.

    ``count`` is the number of distinct preceding words, or the occurrence count if no longer n-gram extends it.
    ``suffix`` is an index into the level below. A split bigram is ``owned`` by only one of the shards that hold it.
    """

    ngram: np.ndarray
    context: np.ndarray
    model: np.ndarray
    suffix: np.ndarray
    count: np.ndarray
    split: np.ndarray
    owned: np.ndarray

    @property
    def capped(self) -> np.ndarray:
        """The global count capped at ``COUNT_CAP``, or 0 if not owned. Split bigrams always reach the cap."""
        return (
            np.where(self.split, COUNT_CAP, np.minimum(self.count, COUNT_CAP))
            * self.owned
        )


@dataclass(frozen=True)
class ShardCounts:
    """A shard's ``levels`` by n-gram length, and its partial ``sums`` for the sorted ``keys`` shared across shards.

    ``ngram_slots`` and ``context_slots`` map each length to indices into ``keys``. The highest-order n-grams
    and the empty context have no slots.
    """

    levels: dict[int, NgramLevel]
    keys: np.ndarray
    sums: np.ndarray
    ngram_slots: dict[int, np.ndarray]
    context_slots: dict[int, np.ndarray]

    @classmethod
    def of(cls, layout: Layout, shard: int, blocks: pa.Table) -> "ShardCounts":
        """Count the n-grams in a shard's ``WINDOWS`` blocks."""
        levels = _build_levels(layout, shard, blocks)
        ngrams = {
            length: level.ngram
            for length, level in levels.items()
            if length < max(2, layout.order)
        }
        contexts = {
            length: level.context for length, level in levels.items() if length > 1
        }
        shared_keys = [*ngrams.values(), *contexts.values()]
        keys, slots = np.unique(np.concatenate(shared_keys), return_inverse=True)
        slots = np.split(
            slots, np.cumsum([len(level_keys) for level_keys in shared_keys])
        )
        ngram_slots = dict(zip(ngrams, slots))
        context_slots = dict(zip(contexts, slots[len(ngrams) :]))
        sums = np.zeros((N_SUMS, len(keys)), np.int64)
        for length, key_idx in ngram_slots.items():
            sums[0, key_idx] = levels[length].count
        for length, key_idx in context_slots.items():
            capped = levels[length].capped
            sums[1:] += sum_by_group(
                key_idx,
                len(keys),
                [levels[length].count, capped == 1, capped == 2, capped >= 3],
            )
        return cls(levels, keys, sums, ngram_slots, context_slots)

    def add_other_sums(self, layout: Layout, blocks: pa.Table) -> None:
        """Add the other shards' sums in place. They arrive without keys, in the order the partial sums were sent."""
        send_order = np.argsort(self.keys % layout.n_shards, kind="stable")
        for local_sums, other_sums in zip(
            self.sums, received(blocks, OTHER_SUMS, N_SUMS)
        ):
            local_sums[send_order] += other_sums


def build_window_blocks(
    texts: DataFrame, layout: Layout, shard_range: range
) -> DataFrame:
    """Build blocks of the longest n-gram ending at each token, for the shards in ``shard_range``.

    Each entry holds the model index, n-gram length, occurrence count and tokens.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
            ngrams = Ngrams.of(batch, layout.order)
            shards = layout.shards(ngrams, layout.order)
            ends = np.flatnonzero(
                (ngrams.place >= 1)
                & (shards >= shard_range.start)
                & (shards < shard_range.stop)
            )
            lengths = np.minimum(ngrams.place[ends] + 1, layout.order)
            group_ids, unique_idx = _factorize(np.stack(ngrams.keys)[lengths, ends])
            ends, lengths = ends[unique_idx], lengths[unique_idx]
            models = np.repeat(
                np.searchsorted(layout.models, batch["model"].to_numpy()),
                np.diff(ngrams.bounds),
            )
            tokens = [
                ngrams.tokens.take(ends - lag, mode="clip") * (lag < lengths)
                for lag in range(layout.order)
            ]
            yield partition_into_blocks(
                WINDOWS,
                shards[ends],
                [models[ends], lengths, np.bincount(group_ids), *reversed(tokens)],
            )

    return texts.mapInArrow(extract_windows, BLOCK_SCHEMA)


def count_across_shards(texts: DataFrame, layout: Layout) -> DataFrame:
    """Compute the aggregates that span shards and return them as blocks.

    ``OTHER_SUMS`` holds the other shards' contributions to each shard's sums. ``WORDS`` holds each unigram with its
    model and sums. ``TALLIES`` holds partial aggregates of the number and total count of n-grams per capped count.
    """

    def compute_partial_sums(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        counts = ShardCounts.of(layout, shard, blocks)
        word_models = np.full(len(counts.keys), -1)
        word_models[counts.ngram_slots[1]] = counts.levels[1].model
        if layout.order > 1:
            word_models[counts.context_slots[2]] = counts.levels[2].model
        senders = np.broadcast_to(shard, len(counts.keys))
        yield partition_into_blocks(
            PARTIAL_SUMS,
            counts.keys % layout.n_shards,
            [counts.keys, senders, word_models, *counts.sums],
        )
        for length, level in counts.levels.items():
            if length > 1:
                yield _build_tally_blocks(
                    shard, level.model, length, level.capped, level.count
                )

    def merge_partial_sums(shard: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
        keys, senders, word_models, *partial_sums = received(
            blocks, PARTIAL_SUMS, 3 + N_SUMS
        )
        group_ids, unique_idx = _factorize(keys)
        sums = sum_by_group(group_ids, len(unique_idx), partial_sums)
        for total, partial in zip(sums, partial_sums):
            np.subtract(total[group_ids], partial, out=partial)
        yield partition_into_blocks(OTHER_SUMS, senders, partial_sums, sender=shard)
        word_idx = unique_idx[word_models[unique_idx] >= 0]
        models = word_models[word_idx]
        word_sums = sums[:, group_ids[word_idx]]
        yield partition_into_blocks(WORDS, shard, [keys[word_idx], models, *word_sums])
        yield _build_tally_blocks(
            shard, models, 1, np.minimum(word_sums[0], COUNT_CAP), word_sums[0]
        )
        yield from filter_blocks_by_kind(blocks, TALLIES).to_batches()

    windows = build_window_blocks(texts, layout, range(layout.n_shards))
    return map_shards(
        map_shards(windows, layout.n_shards, compute_partial_sums),
        layout.n_shards,
        merge_partial_sums,
    )


def _extend_hashes(prefix_hashes: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    return mix64((prefix_hashes ^ tokens).view(np.uint64)).view(np.int64)


def _factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return a group id for each key, and the index of one occurrence of each distinct key."""
    group_ids, unique_keys = pd.factorize(keys)
    unique_idx = np.empty(len(unique_keys), np.int64)
    unique_idx[group_ids] = np.arange(len(keys))
    return group_ids, unique_idx


def _build_levels(
    layout: Layout, shard: int, blocks: pa.Table
) -> dict[int, NgramLevel]:
    models, lengths, occurrences, *tokens = received(blocks, WINDOWS, 3 + layout.order)
    levels = {}
    suffixes = np.zeros(len(models), np.int64)
    for length in range(1, layout.order + 1):
        rows = np.flatnonzero(lengths >= length)
        keys = empty_ngram_hashes(layout.models)[models[rows]]
        for token in tokens[-length:]:
            contexts = keys
            keys = _extend_hashes(keys, token[rows])
        group_ids, unique_idx = _factorize(keys)
        (count,) = sum_by_group(
            group_ids, len(unique_idx), [occurrences[rows] * (lengths[rows] == length)]
        )
        ngram = keys[unique_idx]
        model = models[rows[unique_idx]]
        suffix = suffixes[rows[unique_idx]]
        is_split = layout.split_pairs.get_indexer(ngram) >= 0
        is_owned = ~is_split | (ngram % layout.n_shards == shard)
        levels[length] = NgramLevel(
            ngram, contexts[unique_idx], model, suffix, count, is_split, is_owned
        )
        if lower_level := levels.get(length - 1):
            lower_level.count += np.bincount(
                suffix[is_owned], minlength=len(lower_level.count)
            )
        suffixes[rows] = group_ids
    return levels


def _build_tally_blocks(
    shard: int, models: np.ndarray, length: int, capped: np.ndarray, counts: np.ndarray
) -> pa.RecordBatch:
    group_ids, unique_idx = _factorize(models * (COUNT_CAP + 1) + capped)
    sums = sum_by_group(group_ids, len(unique_idx), [np.ones_like(counts), counts])
    return partition_into_blocks(
        TALLIES,
        shard,
        [
            models[unique_idx],
            np.full(len(unique_idx), length),
            capped[unique_idx],
            *sums,
        ],
    )
