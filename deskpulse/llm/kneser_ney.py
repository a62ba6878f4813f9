"""Interpolated modified Kneser-Ney language models (Chen and Goodman, 1998), with sharded training and scoring.

The model's recursion expands into a telescoping sum. A text's log probability is its log probability under a
uniform model, plus one weight per occurrence of a known n-gram of any length: the n-gram's gain over the next
lower order, plus its log backoff weight as the next word's context. Scoring is therefore one join and one sum.

Words keep their case and punctuation. A word that repeats the previous one becomes a distinct token for each
run length; otherwise a text that just repeats a common word would score as more fluent than any prose.
"""

import math
from collections.abc import Iterator
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, explode, lit, sequence, when

from deskpulse.llm.arrays import lengths_to_offsets, rebatch_by_bytes, row_sums
from deskpulse.llm.ngrams import (
    BATCH_BYTES,
    CELLS,
    LOOKUPS,
    COUNT_CAP,
    N_SUMS,
    SCORES,
    TALLIES,
    TALLY_COLUMNS,
    TEXTS_PER_SAMPLE,
    TIERS,
    WEIGHTS,
    WORDS,
    Layout,
    Ngrams,
    ShardCounts,
    count_across_shards,
    build_window_blocks,
    sum_by_group,
    text_key,
)
from deskpulse.llm.shards import (
    BLOCK_SCHEMA,
    blocks_to_rows,
    plan_passes,
    map_shards,
    received,
    partition_into_blocks,
)
from deskpulse.operators.slicing import DEFAULT_SLICE_ROWS, SLICE_ROWS_SETTING
from deskpulse.sources.storage import (
    materialize,
    eager_shuffle_cleanup,
    temporary_table,
)

# The unigram model is interpolated with a uniform distribution over this many words, regardless of the training data.
VOCABULARY_SIZE = 2**24
# Maximum size of the head: the most frequent n-grams, which are broadcast because they would be hot join keys.
HEAD_SIZE = 1_000_000
# An n-gram in tier t occurs at least 2**t times in the training data. The rarest ones are always joined, even if
# they would fit in the head, so that the join handles a similar fraction of small and large corpora.
_LOWEST_HEAD_TIER = 1
# Size limit, in 64-bit cells, of the Bloom filter that keeps unknown n-grams out of the join.
MAX_FILTER_CELLS = 2**21
# A shard that receives more lookups than this is replicated across several tasks.
_LOOKUPS_PER_TASK = 2**21
# The join runs in passes, each of which shuffles about this many n-grams per scored token.
_JOINED_PER_TOKEN = 0.5
_WEIGHING_PASSES = 2

# Weights are quantized to integer millionths of a nat, so that their sums don't depend on summation order.
_UNITS_PER_NAT = 1_000_000
_FALLBACK_DISCOUNTS = [0.5, 1.0, 1.5]


@dataclass(frozen=True)
class KneserNey:
    """A small set of models, such as one per language, in shards of ``ngram``, ``weight`` and frequency ``tier``.

    Training and scoring both take rows with a non-null ``text`` and numeric ``model`` id. As a context manager,
    it releases its temporary storage on exit, so its perplexities must be materialized before then.
    """

    weights: DataFrame
    layout: Layout
    empty_weights: pd.Series
    resources: ExitStack

    def __enter__(self) -> "KneserNey":
        return self

    def __exit__(self, *_: object) -> None:
        self.resources.close()

    @classmethod
    def train(cls, texts: DataFrame, order: int = 3) -> "KneserNey":
        """Train the models eagerly.

        Each shard counts its n-grams twice, first for the cross-shard sums and then to compute the weights,
        because a table of all counts would be several times the size of the text.
        """
        if order < 1:
            raise ValueError("an n-gram must have at least one word")
        spark = texts.sparkSession
        with eager_shuffle_cleanup(
            spark
        ), ExitStack() as resources, ExitStack() as temp_resources:
            staged_texts = temp_resources.enter_context(
                temporary_table(texts.select("model", "text"), "zstd")
            )
            layout = Layout.of(staged_texts, order)
            sums = temp_resources.enter_context(
                temporary_table(count_across_shards(staged_texts, layout))
            )
            smoothing, parts = _Smoothing.of(sums, layout), []
            for shards in plan_passes(spark, layout.n_shards, _WEIGHING_PASSES):
                blocks = build_window_blocks(staged_texts, layout, shards).union(
                    _filter_shard_range(sums, shards)
                )
                weights = map_shards(
                    blocks,
                    len(shards),
                    partial(_compute_shard_weights, layout, smoothing),
                )
                parts.append(resources.enter_context(temporary_table(weights)))
            log_backoffs = np.log(
                smoothing.backoff(
                    np.arange(len(layout.models)), 1, smoothing.empty_sums
                )
            )
            return cls(
                reduce(DataFrame.union, parts),
                layout,
                pd.Series(_quantize_nats(log_backoffs), layout.models),
                resources.pop_all(),
            )

    def perplexities(self, texts: DataFrame, head_size: int = HEAD_SIZE) -> DataFrame:
        """Return ``n_words`` and ``perplexity`` per distinct ``text_key``. Perplexity is null for an unknown model.

        Each task deduplicates its texts and sums the weights of the most frequent n-grams locally. Other known
        n-grams are shuffled to their shards of the weight table. If some were rare in training but are frequent
        here, as in boilerplate, their shard is salted across several tasks. All join passes but the last run eagerly.
        """
        spark = texts.sparkSession
        tier_counts = dict(
            blocks_to_rows(self.weights, TIERS, ["tier", "n"])
            .groupBy("tier")
            .sum("n")
            .collect()
        )
        summary = self._summary(tier_counts, head_size)
        keyed = texts.select("model", "text", text_key().alias("text_key"))
        salts, n_passes = self._salts_and_passes(
            keyed, summary, sum(tier_counts.values())
        )
        *eager_passes, last_pass = (
            self._joined(keyed, summary, salts, shards)
            for shards in plan_passes(spark, int(salts.sum()), n_passes)
        )
        with eager_shuffle_cleanup(spark):
            partial_sums = reduce(
                DataFrame.union, map(materialize, eager_passes), last_pass
            )
        sums = partial_sums.groupBy("text_key").agg(
            F.sum("weight").alias("weight"), F.max("n_tokens").alias("n_tokens")
        )
        perplexity = VOCABULARY_SIZE * exp(
            -(col("weight") / col("n_tokens")) / _UNITS_PER_NAT
        )
        n_words = (col("n_tokens") - 1).alias("n_words")
        return sums.select(
            "text_key",
            n_words,
            when(col("weight") != 0, perplexity).alias("perplexity"),
        )

    def _summary(self, tier_counts: dict[int, int], head_size: int) -> "_Summary":
        """Broadcast the n-grams and weights of the top tiers that fit in ``head_size``, and a Bloom filter per shard."""
        cumulative = {
            tier: sum(n for other, n in tier_counts.items() if other >= tier)
            for tier in tier_counts
        }
        head_tiers = [
            tier
            for tier, size in cumulative.items()
            if size <= head_size and tier >= _LOWEST_HEAD_TIER
        ]
        n_cells = (
            min(MAX_FILTER_CELLS, sum(tier_counts.values()) // 3)
            // self.layout.n_shards
            + 1
        )

        def summarize_shards(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for row, shard in enumerate(batch["shard"].to_pylist()):
                    ngrams, weights, ngram_tiers = received(
                        batch.slice(row, 1), WEIGHTS, 3
                    )
                    in_head = np.isin(ngram_tiers, head_tiers)
                    cells = np.zeros(n_cells, np.int64)
                    np.bitwise_or.at(cells, *_bloom_filter_positions(ngrams, n_cells))
                    yield partition_into_blocks(
                        WEIGHTS, shard, [ngrams[in_head], weights[in_head]]
                    )
                    yield partition_into_blocks(
                        CELLS, shard, [shard * n_cells + np.arange(n_cells), cells]
                    )

        blocks = (
            self.weights.where(col("kind") == WEIGHTS)
            .mapInArrow(summarize_shards, BLOCK_SCHEMA)
            .toArrow()
        )
        head, head_weights = received(blocks, WEIGHTS, 2)
        cells = np.zeros((self.layout.n_shards, n_cells), np.int64)
        cells.put(*received(blocks, CELLS, 2))
        broadcast = self.weights.sparkSession.sparkContext.broadcast(
            (pd.Index(head), head_weights.astype("i4"), cells)
        )
        self.resources.callback(broadcast.destroy)
        return _Summary(self.layout, self.empty_weights, broadcast)

    def _salts_and_passes(
        self, keyed: DataFrame, summary: "_Summary", n_ngrams: int
    ) -> tuple[np.ndarray, int]:
        """Estimate each shard's salt count and the number of join passes from a sample of the texts."""

        def emit_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in _deduplicate_batches(batches):
                ngrams = Ngrams.of(batch, summary.layout.order)
                for length, keys in enumerate(ngrams.keys[1:], 1):
                    shards = summary.layout.shards(ngrams, length)
                    _, tail = summary.look_up(keys, shards, ngrams.place >= length - 1)
                    yield pa.record_batch(
                        {
                            "shard": shards[tail],
                            "ngram": keys[tail],
                            "n": np.ones_like(tail),
                        }
                    )
                yield pa.record_batch(
                    {"shard": [-1], "ngram": [0], "n": [len(ngrams.place)]}
                )

        slice_rows = int(
            keyed.sparkSession.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS))
        )
        lookup_counts = (
            keyed.where(col("text_key") % TEXTS_PER_SAMPLE == 0)
            .mapInArrow(emit_lookups, "shard bigint, ngram bigint, n bigint")
            .groupBy("shard", "ngram")
            .agg((F.sum("n") * TEXTS_PER_SAMPLE).alias("n"))
            .groupBy("shard")
            .agg(F.sum("n"), F.sum(when(col("n") > slice_rows, col("n")).otherwise(0)))
        )
        # A shard replica only pays off if it serves at least as many lookups as it has n-grams.
        lookups_per_replica = max(slice_rows, n_ngrams // self.layout.n_shards)
        salts = np.ones(self.layout.n_shards, np.int64)
        n_joined = n_ngrams
        n_tokens = 0
        for shard, n, n_hot in lookup_counts.collect():
            if shard < 0:
                n_tokens = n
            else:
                salts[shard] += max(
                    n // _LOOKUPS_PER_TASK, n_hot // lookups_per_replica
                )
                n_joined += n + (salts[shard] - 1) * n_ngrams // self.layout.n_shards
        return salts, math.ceil(
            n_joined / max(n_tokens * _JOINED_PER_TOKEN, n_ngrams, 1)
        )

    def _joined(
        self,
        keyed: DataFrame,
        summary: "_Summary",
        salts: np.ndarray,
        shard_range: range,
    ) -> DataFrame:
        """Return each text's ``n_tokens`` and its partial ``weight`` over the salted shard ids in ``shard_range``."""
        replica_offsets = lengths_to_offsets(salts)[:-1]
        weights = self.weights.where(col("kind") == WEIGHTS)
        if salts.max() > 1:
            replicas = pa.table(
                {
                    "shard": np.arange(len(salts)),
                    "first": replica_offsets,
                    "salts": salts,
                }
            )
            weights = (
                weights.join(
                    F.broadcast(keyed.sparkSession.createDataFrame(replicas)), "shard"
                )
                .withColumn("_salt", explode(sequence(lit(0), col("salts") - 1)))
                .withColumn("shard", (col("first") + col("_salt")).cast("int"))
                .select(*weights.columns)
            )

        def partition_by_text(
            text_keys: np.ndarray, sums: list[np.ndarray]
        ) -> pa.RecordBatch:
            return partition_into_blocks(
                SCORES,
                shard_range.start + text_keys % len(shard_range),
                [text_keys, *sums],
            )

        def emit_lookups_and_head_scores(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in _deduplicate_batches(batches):
                ngrams = Ngrams.of(batch, summary.layout.order)
                text_keys = batch["text_key"].to_numpy()
                n_tokens = np.diff(ngrams.bounds) - 1
                token_text_keys = np.repeat(text_keys, n_tokens + 1)
                # Every token except the start token backs off from the empty n-gram. Only the first pass adds this.
                log_backoffs = summary.empty_weights.reindex(
                    batch["model"].to_numpy(), fill_value=0
                ).to_numpy()
                head_sums = log_backoffs * n_tokens * (shard_range.start == 0)
                for length, keys in enumerate(ngrams.keys[1:], 1):
                    shards = summary.layout.shards(ngrams, length)
                    salted = (
                        replica_offsets[shards] + token_text_keys % salts[shards]
                        if salts.max() > 1
                        else shards
                    )
                    mask = (
                        (ngrams.place >= length - 1)
                        & (salted >= shard_range.start)
                        & (salted < shard_range.stop)
                    )
                    head_weights, tail = summary.look_up(keys, shards, mask)
                    head_sums += row_sums(head_weights, ngrams.bounds)
                    yield partition_into_blocks(
                        LOOKUPS, salted[tail], [token_text_keys[tail], keys[tail]]
                    )
                yield partition_by_text(
                    text_keys, [head_sums, n_tokens, np.ones_like(n_tokens)]
                )

        def resolve_lookups(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
            (ngrams, ngram_weights, _), (lookup_text_keys, keys) = received(
                blocks, WEIGHTS, 3
            ), received(blocks, LOOKUPS, 2)
            # A Bloom filter false positive gets index -1, which selects the appended zero weight.
            matched_weights = np.append(ngram_weights, 0)[
                pd.Index(ngrams).get_indexer(keys)
            ]
            groups, text_keys = pd.factorize(lookup_text_keys, sort=True)
            (sums,) = sum_by_group(groups, len(text_keys), [matched_weights])
            yield partition_by_text(
                text_keys, [sums, np.zeros_like(sums), np.zeros_like(sums)]
            )
            text_keys, *head_sums = received(blocks, SCORES, 4)
            yield partition_by_text(text_keys, head_sums)

        def aggregate_scores(_: int, blocks: pa.Table) -> Iterator[pa.RecordBatch]:
            score_text_keys, *partial_sums = received(blocks, SCORES, 4)
            groups, text_keys = pd.factorize(score_text_keys)
            # A text scored by several tasks is counted once per task, so divide each sum by the task count.
            weight, n_tokens, n_tasks = sum_by_group(
                groups, len(text_keys), partial_sums
            )
            yield pa.record_batch(
                {
                    "text_key": text_keys,
                    "weight": weight // n_tasks,
                    "n_tokens": n_tokens // n_tasks,
                }
            )

        scores = map_shards(
            keyed.mapInArrow(emit_lookups_and_head_scores, BLOCK_SCHEMA).union(
                _filter_shard_range(weights, shard_range)
            ),
            len(shard_range),
            resolve_lookups,
        )
        return map_shards(
            scores,
            len(shard_range),
            aggregate_scores,
            "text_key bigint, weight bigint, n_tokens bigint",
        )


def discounts(count_freqs: list[int]) -> list[float]:
    """Estimate the discounts for counts 1, 2, and 3 or more from the numbers of n-grams with counts 1 to 4."""
    if not all(count_freqs):
        return _FALLBACK_DISCOUNTS
    scale = count_freqs[0] / (count_freqs[0] + 2 * count_freqs[1])
    estimates = [
        count - (count + 1) * scale * count_freqs[count] / count_freqs[count - 1]
        for count in (1, 2, 3)
    ]
    return estimates if min(estimates) > 0 else _FALLBACK_DISCOUNTS


@dataclass(frozen=True)
class _Smoothing:
    """Model-wide statistics that every shard needs: ``discounts`` by length and count, and the empty n-gram's sums."""

    discounts: np.ndarray
    empty_sums: np.ndarray

    @classmethod
    def of(cls, sums: DataFrame, layout: Layout) -> "_Smoothing":
        count_freqs, totals = np.zeros(
            (2, len(layout.models), layout.order + 2, COUNT_CAP + 1), np.int64
        )
        rows = (
            blocks_to_rows(sums, TALLIES, TALLY_COLUMNS)
            .groupBy("model", "length", "capped")
            .sum("n", "total")
        )
        for model, length, capped, n, total in rows.collect():
            count_freqs[model, length, capped], totals[model, length, capped] = n, total
        table = np.zeros((*count_freqs.shape[:2], 4))
        for model, length in np.ndindex(count_freqs.shape[:2]):
            table[model, length, 1:] = discounts(
                count_freqs[model, length, 1:COUNT_CAP].tolist()
            )
        words = count_freqs[:, 1]
        total = totals[:, 1].sum(axis=1)
        return cls(
            table,
            np.stack(
                [
                    np.zeros_like(total),
                    total,
                    words[:, 1],
                    words[:, 2],
                    words[:, 3:].sum(axis=1),
                ]
            ),
        )

    def backoff(self, models: np.ndarray, length: int, sums: np.ndarray) -> np.ndarray:
        """Return each context's backoff weight for n-grams of this length, or 1 if it has no continuations."""
        discount_mass = sum(
            self.discounts[:, length, count][models] * sums[1 + count]
            for count in (1, 2, 3)
        )
        return np.divide(
            discount_mass, sums[1], out=np.ones(len(models)), where=sums[1] > 0
        )

    def interpolate(
        self,
        models: np.ndarray,
        length: int,
        counts: np.ndarray,
        context_sums: np.ndarray,
        lower_order_probs: np.ndarray | float,
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each n-gram's interpolated probability and the log of its ratio to the backoff probability."""
        discounted_probs = (
            counts - self.discounts[models, length, np.minimum(counts, 3)]
        ) / context_sums[1]
        backoff_probs = self.backoff(models, length, context_sums) * lower_order_probs
        return discounted_probs + backoff_probs, np.log1p(
            discounted_probs / backoff_probs
        )


@dataclass(frozen=True)
class _Summary:
    """Model state for scoring tasks. ``shared`` broadcasts the head n-grams, their weights and the Bloom filters."""

    layout: Layout
    empty_weights: pd.Series
    shared: Broadcast

    def look_up(
        self, keys: np.ndarray, shards: np.ndarray, mask: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return head weights for the n-grams selected by ``mask``, and the indices of those needing a shard lookup."""
        head, head_weights, cells = self.shared.value
        indices = np.flatnonzero(mask)
        n_cells = cells.shape[1]
        cell, bits = _bloom_filter_positions(keys[indices], n_cells)
        candidates = indices[
            cells.take(shards[indices] * n_cells + cell) & bits == bits
        ]
        slots = head.get_indexer(keys[candidates])
        weights = np.zeros(len(keys), np.int64)
        weights[candidates[slots >= 0]] = head_weights[slots[slots >= 0]]
        return weights, candidates[slots < 0]


def _compute_shard_weights(
    layout: Layout, smoothing: _Smoothing, shard: int, blocks: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Interpolate each n-gram order in turn and yield the weights of the n-grams that belong to this shard."""
    counts = ShardCounts.of(layout, shard, blocks)
    counts.add_other_sums(layout, blocks)

    def build_context_weights(
        ngrams: np.ndarray,
        models: np.ndarray,
        length: int,
        gains: np.ndarray,
        sums: np.ndarray,
    ):
        weights = gains + np.log(smoothing.backoff(models, length + 1, sums))
        return np.stack([ngrams, _quantize_nats(weights), np.maximum(sums[0], sums[1])])

    def interpolate_unigrams(
        models: np.ndarray, word_counts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        return smoothing.interpolate(
            models, 1, word_counts, smoothing.empty_sums[:, models], 1 / VOCABULARY_SIZE
        )

    words, models, *word_sums = received(blocks, WORDS, 2 + N_SUMS)
    parts = [
        build_context_weights(
            words, models, 1, interpolate_unigrams(models, word_sums[0])[1], word_sums
        )
    ]
    probs, _ = interpolate_unigrams(
        counts.levels[1].model, counts.sums[0, counts.ngram_slots[1]]
    )
    for length, slots in counts.context_slots.items():
        level = counts.levels[length]
        count = (
            counts.sums[0, counts.ngram_slots[length]]
            if length < layout.order
            else level.count
        )
        probs, gains = smoothing.interpolate(
            level.model, length, count, counts.sums[:, slots], probs[level.suffix]
        )
        if length < layout.order:
            sums = counts.sums[:, counts.ngram_slots[length]]
            parts.append(
                build_context_weights(level.ngram, level.model, length, gains, sums)[
                    :, level.owned
                ]
            )
        else:
            parts.append(np.stack([level.ngram, _quantize_nats(gains), count]))
    ngrams, weights, frequencies = np.hstack(parts)
    sort_order = np.argsort(ngrams)
    tiers = np.log2(frequencies).astype(np.int64)
    yield partition_into_blocks(
        WEIGHTS, shard, [ngrams[sort_order], weights[sort_order], tiers[sort_order]]
    )
    yield partition_into_blocks(TIERS, shard, np.unique(tiers, return_counts=True))


def _quantize_nats(nats: np.ndarray) -> np.ndarray:
    return np.rint(nats * _UNITS_PER_NAT).astype(np.int64)


def _filter_shard_range(blocks: DataFrame, shards: range) -> DataFrame:
    return blocks.where(col("shard").between(shards.start, shards.stop - 1))


def _deduplicate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen = set()
    for batch in rebatch_by_bytes(batches, "text", BATCH_BYTES):
        unseen = {
            key: row
            for row, key in enumerate(batch["text_key"].to_pylist())
            if key not in seen
        }
        seen.update(unseen)
        if unseen:
            yield batch.take(pa.array(unseen.values(), pa.int64()))


def _bloom_filter_positions(
    keys: np.ndarray, n_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's cell index in its shard's Bloom filter and the mask of its two bits in that cell."""
    return (keys >> 20 & 2**32 - 1) * n_cells >> 32, 1 << (keys >> 58 & 63) | 1 << (
        keys >> 52 & 63
    )
