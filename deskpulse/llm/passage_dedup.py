"""Removing long passages that the corpus has already had, with a sparse suffix array (after Lee et al., 2022)."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    lag,
    lead,
    lit,
    pmod,
    struct,
    xxhash64,
)

from deskpulse.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    concat_ranges,
    positions_to_rows,
    row_sums,
    to_binary,
)
from deskpulse.llm.corpus import doc_order, text_hash, texts
from deskpulse.llm.suffixes import (
    MATCH_SCHEMA,
    SUFFIX_SCHEMA,
    Anchors,
    find_matches_in_shard,
)
from deskpulse.llm.words import LANE_BYTES, Words
from deskpulse.operators.joins import salted_join
from deskpulse.sources.storage import materialize, eager_shuffle_cleanup

SUFFIXES_PER_SHARD = 50_000
# An anchor is split over shards once it would fill more than this fraction of one.
_PARTS_PER_SHARD = 10

_DOCUMENT_KEY = ["doc_order", "text_hash"]
_RESULT_SCHEMA = (
    "doc_id bigint, n_words bigint, n_repeated_words bigint, n_removed_words bigint, "
    "removed array<struct<start: bigint, end: bigint>>, text string"
)


def remove_repeated_passages(
    docs: DataFrame,
    min_words: int = 50,
    window: int = 32,
    shard_size: int = SUFFIXES_PER_SHARD,
) -> DataFrame:
    """Cut out every word that lies in a run of ``min_words`` words that has occurred before.

    "Before" is in a document with a smaller id, or earlier in the same one. Words are compared exactly,
    by their hashes, and the white space between them doesn't matter. About two in ``window`` suffixes
    are kept, and only those whose first words occur twice are sorted. Texts are shuffled once.

    Returns per document ``doc_id``, ``n_words``, ``n_repeated_words`` (first occurrences included),
    ``n_removed_words``, the ``removed`` spans in code points, and the ``text`` that is left. A null text is an
    empty one. Rows that agree in id and text are one document, and those without an id come last.
    """
    if not 1 <= window <= min_words:
        raise ValueError("the window must be from one word to the length of a run")
    identified = texts(docs).select(
        doc_order().alias("doc_order"), text_hash().alias("text_hash"), "doc_id", "text"
    )
    # As one struct, the documents look alike to both joins below, which therefore share this shuffle.
    distinct = identified.groupBy(*_DOCUMENT_KEY).agg(
        first(struct("doc_id", "text")).alias("document")
    )

    def take_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words, doc = (
                Words.of(batch["text"]),
                pc.list_parent_indices(batch["anchors"]).to_numpy(),
            )
            shared = pa.RecordBatch.from_struct_array(batch["anchors"].flatten())
            contexts = Anchors.of(words, min_words, window).contexts(
                words.bounds[doc] + shared["place"].to_numpy()
            )
            identity = {name: batch[name].take(doc) for name in _DOCUMENT_KEY}
            yield pa.record_batch(
                identity | dict(zip(shared.column_names, shared.columns)) | contexts
            )

    def compare(shard: pa.Table) -> pa.Table:
        return find_matches_in_shard(shard, min_words, window)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(_remove_duplicate_spans, rebatch_by_bytes(batches, "text"))

    anchored = distinct.join(
        _find_shared_anchors(identified, min_words, window, shard_size), _DOCUMENT_KEY
    )
    suffixes = anchored.select(*_DOCUMENT_KEY, "document.text", "anchors").mapInArrow(
        take_suffixes, SUFFIX_SCHEMA
    )
    matches = _resolve_cross_shard_runs(
        suffixes.groupBy("shard").applyInArrow(compare, MATCH_SCHEMA)
    )
    spans = matches.groupBy(*_DOCUMENT_KEY).agg(
        collect_list(struct("start", "end", "is_later")).alias("spans")
    )
    return (
        distinct.join(spans, _DOCUMENT_KEY, "left")
        .select("document.*", "spans")
        .mapInArrow(cut, _RESULT_SCHEMA)
    )


def _find_shared_anchors(
    identified: DataFrame, min_words: int, window: int, shard_size: int
) -> DataFrame:
    """Per document, the ``anchors`` whose phrase is another anchor's too, each with the shard that will sort it."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            words = Words.of(batch["text"])
            anchors = Anchors.of(words, min_words, window)
            doc = positions_to_rows(anchors.places, words.bounds)
            found = {
                "place": anchors.places - words.bounds[doc],
                "phrase": anchors.phrases.view(np.int64),
            }
            yield pa.record_batch(
                {name: batch[name].take(doc) for name in _DOCUMENT_KEY} | found
            )

    with eager_shuffle_cleanup(identified.sparkSession):
        schema = "doc_order bigint, text_hash bigint, place bigint, phrase bigint"
        anchors = materialize(identified.drop("doc_id").mapInArrow(find, schema))
        shared = materialize(anchors.groupBy("phrase").count().where("count > 1"))
    n_shards = math.ceil((shared.agg(F.sum("count")).first()[0] or 1) / shard_size)
    n_parts = ceil(col("count") * _PARTS_PER_SHARD / shard_size)
    shard = pmod(
        xxhash64("phrase", pmod(xxhash64(*_DOCUMENT_KEY, "place"), n_parts)),
        lit(n_shards),
    )
    anchor = struct("place", shard.alias("shard"), (n_parts > 1).alias("is_split"))
    placed = salted_join(anchors, shared, ["phrase"], counts=shared)
    return placed.groupBy(*_DOCUMENT_KEY).agg(collect_set(anchor).alias("anchors"))


def _resolve_cross_shard_runs(matches: DataFrame) -> DataFrame:
    """Compare the runs of split anchors across shards. Each shard has sent one occurrence of a run at most."""
    is_decided = col("open_run").isNull()
    meeting = coalesce("open_run", xxhash64(*_DOCUMENT_KEY, "start"))
    same_run = Window.partitionBy(meeting).orderBy(*_DOCUMENT_KEY, "start")
    compared = matches.withColumns(
        {
            "has_earlier": lag("open_run").over(same_run),
            "has_later": lead("open_run").over(same_run),
        }
    )
    repeated = compared.where(
        is_decided | coalesce("has_earlier", "has_later").isNotNull()
    )
    return repeated.withColumn(
        "is_later", col("is_later") | col("has_earlier").isNotNull()
    )


def _remove_duplicate_spans(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Cut the words of later occurrences out of each text, together with the white space after them."""
    words = Words.of(batch["text"])
    spans = batch["spans"].flatten()
    first_words = words.bounds[pc.list_parent_indices(batch["spans"]).to_numpy()]
    starts, ends = (
        first_words + spans.field(name).to_numpy() for name in ("start", "end")
    )
    is_later = spans.field("is_later").to_numpy(zero_copy_only=False)
    repeated = _span_mask(starts, ends, len(words.starts))
    removed = _span_mask(starts[is_later], ends[is_later], len(words.starts))

    text_ends = words.text_starts[1:] - LANE_BYTES
    word_starts = words.starts[removed]
    next_starts = np.append(words.starts, len(words.data))[1:][removed]
    word_ends = np.minimum(
        next_starts, text_ends[positions_to_rows(word_starts, words.text_starts)]
    )
    cut_starts = word_starts[word_starts != np.roll(word_ends, 1)]
    cut_ends = word_ends[word_ends != np.roll(word_starts, -1)]
    cuts_by_text = np.searchsorted(cut_starts, words.text_starts)

    is_left = np.ones(len(words.data), bool)
    is_left[concat_ranges(cut_starts, cut_ends - cut_starts)] = False
    is_left[concat_ranges(text_ends, np.full(len(batch), LANE_BYTES))] = False
    n_left = (
        text_ends
        - words.text_starts[:-1]
        - row_sums(cut_ends - cut_starts, cuts_by_text)
    )

    continuation_bytes = np.flatnonzero(words.data & 0xC0 == 0x80)
    places = np.stack(
        [np.repeat(words.text_starts[:-1], np.diff(cuts_by_text)), cut_starts, cut_ends]
    )
    code_points = places - np.searchsorted(continuation_bytes, places)
    cuts = pa.StructArray.from_arrays(
        list(code_points[1:] - code_points[0]), ["start", "end"]
    )
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_words": words.counts,
            "n_repeated_words": row_sums(repeated, words.bounds),
            "n_removed_words": row_sums(removed, words.bounds),
            "removed": pa.ListArray.from_arrays(cuts_by_text.astype(np.int32), cuts),
            "text": to_binary(words.data[is_left], lengths_to_offsets(n_left)).view(
                pa.string()
            ),
        }
    )


def _span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Which of so many places lie in any of the spans."""
    return (
        np.cumsum(
            np.bincount(starts, minlength=size + 1)
            - np.bincount(ends, minlength=size + 1)
        )[:size]
        > 0
    )
