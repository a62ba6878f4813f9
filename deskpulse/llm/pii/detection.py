"""Detect and mask PII in a corpus."""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    length,
    lit,
    octet_length,
    pmod,
    substring,
)

from deskpulse.llm.arrays import rebatch_by_bytes
from deskpulse.llm.corpus import texts, uniform
from deskpulse.llm.pii.examples import make_examples
from deskpulse.llm.pii.patterns import KINDS, Span, is_plausible, find_standard_spans
from deskpulse.llm.pii.tagger import Tagger

MAX_TRAINING_DOCUMENTS = 1000
_TRAINING_CHARS_PER_DOCUMENT = 2000
_EXAMPLES = 8000

_SPANS_TYPE = pa.list_(
    pa.struct(
        {
            "kind": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "is_standard": pa.bool_(),
        }
    )
)


def fit_tagger(
    docs: DataFrame, max_documents: int = MAX_TRAINING_DOCUMENTS, seed: int = 0
) -> Tagger:
    """Train a tagger on an unlabelled corpus, using excerpts from at most ``max_documents`` documents.

    If hand-labelled spans are available, call ``Tagger.train`` on those instead.
    """
    docs_with_rand = texts(docs).withColumn(
        "draw", uniform(seed, "doc_id", octet_length("text"))
    )
    sampled = docs_with_rand.where(col("draw") * docs.count() < 2 * max_documents)
    max_offset = greatest(length("text") - _TRAINING_CHARS_PER_DOCUMENT, lit(0))
    excerpt = substring(
        "text", pmod(F.hash("draw"), max_offset + 1) + 1, _TRAINING_CHARS_PER_DOCUMENT
    )
    excerpts = (
        sampled.select("draw", excerpt.alias("excerpt"))
        .orderBy("draw", "excerpt")
        .limit(max_documents)
    )
    return Tagger.train(
        make_examples([row.excerpt for row in excerpts.collect()], _EXAMPLES, seed),
        seed=seed,
    )


def detect_pii(docs: DataFrame, tagger: Tagger, mask: bool = False) -> DataFrame:
    """Detect email addresses, IP addresses, card numbers and phone numbers in each document.

    Returns ``doc_id`` and ``spans``, sorted by kind and start. Each span has ``kind``, ``start``, ``end`` and
    ``is_standard``. All standard pattern matches are kept. The tagger scans the full text, and its spans are added
    if they are well-formed and overlap no pattern match. If ``mask`` is set, the output also includes ``text``, with
    each span replaced by a placeholder such as ``[EMAIL]``. No shuffle is required.

    Null or empty text has no spans. Each input row yields one output row, even if its id is null or duplicated.
    """

    def detect_in_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text"):
            batch_texts = batch["text"].to_pylist()
            batch_spans = list(
                map(_reconcile_spans, batch_texts, tagger.tag(batch_texts))
            )
            span_rows = [
                [(*span, is_standard) for span, is_standard in spans.items()]
                for spans in batch_spans
            ]
            masked = (
                {
                    "text": pa.array(
                        map(_mask_spans, batch_texts, batch_spans), pa.string()
                    )
                }
                if mask
                else {}
            )
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "spans": pa.array(span_rows, _SPANS_TYPE)}
                | masked
            )

    schema = "doc_id bigint, spans array<struct<kind: string, start: bigint, end: bigint, is_standard: boolean>>"
    return texts(docs).mapInArrow(
        detect_in_partition, f"{schema}, text string" if mask else schema
    )


def _reconcile_spans(text: str, tagged: list[Span]) -> dict[Span, bool]:
    """Merge pattern and tagger spans into a sorted mapping from span to whether a standard pattern matched it."""
    spans, is_covered = dict.fromkeys(find_standard_spans(text), True), bytearray(
        len(text)
    )
    for _, start, end in spans:
        is_covered[start:end] = b"\1" * (end - start)
    spans |= {
        span: False
        for span in tagged
        if not any(is_covered[span.start : span.end]) and is_plausible(text, span)
    }
    return {
        span: spans[span]
        for span in sorted(spans, key=lambda span: (KINDS.index(span.kind), span.start))
    }


def _mask_spans(text: str, spans: dict[Span, bool]) -> str:
    """Replace each span with a placeholder for its kind. Overlapping spans share the first span's placeholder."""
    parts, cursor = [], 0
    for kind, start, end in sorted(spans, key=lambda span: span.start):
        if start >= cursor:
            parts += [text[cursor:start], f"[{kind.upper()}]"]
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
