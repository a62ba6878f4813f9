"""Per-document token counts."""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from deskpulse.llm.arrays import rebatch_by_bytes
from deskpulse.llm.corpus import texts
from deskpulse.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer


def count_tokens(
    docs: DataFrame, tokenizer_path: str, batch_bytes: int = TOKENIZER_BATCH_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row. Counts match tokenizing the full text.

    Rows are rebatched to about ``batch_bytes`` regardless of text length, and texts are split only at token
    boundaries. Only the counts are sent back to the JVM, and there is no shuffle.

    A null text has zero bytes and tokens. Each input row yields one output row, even with a null or duplicate id.
    """
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)

    def count_batch_tokens(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", batch_bytes):
            n_bytes = pc.binary_length(batch["text"]).cast(pa.int64())
            n_tokens = tokenizer.encoder().count(batch["text"])
            yield pa.record_batch(
                {"doc_id": batch["doc_id"], "n_bytes": n_bytes, "n_tokens": n_tokens}
            )

    return texts(docs).mapInArrow(
        count_batch_tokens, "doc_id bigint, n_bytes bigint, n_tokens bigint"
    )
