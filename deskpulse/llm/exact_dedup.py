"""Incremental exact deduplication against a persistent digest index."""

import hashlib
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lower,
    monotonically_increasing_id,
    regexp_replace,
    sha2,
    struct,
    unhex,
)

from deskpulse.llm.corpus import doc_order, text_hash, text_or_empty, texts
from deskpulse.operators.joins import salted_join
from deskpulse.sources.storage import Folder, materialize

DIGESTS_PER_BUCKET = 2_000_000
MIN_BUCKETS = 16

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"


def text_digest() -> Column:
    """Return the binary SHA-256 digest of the text after collapsing each whitespace run to a single space."""
    return unhex(sha2(regexp_replace(text_or_empty(), _IRREGULAR_SPACE, " "), 256))


class DigestIndex:
    """A persistent index mapping each text digest seen so far to its canonical document id.

    It is stored as a Parquet table bucketed and sorted by digest. Each batch is repartitioned to match the buckets
    and sort-merge joined, so the index is never shuffled or rewritten. Concurrent writers are not supported.
    """

    def __init__(self, folder: Folder, expected_texts: int = 0):
        """Open the index in ``folder``, or create one with enough buckets for a total of ``expected_texts``."""
        self.spark = folder.spark
        # Reading bucketed files requires the original bucket count, so it is stored in the folder name.
        bucket_counts = [
            int(name.removeprefix("buckets-")) for name in folder.names("buckets-*")
        ]
        self.buckets = (
            bucket_counts[0]
            if bucket_counts
            else max(MIN_BUCKETS, math.ceil(expected_texts / DIGESTS_PER_BUCKET))
        )
        table_folder = folder / f"buckets-{self.buckets}"
        table_folder.create()
        self.table = (
            "digest_index_" + hashlib.sha256(table_folder.uri.encode()).hexdigest()[:16]
        )
        location = table_folder.path.replace("\\", "\\\\").replace("'", "\\'")
        self.spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.table} (digest BINARY, keep_id BIGINT) USING parquet
            CLUSTERED BY (digest) SORTED BY (digest) INTO {self.buckets} BUCKETS LOCATION '{location}'"""
        )

    def read(self) -> DataFrame:
        """Refresh the table and return all current entries as ``digest`` and ``keep_id``."""
        self.spark.catalog.refreshTable(self.table)
        return self.spark.table(self.table).hint("merge")

    def deduplicate(self, docs: DataFrame) -> DataFrame:
        """Flag duplicates within a batch and against the index, and add the new digests to the index.

        Texts are compared after collapsing whitespace runs. A document from an earlier batch takes precedence;
        otherwise the smallest id is kept. For each input row, return ``doc_id``, ``keep_id``,
        ``group_size`` (within the batch), ``kept``, ``text_sha256`` and ``text_hash``. This is idempotent:
        rerunning a batch, even after a failure, adds no duplicate entries and returns the same result.

        Null text is treated as empty, null ids sort last, and exactly one of a set of identical rows is kept.
        """
        digests = materialize(
            texts(docs).select(
                "doc_id",
                text_hash().alias("text_hash"),
                text_digest().alias("digest"),
                monotonically_increasing_id().alias("row"),
            )
        )
        first_row = F.min(
            struct(doc_order().alias("order"), "text_hash", "row", "doc_id")
        )
        groups = materialize(
            digests.groupBy("digest").agg(
                first_row.alias("first"), count("*").alias("count")
            )
        )
        self._add(groups.select("digest", "first.doc_id"))

        indexed_groups = groups.repartition(self.buckets, "digest").join(
            self.read(), "digest"
        )
        joined = salted_join(digests, indexed_groups, ["digest"], counts=groups)
        return joined.select(
            "doc_id",
            "keep_id",
            col("count").alias("group_size"),
            (
                (col("row") == col("first.row"))
                & col("doc_id").eqNullSafe(col("keep_id"))
            ).alias("kept"),
            lower(F.hex("digest")).alias("text_sha256"),
            "text_hash",
        )

    def compacted(self, folder: Folder, expected_texts: int = 0) -> "DigestIndex":
        """Compact the index into a new folder, resizing the bucket count and writing one sorted file per bucket.

        Compaction is needed because each batch adds a file per bucket and an index's bucket count is fixed.
        The source index is unchanged, and an interrupted copy can be resumed by calling this again.
        """
        entries = self.read()
        new_index = DigestIndex(folder, max(expected_texts, entries.count()))
        new_index._add(entries)
        return new_index

    def _add(self, entries: DataFrame) -> None:
        """Append the (digest, canonical id) entries missing from the index. Input digests must be distinct."""
        new_entries = entries.repartition(self.buckets, "digest").join(
            self.read(), "digest", "left_anti"
        )
        new_entries.write.insertInto(self.table)
