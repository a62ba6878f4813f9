"""Read and write a tokenized corpus as compact binary files.

Token ids are replaced by their corpus frequency rank, most frequent first, so most take one byte in
``varbyte`` encoding. Each file can be decoded independently. All integers are little-endian::

    file    magic, u32 n, n x u32 token id by rank, then blocks until EOF
    block   u32 n_documents, u64 n_tokens, u64 body size in bytes, u32 CRC-32 of the body, body
    body    n_documents x (i64 doc_id, u8 has_id, u32 n_tokens), control bytes, data bytes

A Parquet table named ``manifest`` in the same folder lists the files in order with their starting token
offsets. It is written last, so a folder without a manifest is incomplete.
"""

import math
import re
import struct
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain
from typing import BinaryIO

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, xxhash64

from deskpulse.llm.arrays import (
    lengths_to_offsets,
    rebatch_by_bytes,
    from_binary,
    to_binary,
)
from deskpulse.llm.corpus import texts
from deskpulse.llm.tokenizing import TOKENIZER_BATCH_BYTES, SharedTokenizer
from deskpulse.llm.varbyte import decode, encode
from deskpulse.sources.storage import Folder, materialize
from deskpulse.sources.tables import require_path

TOKENS_PER_FILE = 2**24

_MAGIC = b"DPTOKEN1"
_FILE_HEADER = "<8sI"
_BLOCK_HEADER = "<IQQI"
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("has_id", "?"), ("n_tokens", "<u4")])
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, n_bytes bigint"


def write_token_files(
    docs: DataFrame,
    folder: Folder,
    tokenizer_path: str,
    end_id: int,
    tokens_per_file: int = TOKENS_PER_FILE,
) -> None:
    """Tokenize documents, append ``end_id`` to each, and write them to a new folder in ``doc_id`` order.

    Each text is tokenized once. The token ids are staged and ranked by corpus frequency, and documents are
    range-partitioned into files of about ``tokens_per_file``. Each task commits its file by renaming it once
    complete, and retries are idempotent. Executors access the folder through PyArrow file systems.

    A null or empty text yields only ``end_id``. Duplicate rows are preserved, rows with the same id are adjacent
    in a deterministic order, and null ids sort last. Empty input produces only a manifest.
    """
    if (folder / "manifest" / "_SUCCESS").exists():
        raise ValueError(f"{folder.path} already holds token files")
    spark = docs.sparkSession
    tokenizer = SharedTokenizer.load(docs.sparkSession, tokenizer_path)
    id_type = tokenizer.id_type(end_id)
    uri = folder.uri

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "text", TOKENIZER_BATCH_BYTES):
            ids, offsets = tokenizer.encoder().encode(batch["text"], end_id)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": to_binary(ids.astype(id_type), offsets),
                }
            )

    tokenized = texts(docs).mapInArrow(tokenize, "doc_id bigint, ids binary")
    staged = materialize(
        tokenized.withColumn("tie_break", xxhash64("ids")), compression="zstd"
    )
    frequencies = _count_token_frequencies(
        staged, id_type, max(tokenizer.n_ids, end_id + 1)
    )
    rank_to_id = frequencies["id"].to_numpy().astype("<u4")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        blocks = rebatch_by_bytes(batches, "ids")
        if (first := next(blocks, None)) is not None:
            file_name = f"tokens-{TaskContext.get().partitionId():08}.bin"
            yield pa.RecordBatch.from_pylist(
                [
                    _write_file(
                        uri, file_name, chain([first], blocks), id_type, rank_to_id
                    )
                ]
            )

    folder.create()
    sort_keys = asc_nulls_last("doc_id"), "tie_break"
    n_files = max(1, math.ceil(frequencies["count"].to_numpy().sum() / tokens_per_file))
    sorted_docs = staged.repartitionByRange(n_files, *sort_keys).sortWithinPartitions(
        *sort_keys
    )
    files = (
        sorted_docs.mapInArrow(write_partition, _MANIFEST_SCHEMA)
        .toArrow()
        .sort_by("file")
    )
    manifest = files.append_column(
        "start", [lengths_to_offsets(files["n_tokens"].to_numpy())[:-1]]
    )
    spark.createDataFrame(manifest).coalesce(1).write.parquet(
        (folder / "manifest").path, mode="append"
    )


def read_token_files(folder: Folder) -> DataFrame:
    """Read all documents from a folder of token files.

    Returns ``doc_id``, ``start`` (the document's token offset in the corpus), ``n_tokens`` and ``ids``
    (little-endian unsigned 32-bit). A corrupt or truncated file fails the job.
    """
    require_path(folder / "manifest" / "_SUCCESS", "the manifest of the token files")
    manifest = folder.spark.read.schema(f"{_MANIFEST_SCHEMA}, start bigint").parquet(
        (folder / "manifest").path
    )
    uri = folder.uri

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, path = _resolve_filesystem(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            start = entry["start"]
            with file_system.open_input_stream(f"{path}/{entry['file']}") as stream:
                for doc_ids, ids, offsets in read_blocks(stream):
                    columns = (
                        doc_ids,
                        start + offsets[:-1],
                        np.diff(offsets),
                        to_binary(ids, offsets),
                    )
                    yield pa.record_batch(
                        list(columns), names=["doc_id", "start", "n_tokens", "ids"]
                    )
                    start += offsets[-1]
            if start != entry["start"] + entry["n_tokens"]:
                raise ValueError(
                    f"{entry['file']} doesn't hold the tokens that the manifest lists"
                )

    partitioned_manifest = manifest.repartition(max(1, manifest.count()))
    return partitioned_manifest.mapInArrow(
        read_partition, "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    )


def read_blocks(stream: BinaryIO) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray]]:
    """Decode one file without Spark, yielding each block's document ids, token ids and document offsets."""
    magic, n_ranks = struct.unpack(
        _FILE_HEADER, stream.read(struct.calcsize(_FILE_HEADER))
    )
    if magic != _MAGIC:
        raise ValueError("not a token file")
    rank_to_id = np.frombuffer(stream.read(4 * n_ranks), "<u4")
    while header := stream.read(struct.calcsize(_BLOCK_HEADER)):
        n_documents, n_tokens, n_bytes, checksum = struct.unpack(_BLOCK_HEADER, header)
        body = stream.read(n_bytes)
        if zlib.crc32(body) != checksum:
            raise ValueError("a block of a token file is damaged")
        documents = np.frombuffer(body, _DOCUMENT_DTYPE, n_documents)
        control, data = np.split(
            np.frombuffer(body, np.uint8, offset=documents.nbytes),
            [(n_tokens + 3) // 4],
        )
        doc_ids = pa.array(documents["doc_id"].copy(), mask=~documents["has_id"])
        yield doc_ids, rank_to_id.take(
            decode(control, data, n_tokens)
        ), lengths_to_offsets(documents["n_tokens"].astype(np.int64))


def _count_token_frequencies(
    staged: DataFrame, id_type: str, vocab_size: int
) -> pa.Table:
    """Return the count of each observed token id, most frequent first. The result is bounded by the vocabulary size."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(vocab_size, np.int64)
        for batch in rebatch_by_bytes(batches, "ids"):
            counts += np.bincount(
                from_binary(batch["ids"], id_type)[0], minlength=vocab_size
            )
        yield pa.record_batch(
            {"id": np.flatnonzero(counts), "count": counts[counts > 0]}
        )

    partial_counts = staged.select("ids").mapInArrow(
        count_partition, "id bigint, count bigint"
    )
    totals = partial_counts.groupBy("id").agg(F.sum("count").alias("count")).toArrow()
    return totals.sort_by([("count", "descending"), ("id", "ascending")])


def _write_file(
    uri: str,
    name: str,
    blocks: Iterable[pa.RecordBatch],
    id_type: str,
    rank_to_id: np.ndarray,
) -> dict:
    """Write one token file and return its manifest entry."""
    id_to_rank = np.zeros(rank_to_id.max() + 1, np.uint32)
    id_to_rank[rank_to_id] = np.arange(len(rank_to_id))
    file_system, path = _resolve_filesystem(uri)
    temp_path = f"{path}/_unfinished-{uuid.uuid4().hex}"
    n_documents = 0
    n_tokens = 0
    with file_system.open_output_stream(temp_path) as stream:
        stream.write(
            struct.pack(_FILE_HEADER, _MAGIC, len(rank_to_id)) + rank_to_id.tobytes()
        )
        for block in blocks:
            ids, offsets = from_binary(block["ids"], id_type)
            documents = np.zeros(len(block), _DOCUMENT_DTYPE)
            documents["doc_id"] = block["doc_id"].fill_null(0)
            documents["has_id"] = block["doc_id"].is_valid()
            documents["n_tokens"] = np.diff(offsets)
            body = b"".join(
                part.tobytes() for part in (documents, *encode(id_to_rank.take(ids)))
            )
            stream.write(
                struct.pack(
                    _BLOCK_HEADER, len(block), len(ids), len(body), zlib.crc32(body)
                )
                + body
            )
            n_documents, n_tokens = n_documents + len(block), n_tokens + len(ids)
        n_bytes = stream.tell()
    file_system.move(temp_path, f"{path}/{name}")
    return {
        "file": name,
        "n_documents": n_documents,
        "n_tokens": n_tokens,
        "n_bytes": n_bytes,
    }


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    file_system, path = FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))
    return file_system, path.rstrip("/")
