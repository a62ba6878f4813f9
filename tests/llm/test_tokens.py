"""Tests for token counting, storage and packing against the tokenizer libraries run on unsplit texts."""

import random
import zlib
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from deskpulse.llm import jobs, tokenizing, varbyte
from deskpulse.llm.arrays import rebatch_by_bytes
from deskpulse.llm.packing import assemble_sequences, assign_bins, pack_documents
from deskpulse.llm.token_counts import count_tokens
from deskpulse.llm.token_files import read_blocks, read_token_files, write_token_files
from deskpulse.llm.tokenizing import Encoder, resolve_tokenizer_path
from deskpulse.sources.storage import Folder
from deskpulse.sources.tables import MissingInputError
from tests.llm.rows import count_row_occurrences, id_order

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
PIECE_BPE = "piece_bpe_32k.model"


@cache
def library(name: str):
    if name.endswith(".model"):
        processor = sentencepiece.SentencePieceProcessor(
            model_file=resolve_tokenizer_path(name)
        )
        return lambda text: processor.encode(text or "")
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(name))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


def as_bytes(ids: list[int]) -> bytes:
    return np.array(ids, "<u4").tobytes()


def encode_to_lists(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    ids, offsets = encoder.encode(pa.array(texts), end_id=0)
    return [token_ids[:-1].tolist() for token_ids in np.split(ids, offsets[1:-1])]


def make_random_texts(count: int) -> list[str]:
    fragments = [
        *" \n\t\r\v\x1c\x85\xa0\u1680\u2003\u2028\u3000▁.,!'$aZéßΣİ\u0301漢😀07\x00"
    ]
    fragments += [" ", "'s", "the", "<|endoftext|>"]
    rng = random.Random(1)
    return ["".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(count)]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE, PIECE_BPE])
def test_segmentation_and_cache_eviction_preserve_token_ids(monkeypatch, name):
    monkeypatch.setattr(tokenizing, "MAX_KNOWN_SEGMENTS", 500)
    monkeypatch.setattr(tokenizing, "_SEGMENTS_PER_LOOKUP", 700)
    encoder = Encoder(
        Path(resolve_tokenizer_path(name)).read_bytes(), Path(name).suffix
    )
    texts = make_random_texts(8000)
    expected = list(map(library(name), texts))
    assert b" " in encoder.rule[0]
    assert encode_to_lists(encoder, texts) == expected
    assert encoder.count(pa.array(texts)).tolist() == list(map(len, expected))
    assert encode_to_lists(encoder, ["", ""]) == [[], []]


def test_skips_segmentation_when_no_split_rule_is_safe():
    tokenizer = tokenizers.Tokenizer.from_file(resolve_tokenizer_path(BYTE_BPE))
    tokenizer.normalizer = tokenizers.normalizers.Prepend("#")
    texts = make_random_texts(200)
    assert encode_to_lists(Encoder(tokenizer.to_str().encode(), ".json"), texts) == [
        tokenizer.encode(t).ids for t in texts
    ]


def test_batches_are_regrouped_by_bytes():
    lengths = [[936] * 5, [0], [], [5000, 936], [936, 936]]
    batches = [
        pa.record_batch(
            {"text": pa.array(["x" * n for n in text_lengths], pa.string())}
        )
        for text_lengths in lengths
    ]
    assert [len(batch) for batch in rebatch_by_bytes(batches, "text", 2000)] == [
        2,
        2,
        3,
        2,
        1,
    ]


def test_missing_tokenizer_error_includes_filename(tmp_path):
    with pytest.raises(MissingInputError, match="none.json"):
        resolve_tokenizer_path("none.json", str(tmp_path))


@pytest.mark.parametrize("name", [WORD_BPE, PIECE_BPE])
def test_token_counts_match_reference_tokenizer(documents, odd_rows, name):
    counts = count_tokens(
        documents(odd_rows), resolve_tokenizer_path(name), batch_bytes=200
    )
    expected = Counter(
        (doc_id, len((text or "").encode()), len(library(name)(text)))
        for doc_id, text in odd_rows
    )
    assert count_row_occurrences(counts, "doc_id n_bytes n_tokens") == expected


def test_token_count_equal_to_limit_is_not_flagged(spark, samples, sample_rows):
    lengths = {doc_id: len(library(WORD_BPE)(text)) for doc_id, text, *_ in sample_rows}
    counts = jobs.token_counts(spark, str(samples / "sf0.001"), limit=lengths[0])
    assert count_row_occurrences(counts, "doc_id n_tokens over_limit") == Counter(
        (i, n, n > lengths[0]) for i, n in lengths.items()
    )


def test_varbyte_uses_minimum_byte_width():
    control, data = varbyte.encode(np.array([255, 256, 2**16, 2**32 - 1, 0], np.uint32))
    assert control.tolist() == [0b11_10_01_00, 0]
    assert data.tolist() == [255, 0, 1, 0, 0, 1, 255, 255, 255, 255, 0]


@pytest.mark.parametrize("count", [0, 1, 4, 1003])
def test_varbyte_round_trip(count):
    rng = np.random.default_rng(count)
    values = (rng.integers(2**32, size=count) >> rng.integers(32, size=count)).astype(
        np.uint32
    )
    assert varbyte.decode(*varbyte.encode(values), count).tolist() == values.tolist()


def test_token_file_round_trip_preserves_rows_in_id_order(
    spark, documents, odd_rows, tmp_path
):
    folder = Folder(spark, str(tmp_path / "token files"))
    write_token_files(
        documents(odd_rows),
        folder,
        resolve_tokenizer_path(WORD_BPE),
        end_id=70_000,
        tokens_per_file=40_000,
    )
    rows = read_token_files(folder).toArrow().sort_by("start").to_pylist()
    expected = Counter(
        (doc_id, as_bytes([*library(WORD_BPE)(text), 70_000]))
        for doc_id, text in odd_rows
    )
    assert Counter((row["doc_id"], row["ids"]) for row in rows) == expected
    assert [row["doc_id"] for row in rows] == sorted(
        (doc_id for doc_id, _ in odd_rows), key=id_order
    )
    assert [row["start"] for row in rows] == [
        0,
        *accumulate(row["n_tokens"] for row in rows[:-1]),
    ]
    with pytest.raises(ValueError, match="already holds"):
        write_token_files(
            documents([]), folder, resolve_tokenizer_path(WORD_BPE), end_id=1
        )

    first_file, _, *_ = sorted(Path(folder.path).glob("tokens-*"))
    frequencies = Counter(
        np.frombuffer(b"".join(row["ids"] for row in rows), "<u4").tolist()
    )
    ranked_ids = np.frombuffer(
        first_file.read_bytes(), "<u4", len(frequencies), offset=12
    )
    assert ranked_ids.tolist() == sorted(
        frequencies, key=lambda token: (-frequencies[token], token)
    )
    # Corrupt the last byte to verify that the reader rejects the file.
    first_file.write_bytes(first_file.read_bytes()[:-1] + b"\xfe")
    with first_file.open("rb") as stream, pytest.raises(ValueError, match="damaged"):
        list(read_blocks(stream))


def test_token_files_job_reports_offsets_counts_and_checksums(
    spark, samples, sample_rows, output_dir
):
    ids = {
        doc_id: [*library(WORD_BPE)(text), 1]
        for doc_id, text, *_ in sorted(sample_rows)
    }
    starts = accumulate(map(len, ids.values()), initial=0)
    expected = Counter(
        (i, start, len(ids[i]), zlib.crc32(as_bytes(ids[i])))
        for i, start in zip(ids, starts)
    )
    report = jobs.token_files(spark, str(samples / "sf0.001"), output_dir)
    assert count_row_occurrences(report, "doc_id start n_tokens ids_crc32") == expected
    assert sum(
        file.stat().st_size for file in Path(output_dir).rglob("*.bin")
    ) < 1.7 * sum(map(len, ids.values()))


def test_assign_bins_pairs_large_items_and_uses_best_fit_for_small_items():
    lengths = [5, 7, 9, 6, 12, 3, 4, 2]
    assert assign_bins(lengths, 12) == [
        (2, 7),
        (2, 0),
        (1, 0),
        (3, 0),
        (0, 0),
        (1, 9),
        (3, 6),
        (3, 10),
    ]
    assert assign_bins([4, 4, 4], 12) == [(0, 8), (0, 4), (0, 0)]
    assert assign_bins([], 12) == []


def expected_pieces(rows: list[tuple], capacity: int) -> Counter:
    pieces = Counter()
    for doc_id, text, *_ in rows:
        ids = [*library(BYTE_BPE)(text), 0]
        ends = range(len(ids), 0, -capacity)[::-1]
        for piece, (start, end) in enumerate(zip([0, *ends], ends)):
            pieces[
                doc_id, piece, start, end - start, zlib.crc32(as_bytes(ids[start:end]))
            ] += 1
    return pieces


def sequence_lengths(pieces: list[dict]) -> list[int]:
    """Return the length of each packed sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == lengths[piece["sequence_id"]]
        lengths[piece["sequence_id"]] += piece["length"]
    return list(lengths.values())


def test_packing_preserves_all_tokens(documents, odd_rows):
    rows = [*odd_rows, *((20 + n, " a" * n) for n in (62, 63, 64, 127, 128))]
    packed_df = pack_documents(
        documents(rows),
        resolve_tokenizer_path(BYTE_BPE),
        0,
        capacity=64,
        shard_bytes=100_000,
    ).cache()
    assert count_row_occurrences(
        packed_df.select("*", jobs.ids_crc32()), "doc_id piece start length ids_crc32"
    ) == expected_pieces(rows, 64)
    pieces = packed_df.toArrow().to_pylist()
    assert max(sequence_lengths(pieces)) == 64
    sequences = dict(
        count_row_occurrences(assemble_sequences(packed_df), "sequence_id ids").keys()
    )
    assert all(
        sequences[piece["sequence_id"]][4 * piece["offset"] :].startswith(piece["ids"])
        for piece in pieces
    )
    packed_df.unpersist()


def test_packing_achieves_high_utilization_on_sample(spark, samples, sample_rows):
    pieces = (
        jobs.packed_sequences(spark, str(samples / "sf0.001")).toArrow().to_pylist()
    )
    assert Counter(tuple(piece.values())[:5] for piece in pieces) == expected_pieces(
        sample_rows, 2048
    )
    lengths = sequence_lengths(pieces)
    assert max(lengths) == 2048
    assert sum(lengths) > 0.98 * 2048 * len(lengths)


def test_empty_input_produces_no_tokens(spark, documents, output_dir):
    empty_df = documents([])
    tokenizer_path = resolve_tokenizer_path(BYTE_BPE)
    folder = Folder(spark, output_dir)
    assert count_tokens(empty_df, tokenizer_path).collect() == []
    assert pack_documents(empty_df, tokenizer_path, 0).collect() == []
    write_token_files(empty_df, folder, tokenizer_path, 0)
    assert read_token_files(folder).collect() == []
