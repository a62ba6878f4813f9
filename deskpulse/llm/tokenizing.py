"""Tokenize Arrow batches with a trained tokenizer, producing exactly the same ids as encoding each full text.

Texts are split into roughly word-sized segments at boundaries that no token spans. Words repeat often in
prose, so each worker encodes a segment once and caches its token ids. This is several times faster than
encoding full texts, and a very long text needs no more memory than a batch.
"""

import os
import random
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers
from pyspark import Broadcast
from pyspark.sql import SparkSession

from deskpulse.llm.arrays import (
    lengths_to_offsets,
    from_binary,
    concat_ranges,
    row_sums,
    to_binary,
)
from deskpulse.sources.tables import MissingInputError

TOKENIZER_DIR_VARIABLE = "TOKENIZER_DIR"

# Larger than other batches, because the segment cache's hash table is rebuilt for each batch.
TOKENIZER_BATCH_BYTES = 4 * 2**20
MAX_KNOWN_SEGMENTS = 800_000
_SEGMENTS_PER_LOOKUP = 1_000_000
_SEGMENTS_PER_CALL = 256
_PLAIN_WORD = r"^ \pL+$"

# (whitespace, punctuation), finest first. Split before whitespace after a visible character, or punctuation after a letter.
_SPLIT_RULES = ((b" \t\r\n", b".,;:!?*#$%&"), (b" ", b""), (b"", b""))
# Fragments that tokenizers handle differently. A split rule must preserve the token ids of random combinations of them.
_PROBES = (
    " ",
    "  ",
    "\n",
    "\r\n",
    "\t",
    "\xa0",
    "a",
    "The",
    " of",
    "é",
    "e\u0301",
    "Σ",
    "漢",
    "1",
    "23",
    "'s",
    "-",
)


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ.get(TOKENIZER_DIR_VARIABLE, "")) / name
    if not path.is_file():
        raise MissingInputError(
            f"no tokenizer at {path}: name its folder, or set {TOKENIZER_DIR_VARIABLE}"
        )
    return str(path)


class _TokenizersModel:
    lead = ""

    def __init__(self, content: bytes):
        # Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = tokenizers.Tokenizer.from_buffer(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        vocab = self.tokenizer.get_vocab()
        word_suffix = getattr(self.tokenizer.model, "end_of_word_suffix", None)
        self.n_ids = max(vocab.values()) + 1
        self.word_starts = [
            token_id
            for token, token_id in vocab.items()
            if not word_suffix and token[:1] in ("Ġ", "▁")
        ]
        self.word_ends = [
            token_id
            for token, token_id in vocab.items()
            if word_suffix and token.endswith(word_suffix)
        ]
        self.unusual_tokens = [
            token.content
            for token in self.tokenizer.get_added_tokens_decoder().values()
        ]

    def encode(self, segments: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in self.tokenizer.encode_batch_fast(
                segments, add_special_tokens=False
            )
        ]


class _SentencePieceModel:
    # SentencePiece prepends a space to every text. Adding it explicitly avoids special-casing the first segment.
    lead = " "

    def __init__(self, content: bytes):
        self.processor = sentencepiece.SentencePieceProcessor(model_proto=content)
        self.n_ids = self.processor.get_piece_size()
        pieces = [
            self.processor.id_to_piece(token_id).replace("▁", " ")
            for token_id in range(self.n_ids)
        ]
        self.word_starts = [
            token_id for token_id, piece in enumerate(pieces) if piece[:1] == " "
        ]
        self.word_ends = []
        self.unusual_tokens = [piece for piece in pieces if " " in piece.lstrip(" ")]

    def encode(self, segments: list[str]) -> list[list[int]]:
        return self.processor.encode(
            [segment[1:] for segment in segments], num_threads=1
        )


_MODELS = {".json": _TokenizersModel, ".model": _SentencePieceModel}


class Encoder:
    """Encodes batches of texts without special tokens, truncation or padding.

    Texts are split using the finest rule that is safe for the tokenizer, or left unsplit if no rule is safe.
    """

    def __init__(self, content: bytes, suffix: str):
        self._model = _MODELS[suffix](content)
        self._starts_word = np.isin(
            np.arange(self._model.n_ids), self._model.word_starts
        )
        self._ends_word = np.isin(np.arange(self._model.n_ids), self._model.word_ends)
        self._known = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._bounds = np.zeros(1, np.int64)
        self.rule = next(filter(self._is_safe, _SPLIT_RULES), _SPLIT_RULES[-1])

    def count(self, texts: pa.Array) -> np.ndarray:
        """Return the number of tokens in each text."""
        segments, text_offsets = self._split(texts, self.rule)
        return row_sums(
            np.concatenate([lengths for _, lengths in self._look_up(segments)]),
            text_offsets,
        )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids and per-text offsets, with ``end_id`` appended to each text."""
        segments, text_offsets = self._split(texts, self.rule)
        chunks = [
            (self._ids[concat_ranges(starts, lengths)], lengths)
            for starts, lengths in self._look_up(segments)
        ]
        ids, lengths = map(np.concatenate, zip(*chunks))
        offsets = lengths_to_offsets(lengths)[text_offsets]
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def _split(
        self, texts: pa.Array, rule: tuple[bytes, bytes]
    ) -> tuple[pa.Array, np.ndarray]:
        """Split texts by ``rule``, returning the flattened segments and per-text offsets into them."""
        if self._model.lead:
            texts = pc.binary_replace_slice(texts, 0, 0, self._model.lead)
        data, offsets = from_binary(texts)
        whitespace, punctuation = rule
        is_visible = data > 0x20
        # In UTF-8, non-ASCII whitespace is either two bytes starting with C2 or three bytes starting with E1 to E3.
        is_visible[1:] &= data[:-1] != 0xC2
        is_visible[2:] &= (data[:-2] < 0xE1) | (data[:-2] > 0xE3)
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = is_visible[:-1] & _isin_bytes(data[1:], whitespace)
        is_boundary[1:-1] |= _isin_bytes(
            data[:-1], string.ascii_letters.encode()
        ) & _isin_bytes(data[1:], punctuation)
        # Don't split off a trailing space: it would be mistaken for the prefix space of an empty text.
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return to_binary(data, boundaries), np.searchsorted(boundaries, offsets)

    def _look_up(self, segments: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the cache offsets and token counts for each chunk of segments, encoding any cache misses."""
        for start in range(0, max(len(segments), 1), _SEGMENTS_PER_LOOKUP):
            if len(self._known) > MAX_KNOWN_SEGMENTS:
                self._forget(MAX_KNOWN_SEGMENTS // 2)
            n_cached = len(self._known)
            chunk = segments.slice(start, _SEGMENTS_PER_LOOKUP)
            # Dictionary indices are assigned in order of first appearance, so cached segments keep theirs.
            dict_array = pc.dictionary_encode(pa.concat_arrays([self._known, chunk]))
            self._known, indices = (
                dict_array.dictionary,
                dict_array.indices[n_cached:].to_numpy(),
            )
            # Arrow would otherwise retain the hash table's memory, which exceeds everything the worker needs to keep.
            pa.default_memory_pool().release_unused()
            self._learn(self._known[n_cached:].cast(pa.string()))
            yield self._bounds[indices], np.diff(self._bounds)[indices]

    def _learn(self, segments: pa.Array) -> None:
        is_word = pc.match_substring_regex(segments, _PLAIN_WORD).to_numpy(
            zero_copy_only=False
        ) & bool(self.rule[0])
        chunks = [self._encode_each([])]
        for mask, encode in (
            (~is_word, self._encode_each),
            (is_word, self._encode_words),
        ):
            subset = segments.filter(mask)
            chunk_starts = range(0, len(subset), _SEGMENTS_PER_CALL)
            chunks += [
                encode(subset.slice(start, _SEGMENTS_PER_CALL).to_pylist())
                for start in chunk_starts
            ]
        ids, lengths = map(np.concatenate, zip(*chunks))
        order = np.argsort(np.argsort(is_word, kind="stable"), kind="stable")
        self._ids = np.concatenate(
            [
                self._ids,
                ids[concat_ranges(lengths_to_offsets(lengths)[order], lengths[order])],
            ]
        )
        self._bounds = np.concatenate(
            [self._bounds, self._bounds[-1] + np.cumsum(lengths[order])]
        )

    def _encode_each(self, segments: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode segments individually, returning the flattened token ids and per-segment token counts."""
        encoded = self._model.encode(segments) if segments else []
        return np.fromiter(chain.from_iterable(encoded), np.uint32), np.fromiter(
            map(len, encoded), np.int64
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Encode plain words as one text (twice as fast), or individually if the tokens don't mark word boundaries."""
        ids, _ = self._encode_each(["".join(words)])
        is_boundary = np.append(self._starts_word[ids], True) | np.append(
            True, self._ends_word[ids]
        )
        lengths = np.diff(np.flatnonzero(is_boundary))
        return (
            (ids, lengths) if len(lengths) == len(words) else self._encode_each(words)
        )

    def _forget(self, max_size: int) -> None:
        """Truncate the cache to its ``max_size`` oldest entries, which tend to include the most frequent segments."""
        self._known, self._bounds = self._known[:max_size], self._bounds[: max_size + 1]
        self._ids = self._ids[: self._bounds[-1]]

    def _is_safe(self, rule: tuple[bytes, bytes]) -> bool:
        rng = random.Random(0)
        fragments = [*_PROBES, *_PROBES, *rule[1].decode()]
        probes = ["".join(rng.choices(fragments, k=60)) for _ in range(100)]
        probes += [f"a {token} a" for token in self._model.unusual_tokens]
        segments, _ = self._split(pa.array(probes), rule)
        actual_ids = self._model.encode(segments.cast(pa.string()).to_pylist())
        expected_ids = self._model.encode(
            [self._model.lead + probe for probe in probes]
        )
        return list(chain.from_iterable(actual_ids)) == list(
            chain.from_iterable(expected_ids)
        )


@dataclass(frozen=True)
class SharedTokenizer:
    """A tokenizer file that is broadcast to executors, so it only needs to exist on the driver."""

    file: Broadcast
    n_ids: int

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SharedTokenizer":
        """Load and broadcast a Hugging Face tokenizers ``.json`` file or a SentencePiece ``.model`` file."""
        content = Path(path).read_bytes()
        suffix = Path(path).suffix
        if suffix not in _MODELS:
            raise ValueError(
                f"a tokenizer is a {' or '.join(_MODELS)} file, not {path}"
            )
        return cls(
            spark.sparkContext.broadcast({"content": content, "suffix": suffix}),
            _MODELS[suffix](content).n_ids,
        )

    def id_type(self, end_id: int) -> str:
        """Return the narrowest NumPy dtype that fits every token id, used when shuffling and staging ids."""
        return "<u2" if max(self.n_ids - 1, end_id) < 2**16 else "<u4"

    def encoder(self) -> Encoder:
        """Return this worker's encoder, stored on the broadcast value so its cache is reused across tasks."""
        state = self.file.value
        if "encoder" not in state:
            state["encoder"] = Encoder(state["content"], state["suffix"])
        return state["encoder"]


def _isin_bytes(data: np.ndarray, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.tobytes().translate(bytes(byte in members for byte in range(256))), bool
    )
