"""Character-level PII tagger that labels each character with its PII type, if any."""

import math
from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from deskpulse.llm.arrays import lengths_to_offsets, positions_to_rows
from deskpulse.llm.pii.examples import Example
from deskpulse.llm.pii.network import (
    OUTSIDE_TAG,
    Weights,
    viterbi_decode,
    init_weights,
    loss_and_gradients,
    tag_scores,
)
from deskpulse.llm.pii.patterns import KINDS, Span

# Each window scores STRIDE characters, with MARGIN characters of overlapping context on either side.
STRIDE, MARGIN = 448, 32
_WINDOWS_PER_PASS = 1024

# Symbols are ASCII codes. All digits map to one symbol, and all non-ASCII characters map to another.
_SYMBOLS = np.array(
    [ord("0") if chr(code).isdigit() else code for code in range(129)], np.uint8
)
_PADDING = "\n"

_TRAINING_WINDOW, _TRAINING_BATCH = 72, 48
_LEARNING_RATE = 0.05
# Bounding the transition scores lets the decoder prove that most characters are outside any span.
_MAX_TRANSITION = 1.0


@dataclass(frozen=True)
class Tagger:
    """A trained character-level network. The weights are only a few kilobytes and are serialized with each task."""

    weights: Weights

    @classmethod
    def train(
        cls,
        examples: Sequence[Example],
        steps: int = 500,
        n_hidden: int = 12,
        n_features: int = 7,
        seed: int = 0,
    ) -> "Tagger":
        """Fit the network with Adam on random windows of labelled examples."""
        rng = np.random.default_rng(seed)
        symbols, tags = _build_training_sequence(examples, rng)
        # Initialize all letters with similar embeddings so that rare ones are still treated as letters.
        char_classes = [
            ord("a") if code > 127 or chr(code).isalpha() else code
            for code in range(len(_SYMBOLS))
        ]
        class_embeddings, noise = rng.standard_normal((2, n_features, len(_SYMBOLS)))
        weights = init_weights(
            class_embeddings[:, char_classes] + 0.1 * noise,
            n_hidden,
            len(KINDS) + 1,
            rng,
        )

        first_moment = dict.fromkeys(weights, 0.0)
        second_moment = dict.fromkeys(weights, 0.0)
        for step in range(1, steps + 1):
            starts = rng.integers(
                len(symbols) - _TRAINING_WINDOW + 1, size=_TRAINING_BATCH
            )
            positions = np.arange(_TRAINING_WINDOW)[:, None] + starts
            _, gradients = loss_and_gradients(
                weights, symbols[positions], tags[positions]
            )
            # Scale gradients to unit norm so that one outlier batch can't destabilize training.
            grad_norm = (
                math.sqrt(
                    sum(np.square(gradient).sum() for gradient in gradients.values())
                )
                + 1e-9
            )
            step_size = (
                _LEARNING_RATE
                * min(1, 2 * (1 - step / steps))
                * math.sqrt(1 - 0.99**step)
                / (1 - 0.9**step)
            )
            for name, gradient in gradients.items():
                first_moment[name] = (
                    0.9 * first_moment[name] + 0.1 * gradient / grad_norm
                )
                second_moment[name] = 0.99 * second_moment[name] + 0.01 * np.square(
                    gradient / grad_norm
                )
                weights[name] -= (
                    step_size
                    * first_moment[name]
                    / (np.sqrt(second_moment[name]) + 1e-6)
                )
            weights["transitions"].clip(
                -_MAX_TRANSITION, _MAX_TRANSITION, out=weights["transitions"]
            )
        return cls(weights)

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the PII spans in each text. Texts can be of any length.

        The network runs on overlapping windows, and each character is scored by the window in which it is
        furthest from an edge. Viterbi decoding runs over the whole text, so spans may cross window boundaries.
        """
        lengths = np.array([len(text) for text in texts], np.int64)
        n_windows = lengths // STRIDE + 1
        margin = _PADDING * MARGIN
        padded = [
            margin + text.ljust(n * STRIDE, _PADDING) + margin
            for text, n in zip(texts, n_windows.tolist())
        ]
        window_to_text = np.repeat(np.arange(len(texts)), n_windows)
        window_starts = (
            np.arange(len(window_to_text)) * STRIDE + window_to_text * 2 * MARGIN
        )
        windows = sliding_window_view(
            _encode_symbols("".join(padded)), STRIDE + 2 * MARGIN
        )

        scores = np.empty((len(KINDS) + 1, len(window_starts), STRIDE), np.float32)
        for batch in np.array_split(
            np.arange(len(window_starts)),
            math.ceil(len(window_starts) / _WINDOWS_PER_PASS),
        ):
            batch_scores = tag_scores(
                self.weights,
                np.ascontiguousarray(windows[window_starts[batch]].T, np.intp),
            )
            scores[:, batch[0] : batch[-1] + 1] = batch_scores[
                MARGIN:-MARGIN
            ].transpose(1, 2, 0)

        segment_lengths = np.column_stack(
            [lengths, n_windows * STRIDE - lengths]
        ).ravel()
        is_text = np.repeat(np.tile([True, False], len(texts)), segment_lengths)
        tags = viterbi_decode(
            scores.reshape(len(scores), -1), self.weights["transitions"], is_text
        )
        return _tags_to_spans(tags, lengths_to_offsets(n_windows * STRIDE))


def _encode_symbols(text: str) -> np.ndarray:
    return _SYMBOLS.take(
        np.frombuffer(text.encode("utf-32-le", "replace"), "<u4"), mode="clip"
    )


def _build_training_sequence(
    examples: Sequence[Example], rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the examples into symbol and tag arrays, with random-length padding after each example."""
    padded = [
        text + _PADDING * n
        for (text, _), n in zip(examples, rng.geometric(0.15, len(examples)))
    ]
    symbols = _encode_symbols("".join(padded) + _PADDING * _TRAINING_WINDOW)
    tags = np.full(len(symbols), OUTSIDE_TAG)
    offset = 0
    for text, (_, spans) in zip(padded, examples):
        for kind, start, end in spans:
            tags[offset + start : offset + end] = KINDS.index(kind) + 1
        offset += len(text)
    return symbols, tags


def _tags_to_spans(tags: np.ndarray, offsets: np.ndarray) -> list[list[Span]]:
    """Convert runs of equal tags to spans per text. Every text ends in padding, so no run crosses into the next."""
    spans = [[] for _ in offsets[1:]]
    boundaries = np.flatnonzero(np.diff(tags, prepend=np.uint8(OUTSIDE_TAG)))
    for start, end, row in zip(
        boundaries, boundaries[1:], positions_to_rows(boundaries, offsets)
    ):
        if tags[start] != OUTSIDE_TAG:
            spans[row].append(
                Span(
                    KINDS[tags[start] - 1],
                    int(start - offsets[row]),
                    int(end - offsets[row]),
                )
            )
    return spans
