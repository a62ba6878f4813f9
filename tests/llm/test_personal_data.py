"""Tests for PII detection: regex parity, numerical checks of the network, and tagger accuracy on held-out text.

All addresses and numbers in these tests are synthetic.
"""

import hashlib
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from deskpulse.llm import jobs
from deskpulse.llm.pii.detection import detect_pii
from deskpulse.llm.pii.examples import make_examples
from deskpulse.llm.pii.network import viterbi_decode, init_weights, loss_and_gradients
from deskpulse.llm.pii.patterns import KINDS, Span, is_plausible, find_standard_spans
from deskpulse.llm.pii.tagger import STRIDE, Tagger
from tests.llm.rows import count_row_occurrences

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def find_reference_spans(text: str) -> list[Span]:
    def is_valid(kind: str, value: str) -> bool:
        digits = [int(digit) for digit in re.findall("[0-9]", value)]
        if kind == "card":
            luhn_sum = sum(
                sum(divmod(digit * (1 + index % 2), 10))
                for index, digit in enumerate(reversed(digits))
            )
            return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0
        if kind == "ip":
            return all(int(octet) <= 255 for octet in value.split("."))
        return kind == "email" or 8 <= len(digits) <= 15

    matches = [
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    ]
    return [
        Span(kind, *match.span()) for kind, match in matches if is_valid(kind, match[0])
    ]


@pytest.fixture(scope="module")
def prose(sample_rows) -> list[str]:
    return [text for _, text, *_ in sample_rows]


@pytest.fixture(scope="module")
def tagger(prose) -> Tagger:
    return Tagger.train(make_examples(prose[:100], 8000))


def test_linear_time_patterns_match_reference_patterns():
    fragments = [
        *"..@@+- (_aé",
        "1",
        "0",
        "255.",
        "256",
        "0007.",
        "1.2.",
        "b.c",
        "4111",
        "4" + "1" * 15,
        "+4912345",
    ]
    rng, kind_counts = random.Random(0), Counter()
    for _ in range(20_000):
        text = "".join(rng.choices(fragments, k=rng.randrange(14)))
        assert find_standard_spans(text) == find_reference_spans(text), text
        kind_counts.update(span.kind for span in find_standard_spans(text))
    assert min(kind_counts[kind] for kind in KINDS) > 50


@pytest.mark.parametrize("unit", ["a", "1", "1 ", "1.", "a@", "+1("])
def test_long_repetitive_input_does_not_hang_or_overflow(unit):
    assert {span.kind for span in find_standard_spans(unit * 200_000 + " @ 1")} <= {
        "ip"
    }


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    weights = init_weights(
        rng.standard_normal((3, 5)), n_hidden=4, n_tags=3, random=rng
    )
    symbols = rng.integers(5, size=(6, 2))
    tags = rng.integers(3, size=(6, 2))
    for name, gradient in loss_and_gradients(weights, symbols, tags)[1].items():
        step = (0.002 * rng.standard_normal(gradient.shape)).astype(np.float32)
        loss_plus, loss_minus = (
            loss_and_gradients(weights | {name: weights[name] + s}, symbols, tags)[0]
            for s in (step, -step)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * step).sum(), rel=0.02, abs=1e-5
        ), name


@pytest.mark.parametrize("seed", range(30))
def test_viterbi_decode_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    scores = 2 * rng.standard_normal((3, 7))
    transitions = rng.uniform(-1, 1, (3, 3))
    scores[0] += rng.choice([0, 2, 8], size=7)

    def score_path(path) -> float:
        return scores[path, range(7)].sum() + transitions[(0, *path), (*path, 0)].sum()

    assert tuple(viterbi_decode(scores, transitions, np.ones(7, bool))) == max(
        product(range(3), repeat=7), key=score_path
    )


def test_tagger_recall_and_precision_on_held_out_spans(tagger, prose):
    examples = make_examples(prose[100:], 2000, seed=1)
    tagged = tagger.tag([example.text for example in examples])
    expected = {
        (n, span) for n, example in enumerate(examples) for span in example.spans
    }
    predicted = {
        (n, span)
        for n, spans in enumerate(tagged)
        for span in spans
        if is_plausible(examples[n].text, span)
    }
    assert len(predicted & expected) > 0.9 * len(expected)
    assert len(predicted & expected) > 0.95 * len(predicted)


def test_detects_spans_across_window_boundaries(tagger):
    phone = "(212) 555-0147"
    prefix = "the quiet river bends " * 50
    offsets = range(STRIDE - 20, STRIDE + 5)
    tagged = tagger.tag([f"{prefix[-offset:]}{phone} and so on" for offset in offsets])
    assert tagged == [
        [Span("phone", offset, offset + len(phone))] for offset in offsets
    ]


def test_masks_standard_and_obfuscated_pii(documents, tagger):
    cases = {
        "é😀 write to ann@example.org or call 212-555-0147 today": "é😀 write to [EMAIL] or call [PHONE] today",
        "it went to ann [at] example [dot] org from 192.0.2.7": "it went to [EMAIL] from [IP]",
        "paid with 3782 822463 10005, not 4111111111111112": "paid with [CARD], not 4111111111111112",
        "root@192.0.2.7": "[EMAIL]",
        "version 2.0. of 2024-05-17 costs $12.50 at noon": "version 2.0. of 2024-05-17 costs $12.50 at noon",
    }
    result = (
        detect_pii(documents(enumerate(cases)), tagger, mask=True)
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in result] == list(cases.values())
    assert list(map(tuple, result[0].spans)) == [
        ("email", 12, 27, True),
        ("phone", 36, 48, False),
    ]
    assert [span.kind for span in result[3].spans] == ["email", "ip"]


def test_handles_edge_case_rows_without_truncation(documents, odd_rows, tagger):
    long_text = "plain words " * 100_000
    result = detect_pii(
        documents([*odd_rows, (6, long_text + "(212) 555-0147")]), tagger, mask=True
    )
    expected = [(doc_id, text or "") for doc_id, text in odd_rows]
    assert count_row_occurrences(result, "doc_id text") == Counter(
        [*expected, (6, long_text + "[PHONE]")]
    )
    assert detect_pii(documents([]), tagger).collect() == []


def test_make_examples_covers_all_kinds_with_empty_corpus():
    assert {
        span.kind for example in make_examples([], 100) for span in example.spans
    } == set(KINDS)


def test_job_detects_only_standard_spans_in_sample(spark, samples, sample_rows):
    expected = Counter()
    for doc_id, text, *_ in sample_rows:
        spans = find_reference_spans(text)
        serialized, counts = ",".join(
            f"{k}:{start}:{end}" for k, start, end in spans
        ), Counter(k for k, *_ in spans)
        expected[
            doc_id,
            *(counts[kind] for kind in KINDS),
            hashlib.sha256(serialized.encode()).hexdigest(),
            serialized,
        ] += 1
    result = jobs.personal_data(spark, str(samples / "sf0.001"))
    assert (
        count_row_occurrences(
            result, "doc_id n_email n_ip n_card n_phone base_sha256 spans"
        )
        == expected
    )
