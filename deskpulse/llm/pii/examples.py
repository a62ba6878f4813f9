"""Generate labelled training examples for the tagger from an unlabelled corpus.

Corpus excerpts are labelled using the standard patterns, then augmented with synthetic values in other formats
and with hard negatives: numbers and codes that only resemble PII.
"""

import random
import re
import string
from collections.abc import Sequence
from typing import NamedTuple

from deskpulse.llm.pii.patterns import KINDS, Span, luhn_sum, find_standard_spans


class Example(NamedTuple):
    """A text and all of its PII spans."""

    text: str
    spans: Sequence[Span]


# Template placeholders: # is a digit, N a number up to 255, H a group of hex digits and W a word.
_VALUE_TEMPLATES = {
    "email": ("W@W.W", "W.W@W.W", "W.##@W#.W.W", "W_W@W-W.W", "W##@W.W.W"),
    "ip": (
        "N.N.N.N",
        "N.N.N.N",
        "N[.]N[.]N[.]N",
        "H:H:H:H:H:H:H:H",
        "2001:H:H::H:H",
        "fe80::H:H:H:H",
    ),
    "card": (
        "4###############",
        "37#############",
        "5### #### #### ####",
        "4###-####-####-####",
        "4###.####.####.####",
        "34## ###### #####",
        "37##-######-#####",
    ),
    "phone": (
        "+1 (###) ###-####",
        "+## ## #### ####",
        "(###) ###-####",
        "###-###-####",
        "###.###.####",
        "1-###-###-####",
        "0# ## ## ## ##",
        "0## #### ####",
        "0###/#######",
    ),
    None: (
        "20##-0#-1#",
        "1#.0#.20##",
        "1#:##:##",
        "version #.#.",
        "v#.N.#",
        "$N.##",
        "#,###,###",
        "N",
        "19## and 20##",
        "(19##)",
        "pp. ###-###",
        "#.#####",
        'W = "HHHHHHHH"',
        "W=HHHHHH",
        "https://W.W/W",
        "@W",
        "W at W",
        "at W. W",
    ),
}
# Spellings of "@" and "." used to obfuscate email addresses and evade pattern matching.
_EMAIL_OBFUSCATIONS = (
    ("@", "."),
    (" at ", " dot "),
    (" [at] ", " [dot] "),
    ("[at]", "."),
    ("(at)", "(dot)"),
    (" @ ", "."),
)
_EXCERPT_CHARS = 110


def make_examples(
    texts: Sequence[str], n_examples: int, seed: int = 0
) -> list[Example]:
    """Sample short examples and insert up to three synthetic values into each, a third of them hard negatives."""
    rng, examples = random.Random(seed), []
    labelled = [Example(text, find_standard_spans(text)) for text in texts or [""]]
    for _ in range(n_examples):
        example = _sample_excerpt(rng.choice(labelled), rng)
        for _ in range(rng.choice([0, 0, 1, 1, 2, 3])):
            kind = rng.choice([*KINDS, None, None])
            example = _insert_value(
                example, kind, generate_synthetic_value(kind, rng), rng
            )
        examples.append(example)
    return examples


def generate_synthetic_value(kind: str | None, rng: random.Random) -> str:
    """Generate a PII value of the given kind in a random format, or a hard negative if ``kind`` is None."""
    generators = {
        "#": lambda: rng.choice(string.digits),
        "N": lambda: str(rng.randrange(256)),
        "H": lambda: f"{rng.randrange(16 ** rng.choice([2, 3, 4, 4, 4])):x}",
        "W": lambda: "".join(rng.choices(string.ascii_lowercase, k=rng.randint(2, 8))),
    }
    value = re.sub(
        "[#NHW]",
        lambda match: generators[match[0]](),
        rng.choice(_VALUE_TEMPLATES[kind]),
    )
    if kind == "email":
        at, dot = rng.choice(_EMAIL_OBFUSCATIONS)
        local_part, domain = value.split("@")
        return local_part + at + domain.replace(".", dot)
    if kind == "card":
        return value[:-1] + str(-luhn_sum(re.sub("[^0-9]", "", value[:-1]) + "0") % 10)
    return value


def _sample_excerpt(example: Example, rng: random.Random) -> Example:
    """Sample a random excerpt, extending it as needed to avoid truncating a span."""
    start = rng.randrange(max(1, len(example.text) - _EXCERPT_CHARS))
    overlapping = [
        span
        for span in example.spans
        if span.end > start and span.start < start + _EXCERPT_CHARS
    ]
    end = max([start + _EXCERPT_CHARS, *(span.end for span in overlapping)])
    start = min([start, *(span.start for span in overlapping)])
    return Example(
        example.text[start:end], [_shift_span(span, -start) for span in overlapping]
    )


def _insert_value(
    example: Example, kind: str | None, value: str, rng: random.Random
) -> Example:
    """Insert a value at a random word boundary and update the example's spans."""
    text, spans = example
    boundaries = [space.end() for space in re.finditer(" ", text)]
    insert_at = rng.choice(
        [
            0,
            *(
                pos
                for pos in boundaries
                if not any(span.start < pos < span.end for span in spans)
            ),
        ]
    )
    inserted = value + rng.choice([" ", " ", " ", ", ", ". ", "\n", "! "])
    shifted_spans = [
        _shift_span(span, len(inserted)) if span.start >= insert_at else span
        for span in spans
    ]
    new_spans = [Span(kind, insert_at, insert_at + len(value))] if kind else []
    return Example(
        text[:insert_at] + inserted + text[insert_at:], shifted_spans + new_spans
    )


def _shift_span(span: Span, offset: int) -> Span:
    return Span(span.kind, span.start + offset, span.end + offset)
