"""Regex patterns for PII in standard formats, and validation checks for PII in any format."""

import ipaddress
import re
from typing import NamedTuple

KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span. Offsets are in code points, and ``end`` is exclusive."""

    kind: str
    start: int
    end: int


# Each pattern runs in linear time: a run that can't match is skipped whole instead of retried from every position.
_STANDARD_PATTERNS = {
    "email": re.compile(
        r"[A-Za-z0-9._%+-]++(?:@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++)?"
    ),
    "ip": re.compile(r"[0-9]++(?:(?:\.[0-9]++){3})?"),
    "card": re.compile(r"[0-9](?:[ -]?[0-9])++"),
    "phone": re.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
}
_DIGIT = re.compile("[0-9]")
_NUMBER = re.compile(r"[+(]{0,2}[0-9][ ()./0-9-]+[0-9]")
_OBFUSCATED_AT = re.compile(r" ?[\[({]at[\])}] ?| (?:at|@) ", re.IGNORECASE)
_OBFUSCATED_DOT = re.compile(r" ?[\[({](?:dot|\.)[\])}] ?| dot ", re.IGNORECASE)
# Each digit's contribution to the Luhn checksum when it is in a doubled position.
_LUHN_DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)


def find_standard_spans(text: str) -> list[Span]:
    """Return the leftmost non-overlapping matches for each PII kind, dropping those that fail validation."""
    has_digits = _DIGIT.search(text)
    return [
        Span(kind, *match.span())
        for kind in KINDS
        if ("@" in text if kind == "email" else has_digits)
        for match in _STANDARD_PATTERNS[kind].finditer(text)
        if _is_standard(kind, match[0])
    ]


def is_plausible(text: str, span: Span) -> bool:
    """Return whether a span has no adjacent alphanumeric characters and is well-formed in a supported format."""
    value = text[span.start : span.end]
    if (
        text[span.start - 1 : span.start].isalnum()
        or text[span.end : span.end + 1].isalnum()
    ):
        return False
    if span.kind in ("card", "phone"):
        digits = "".join(_DIGIT.findall(value)) if _NUMBER.fullmatch(value) else ""
        if span.kind == "card":
            return 13 <= len(digits) <= 19 and luhn_sum(digits) == 0
        return 9 <= len(digits) <= 15 and digits != value
    deobfuscated = _OBFUSCATED_DOT.sub(".", _OBFUSCATED_AT.sub("@", value))
    if span.kind == "email":
        return "@" in deobfuscated and bool(
            _STANDARD_PATTERNS["email"].fullmatch(deobfuscated)
        )
    try:
        return bool(ipaddress.ip_address(deobfuscated)) and len(deobfuscated) >= len(
            "1.1.1.1"
        )
    except ValueError:
        return False


def luhn_sum(digits: str) -> int:
    """Return the Luhn checksum, which is zero if the check digit is valid."""
    return (
        sum(map(int, digits[::-2]))
        + sum(_LUHN_DOUBLED[int(digit)] for digit in digits[-2::-2])
    ) % 10


def _is_standard(kind: str, value: str) -> bool:
    if kind == "email":
        return "@" in value
    if kind == "ip":
        octets = [octet.lstrip("0") for octet in value.split(".")]
        return len(octets) == 4 and all(
            len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets
        )
    digits = "".join(_DIGIT.findall(value))
    return (
        16 <= len(digits) <= 19 and luhn_sum(digits) == 0
        if kind == "card"
        else 8 <= len(digits) <= 15
    )
