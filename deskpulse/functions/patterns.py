"""Evaluate user-supplied, Perl-style regular expressions stored in the data.

Patterns run in Arrow UDFs using the ``regex`` module. Java's engine recurses on each repetition of
a group, so a valid pattern and a long window title could overflow the stack and crash the application.
"""

import pyarrow as pa
import regex
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

_ESCAPE = r"\\Q.*?(?:\\E|\Z)|\\[xpPN]\{[^}]*\}|\\k<\w+>|\\c.|\\."
# Tokens that may need translation: escapes, character classes, and braces (quantifiers or literals).
_TOKEN = regex.compile(
    rf"(?s){_ESCAPE}|\[(\^?+)(\]?+(?:\[:\^?\w+:\]|{_ESCAPE}|[^\]])*+)\]|\{{(?:\d+,?\d*\}}|,\d+\}})?"
)
_CHAR_CLASS_TOKEN = regex.compile(rf"(?s)\[:\^?\w+:\]|{_ESCAPE}|\[")

# Perl escapes that the regex module lacks or interprets differently: characters, classes and anchors.
_ESCAPE_TRANSLATIONS = {
    r"\e": r"\x1b",
    r"\h": r"\t\x20\xa0",
    r"\v": r"\n-\r\x85\u2028\u2029",
}
_NON_CLASS_TRANSLATIONS = {
    r"\H": r"[^\t\x20\xa0]",
    r"\V": r"[^\n-\r\x85\u2028\u2029]",
    r"\N": r"[^\n]",
    r"\Z": r"(?=\n?\Z)",
    r"\z": r"\Z",
    "{": r"\{",
}


def compile_pattern(pattern: str, unicode: bool = False) -> "regex.Pattern | str":
    """Return the compiled pattern or an error message. Case folding and classes are ASCII unless ``unicode`` is set."""
    try:
        return regex.compile(
            _TOKEN.sub(_translate_token, pattern),
            regex.VERSION0 | (regex.UNICODE if unicode else regex.ASCII),
        )
    except (regex.error, ValueError, KeyError, OverflowError, RecursionError) as error:
        return getattr(error, "msg", str(error))


def pattern_error(pattern: Column | str) -> Column:
    """Return the pattern's compilation error, or null if the pattern is valid or null."""

    def get_errors(patterns: pa.Array) -> pa.Array:
        results = (compile_pattern(pattern or "") for pattern in patterns.to_pylist())
        return pa.array(
            [result if isinstance(result, str) else None for result in results],
            pa.string(),
        )

    return arrow_udf(get_errors, "string")(pattern)


def all_patterns_match(conditions: Column, unicode: bool = False) -> Column:
    """Check that each ``pattern`` in an array of structs is valid and found in its ``value``. Nulls never match."""

    def match_batch(arrays: pa.Array) -> pa.Array:
        rows = [
            [(condition["pattern"], condition["value"]) for condition in array]
            for array in arrays.to_pylist()
        ]
        pairs = {pair for row in rows for pair in row if None not in pair}
        compiled = {
            pattern: compile_pattern(pattern, unicode)
            for pattern in {pattern for pattern, _ in pairs}
        }
        valid = {
            pattern: result
            for pattern, result in compiled.items()
            if not isinstance(result, str)
        }
        matched = {
            (pattern, value)
            for pattern, value in pairs
            if pattern in valid and valid[pattern].search(value)
        }
        return pa.array([matched.issuperset(row) for row in rows], pa.bool_())

    return arrow_udf(match_batch, "boolean")(conditions)


def _translate_token(part: "regex.Match") -> str:
    token = part[0]
    if token.startswith("["):
        token = f"[{part[1]}{_CHAR_CLASS_TOKEN.sub(_translate_class_token, part[2])}]"
    elif token in _ESCAPE_TRANSLATIONS:
        token = f"[{_ESCAPE_TRANSLATIONS[token]}]"
    else:
        token = _NON_CLASS_TRANSLATIONS.get(token) or _translate_class_token(part)
    # Property escapes match the full Unicode range, even in ASCII mode.
    return f"(?u:{token})" if r"\p{" in token.lower() else token


def _translate_class_token(part: "regex.Match") -> str:
    token = part[0]
    if token.startswith(r"\Q"):
        return regex.escape(token[2:].removesuffix(r"\E"), special_only=False)
    if token.startswith(r"\x{"):
        return rf"\U{int(token[3:-1], 16):08x}"
    if token.startswith(r"\k<"):
        return f"(?P={token[3:-1]})"
    if token.startswith(r"\c") and len(token) == 3:
        return rf"\x{ord(token[2]) & 0x1F:02x}"
    return r"\[" if token == "[" else _ESCAPE_TRANSLATIONS.get(token, token)
