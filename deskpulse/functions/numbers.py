"""Numeric guards and formatting."""

from decimal import Decimal

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, bround, format_string, length, rint, when

_INFINITY = float("inf")
_MAX_EXACT_INTEGER = 2.0**53


def is_finite(value: Column) -> Column:
    """Return false for null, NaN and infinite values. Uses a range check to allow predicate pushdown."""
    return value.isNotNull() & (value > -_INFINITY) & (value < _INFINITY)


def finite_or_null(value: Column) -> Column:
    """Return the value if it is finite, otherwise null."""
    return when(is_finite(value), value)


def clamp(value: Column, lo: Column | int, hi: Column | int) -> Column:
    """Clamp the value to ``[lo, hi]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return when(value < lo, lo).when(value > hi, hi).otherwise(value)


def fixed_point(value: Column, decimals: int = 0, width: int = 1) -> Column:
    """Format the value as a fixed-point string with half-even rounding, zero-padded to ``width``.

    ``format_string`` alone would round half up and could print a negative zero.
    """
    if decimals < 0 or width < 1:
        raise ValueError("decimals must be at least 0 and width at least 1")
    value = value.cast("double")
    formatted = when(
        value.isNotNull(),
        format_string(f"%0{width}.{decimals}f", bround(value, decimals)),
    )
    if decimals > 0:
        return formatted
    # Fast path: most outputs are integers that need no padding, and a cast is several times faster than formatting.
    digits = when(
        F.abs(value) < _MAX_EXACT_INTEGER, rint(value).cast("bigint").cast("string")
    )
    return when(length(digits) >= width, digits).otherwise(formatted)


def plain_decimal(value: Column, significant: int | None = None) -> Column:
    """Format the value as its shortest round-trip decimal, or to ``significant`` digits; null if it isn't finite.

    The output has no exponent, trailing fractional zeros or negative zero. The JVM doesn't always produce
    the shortest representation, so each distinct value in a batch is formatted in Python.
    """

    def format_number(number: float) -> str:
        digits = (
            repr(number) if significant is None else f"{number:.{significant - 1}e}"
        )
        return f"{Decimal(digits).normalize():f}" if number else "0"

    def format_batch(numbers: pa.Array) -> pa.Array:
        encoded = numbers.dictionary_encode()
        return pa.array(
            map(format_number, encoded.dictionary.to_pylist()), pa.string()
        ).take(encoded.indices)

    return arrow_udf(format_batch, "string")(finite_or_null(value.cast("double")))
