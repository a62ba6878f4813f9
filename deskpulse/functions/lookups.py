"""Small static lookups, inlined as CASE expressions to avoid a join."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import lit, when


def case_when(
    cases: Iterable[tuple[Column, object]], otherwise: object = None
) -> Column:
    """Build a CASE WHEN expression from ``(condition, result)`` pairs, evaluated in order."""
    expr = None
    for condition, result in cases:
        expr = when(condition, result) if expr is None else expr.when(condition, result)
    return lit(otherwise) if expr is None else expr.otherwise(otherwise)


def lookup(
    key: Column, mapping: Mapping[str, object], otherwise: object = None
) -> Column:
    """Look up the key in a mapping whose values may be literals or columns."""
    return case_when(
        ((key == name, result) for name, result in mapping.items()), otherwise
    )
