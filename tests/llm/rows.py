"""Helpers for inspecting results that may contain duplicate rows or nulls."""

from collections import Counter

from pyspark.sql import DataFrame


def count_row_occurrences(df: DataFrame, columns: str) -> Counter:
    """Count the occurrences of each distinct tuple of values in the given columns."""
    return Counter(
        tuple(row.values()) for row in df.select(*columns.split()).toArrow().to_pylist()
    )


def id_order(doc_id: int | None) -> tuple:
    """Return a sort key that orders document IDs with nulls last."""
    return doc_id is None, doc_id or 0
