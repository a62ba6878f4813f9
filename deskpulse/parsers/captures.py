"""Shared helpers for capture parsers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, when


def filter_by_source(captures: DataFrame, *sources: str) -> DataFrame:
    """Return the captures from the given probes."""
    return captures.where(col("source").isin(*sources))


def build_result_columns(
    is_parsed: Column, error_message: str, **values: Column
) -> list[Column]:
    """Build the value columns and ``error``. Unless ``is_parsed`` is true, the values are null and ``error`` is set."""
    error = when(col("payload").isNull(), "no payload").when(
        ~is_parsed.eqNullSafe(True), error_message
    )
    return [
        *(when(is_parsed, value).alias(name) for name, value in values.items()),
        error.alias("error"),
    ]


def drop_parse_errors(parsed_df: DataFrame) -> DataFrame:
    """Return the successfully parsed rows, without the ``error`` column."""
    return parsed_df.where(col("error").isNull()).drop("error")
