"""Look up next and previous items with wraparound."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, first, lag, last, lead, row_number, struct


def cyclic_neighbor(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    value_col: str,
    next_col: str,
    previous_col: str,
) -> DataFrame:
    """Add the lead and lag of ``value_col`` per key, with wraparound. A key's only row is its own neighbor.

    Each key is sorted in a single task, so it must have few rows, such as the elements of one document.
    """
    window = Window.partitionBy(*keys).orderBy(*order_by)
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Wrap the value in a struct to distinguish a neighbor's null value from the partition boundary.
    wrapped = struct(value_col)
    return df.withColumns(
        {
            next_col: coalesce(
                lead(wrapped).over(window), first(wrapped).over(unbounded_window)
            )[value_col],
            previous_col: coalesce(
                lag(wrapped).over(window), last(wrapped).over(unbounded_window)
            )[value_col],
        }
    )


def with_grouped_position(
    df: DataFrame, keys: Sequence[str], group_by: str, order_by: str, name: str
) -> DataFrame:
    """Add a 1-based row number per key as ``name``, keeping groups contiguous and ordered by first occurrence."""
    with_group_start = df.withColumn(
        "_appeared", F.min(order_by).over(Window.partitionBy(*keys, group_by))
    )
    position = row_number().over(
        Window.partitionBy(*keys).orderBy("_appeared", order_by)
    )
    return with_group_start.withColumn(name, position).drop("_appeared")
