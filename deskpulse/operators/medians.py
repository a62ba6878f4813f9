"""Exact medians that, unlike Spark's ``median``, never buffer all of a key's values in one task's memory."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, greatest, lit

from deskpulse.operators.joins import Dimension
from deskpulse.operators.timeline import Timeline, total
from deskpulse.sources.storage import materialize


def histogram(
    df: DataFrame, keys: Sequence[str], value: Column, weight: Column | int = 1
) -> DataFrame:
    """Materialize a frequency table with each distinct ``value`` per key and its weighted count ``n``."""
    return materialize(
        df.groupBy(*keys, value.alias("value")).agg(F.sum(lit(weight)).alias("n"))
    )


def histogram_median(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute each key's ``median`` and value count ``n_values`` from its ``histogram``.

    A middle value has at most half of the total count on each side of it. There are one or
    two such values, and the median is their mean.
    """
    totals = Dimension.of(counts.groupBy(*keys).agg(F.sum("n").alias("n_values")), keys)
    cumulative_counts = (
        Timeline.of(counts, keys, ["value"]).through(reached=total(col("n"))).rows
    )
    n_below = col("reached") - col("n")
    n_above = col("n_values") - col("reached")
    return (
        totals.join(cumulative_counts)
        .where(greatest(n_below, n_above) * 2 <= col("n_values"))
        .groupBy(*keys, "n_values")
        .agg(avg("value").alias("median"))
    )
