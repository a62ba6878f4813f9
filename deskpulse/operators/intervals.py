"""Operators for time intervals defined by ``started_at`` and ``ended_at``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when

from deskpulse.functions.times import micros_between


def with_chain_start(
    intervals: DataFrame, keys: Sequence[str], max_gap_us: int
) -> DataFrame:
    """Sessionize intervals, adding a shared ``chain_start`` to those that overlap or are at most ``max_gap_us`` apart.

    Each key's intervals are sorted in a single task. Pre-aggregate to one interval per time window
    so that partition size is bounded by the time range rather than by the key's row count.
    """
    window = Window.partitionBy(*keys).orderBy("started_at", "ended_at")
    max_previous_end = F.max("ended_at").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_within_gap = (
        micros_between(max_previous_end, "started_at") <= max_gap_us
    ).eqNullSafe(True)
    with_starts = intervals.withColumn(
        "chain_start", when(~is_within_gap, col("started_at"))
    )
    return with_starts.withColumn("chain_start", F.max("chain_start").over(window))
