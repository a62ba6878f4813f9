"""High-cardinality grouping with task sizes that stay bounded as the input grows.

Spark partially aggregates each file split, then merges the results in a fixed number of partitions. When
nearly every row is its own group, a task holds all of its rows in both stages. This module
repartitions first, scaling the number of partitions with the row count.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

# Session setting for the approximate maximum number of rows per task.
TASK_ROWS_SETTING = "spark.deskpulse.taskRows"
DEFAULT_TASK_ROWS = 500_000


def repartition_by_keys(
    df: DataFrame,
    keys: Sequence[str],
    in_ranges: bool = False,
    n_rows: int | None = None,
) -> DataFrame:
    """Hash-partition by ``keys``, or range-partition if ``in_ranges``, so grouping by them needs no further shuffle.

    Triggers a count unless ``n_rows`` provides an estimate. Hash partitioning is skipped for input
    that fits in one task, leaving Spark to group it as usual.
    """
    spark = df.sparkSession
    rows_per_task = int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    n_tasks = math.ceil((df.count() if n_rows is None else n_rows) / rows_per_task)
    if n_tasks <= 1 and not in_ranges:
        return df
    repartition = df.repartitionByRange if in_ranges else df.repartition
    return repartition(max(n_tasks, spark.sparkContext.defaultParallelism), *keys)


def deduplicate_messages(
    df: DataFrame, clustered_by: Sequence[str] = (), n_rows: int | None = None
) -> DataFrame:
    """Return the distinct rows of a feed, or of a projection of it that includes ``seq``.

    Pass a table's partition columns as ``clustered_by`` to write the result to it without another shuffle.
    """
    return repartition_by_keys(
        df, [*clustered_by, "seq"], bool(clustered_by), n_rows
    ).distinct()
