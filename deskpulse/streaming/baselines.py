"""Compare each streaming row with the latest row previously delivered for its key.

A stateful group function would have to collect and sort all of a key's micro-batch rows in one task.
Storing the baselines in a table instead lets each micro-batch be processed as a ``Timeline``, which
distributes a busy host across many tasks and stays in the JVM.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, struct

from deskpulse.operators.selection import newest
from deskpulse.operators.timeline import Timeline, max_aggregate
from deskpulse.sources.schemas import DELIVERY_ORDER, EVENT_ORDER
from deskpulse.sources.storage import Folder
from deskpulse.sources.versioned import KeyedTable


def join_baselines(
    batch: DataFrame, batch_id: int, keys: Sequence[str], state_dir: Folder
) -> DataFrame:
    """Add ``previous`` (the key's baseline at arrival) and ``is_late`` to each distinct row of a micro-batch.

    The baseline is the latest row, by ``ts`` and ``seq``, among those delivered earlier. A row
    is late if it is older than its baseline. A redelivery of the baseline itself is dropped.

    Baselines are read from earlier batches, and those for this batch's keys are upserted into
    ``state_dir`` under ``batch_id``. Replaying a batch after a crash therefore returns the same rows.
    """
    baselines = KeyedTable(state_dir, keys, batch.schema)
    previous_df = baselines.look_up(batch, before=batch_id).withColumn(
        "_is_new", lit(False)
    )
    combined_df = previous_df.unionByName(batch.withColumn("_is_new", lit(True)))
    baselines.upsert(batch_id, newest(combined_df.drop("_is_new"), keys))

    value_cols = [
        name
        for name in batch.columns
        if name not in (*keys, *EVENT_ORDER, *DELIVERY_ORDER)
    ]
    row_struct = struct(*EVENT_ORDER, *value_cols)
    return (
        Timeline.of(combined_df, keys, ["_is_new", *DELIVERY_ORDER])
        .before(previous=max_aggregate(row_struct))
        .rows.where(col("_is_new") & ~col("seq").eqNullSafe(col("previous.seq")))
        .withColumn("is_late", (col("previous") > row_struct).eqNullSafe(True))
        .drop("_is_new")
    )
