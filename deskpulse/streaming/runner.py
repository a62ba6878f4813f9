"""Streaming query runner and the tolerance check for unreliable event timestamps."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from deskpulse.functions.times import MICROS, micros_between
from deskpulse.sources.storage import Folder

# Maximum allowed difference, in seconds, between a row's event time (host clock) and its arrival time.
TOLERANCE_S = 600

# At worst, one valid row is ahead by the full tolerance and the next is behind by as much. With a watermark
# delay of just over twice the tolerance, valid rows read in arrival order never fall behind the watermark.
WATERMARK_DELAY_S = 2 * TOLERANCE_S + 1


def is_within_tolerance() -> Column:
    """Return whether a row's ``ts`` and ``received_at`` differ by at most ``TOLERANCE_S`` seconds."""
    return F.abs(micros_between("ts", "received_at")) <= TOLERANCE_S * MICROS


def run(folder: Folder, poll_s: float | None, **writers: DataStreamWriter) -> None:
    """Run the named queries concurrently, each with its own checkpoint under the job's ``folder``.

    Without ``poll_s``, return once all available data is processed. If one query fails, the others are stopped.
    """
    trigger = (
        {"processingTime": f"{poll_s} seconds"} if poll_s else {"availableNow": True}
    )
    active_queries = []
    try:
        for name, writer in writers.items():
            checkpoint_dir = folder / "_checkpoints" / name
            active_queries.append(
                writer.trigger(**trigger).start(checkpointLocation=checkpoint_dir.path)
            )
        while active_queries:
            active_queries = [
                query
                for query in active_queries
                if not query.awaitTermination(timeout=1)
            ]
    finally:
        for query in active_queries:
            query.stop()
