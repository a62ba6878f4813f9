"""Aggregate multiple batteries into a single reading."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_set,
    floor,
    get,
    lit,
    size,
    struct,
    try_divide,
    when,
)

from deskpulse.sources.schemas import MESSAGE_KEYS

# States for which a remaining-time estimate is not meaningful.
STATES_WITHOUT_ESTIMATE = ("full", "unknown")


def battery_rollup(batteries: DataFrame) -> DataFrame:
    """Aggregate ``battery_readings`` into one charge, state and remaining time per capture, ignoring duplicates.

    ``pct`` is the mean charge, rounded down. Batteries at 0% are treated as empty bays and excluded
    from the mean, and a machine with no battery reports 100%. The state comes from the first
    battery, and the remaining time is the first non-null estimate.
    """
    # A capture has few enough batteries to collect into one row, and collect_set also deduplicates them.
    battery_list = array_sort(
        collect_set(struct("battery_no", "pct", "state", "remaining_s"))
    )
    charges = F.filter("listed.pct", lambda pct: pct > 0)
    total = aggregate(charges, lit(0).cast("bigint"), lambda acc, pct: acc + pct)
    per_capture = (
        batteries.groupBy(*MESSAGE_KEYS, "error")
        .agg(battery_list.alias("listed"))
        .withColumns(
            {
                "n_batteries": size(array_compact("listed.pct")),
                "mean_pct": floor(try_divide(total, size(charges))).cast("int"),
                "state": get("listed.state", 0),
                "remaining_s": get(array_compact("listed.remaining_s"), 0),
            }
        )
    )
    is_parsed = col("error").isNull()
    charge = when(col("n_batteries") == 0, 100).otherwise(coalesce("mean_pct", lit(0)))
    return per_capture.select(
        *MESSAGE_KEYS,
        when(is_parsed, col("n_batteries")).alias("n_batteries"),
        when(is_parsed, charge).alias("pct"),
        "state",
        when(~col("state").isin(*STATES_WITHOUT_ESTIMATE), col("remaining_s")).alias(
            "remaining_s"
        ),
        "error",
    )
