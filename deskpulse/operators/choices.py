"""Select items from small per-row lists. None of these operators requires a shuffle."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    array_except,
    array_min,
    col,
    explode,
    get,
    lit,
    posexplode,
    sequence,
    when,
)


def rank_candidates(
    df: DataFrame, keys: Sequence[str], candidates_col: str, available_col: str
) -> DataFrame:
    """Explode the ``candidates_col`` array into one row per distinct item, ranked by first occurrence.

    ``chosen`` flags the highest-ranked item present in the ``available_col`` array. Null items are skipped.
    """
    deduplicated = df.withColumn(
        "_items", array_distinct(array_compact(candidates_col))
    )
    best = get(F.filter("_items", lambda item: array_contains(available_col, item)), 0)
    items = deduplicated.withColumn("_best", best).select(
        *keys, "_best", posexplode("_items").alias("_at", "item")
    )
    return items.select(
        *keys,
        "item",
        (col("_at") + 1).alias("preference"),
        col("item").eqNullSafe(col("_best")).alias("chosen"),
    )


def explode_supported_options(
    df: DataFrame, listing_col: str, options: Mapping[str, str]
) -> DataFrame:
    """Explode each row into one row per menu option supported by ``listing_col``, adding ``option_name``.

    ``options`` maps names to commands. An option is supported if the last word of its command
    is a substring of the listing. An empty command matches any non-empty listing.
    """
    listing = col(listing_col)
    supported = (
        when(listing.contains(command.rpartition(" ")[2]), name)
        for name, command in options.items()
    )
    return df.where(listing != "").withColumn(
        "option_name", explode(array_compact(array(*supported)))
    )


def with_first_free_slot(df: DataFrame, used_col: str, max_slot: int) -> DataFrame:
    """Add ``slot``, the lowest value in ``1..max_slot`` not in the ``used_col`` array, or null if all are used."""
    if max_slot < 1:
        raise ValueError(f"there must be at least one slot, not {max_slot}")
    slots = sequence(lit(1).cast("bigint"), lit(max_slot).cast("bigint"))
    return df.withColumn(
        "slot", array_min(array_except(slots, col(used_col))).cast("int")
    )
