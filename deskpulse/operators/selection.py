"""Select rows per key. All of these operators reduce map-side, so hot keys don't cause skew."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, max_by, min_by, row_number, struct

from deskpulse.sources.schemas import EVENT_ORDER


def get_first_match(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], predicate: Column
) -> DataFrame:
    """Return each key's first row matching ``predicate``, ordered by ``order_by``. Keys with no match are omitted."""
    return _select_row_per_key(df.where(predicate), keys, order_by, min_by)


def newest(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str] = EVENT_ORDER
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_by``. On a stream this is a stateful aggregation."""
    return _select_row_per_key(df, keys, order_by, max_by)


def get_top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, ordered by ``order_by``, with a 1-based rank in ``place``."""
    ranked = df.withColumn(
        "place", row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    )
    return ranked.where(col("place") <= n)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column, Column], Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys]
    selected = df.groupBy(*keys).agg(
        agg_func(struct(*value_cols), struct(*order_by)).alias("_row")
    )
    return selected.select(*keys, "_row.*").select(*df.columns)
