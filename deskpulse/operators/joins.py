"""Join skewed data to a dimension table with few rows per join key."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    to_json,
)

from deskpulse.operators.slicing import (
    DEFAULT_SLICE_ROWS,
    SLICE_ROWS_SETTING,
    join_per_slice,
)

# Session config for the broadcast threshold, in bytes. Table size is measured as serialized JSON.
BROADCAST_BYTES_SETTING = "spark.deskpulse.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 * 2**20

# Maximum number of keys to salt, largest first. Any key beyond this limit has under 1/MAX_HOT_KEYS of the rows.
MAX_HOT_KEYS = 10_000
MAX_SALTS = 4096


@dataclass(frozen=True)
class Dimension:
    """A dimension table that uses a broadcast join if within the size threshold and a salted join otherwise."""

    table: DataFrame
    keys: Sequence[str]
    is_small: bool

    @classmethod
    def of(cls, table: DataFrame, keys: Sequence[str]) -> "Dimension":
        """Create a dimension, eagerly measuring its size. Each join rereads it, so materialize expensive tables."""
        threshold = int(
            table.sparkSession.conf.get(
                BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
            )
        )
        size_bytes = table.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0]
        return cls(table, keys, is_small=(size_bytes or 0) <= threshold)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``df`` (the left side) to this table. ``how`` is ``inner``, ``left`` or ``left_anti``."""
        if self.is_small:
            return df.join(broadcast(self.table), list(self.keys), how)
        return salted_join(df, self.table, self.keys, how)


def salted_join(
    df: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` (the left side) to ``table``, salting each hot key in proportion to its row count.

    Rows of ``table`` are replicated only for hot keys. Keys are counted eagerly in one pass over ``df``,
    unless ``counts`` provides a precomputed ``count`` per key. ``how`` is ``inner``, ``left`` or ``left_anti``.
    """
    spark = df.sparkSession
    rows_per_salt = int(spark.conf.get(SLICE_ROWS_SETTING, str(DEFAULT_SLICE_ROWS)))
    top_keys = (
        (df.groupBy(*keys).count() if counts is None else counts)
        .where(col("count") > rows_per_salt)
        .orderBy(desc("count"))
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            least(ceil(col("count") / rows_per_salt), lit(MAX_SALTS))
            .cast("int")
            .alias("_salts"),
        )
    )
    # Collect to the driver so that both sides of the join and any task retries use the same salt counts.
    collected = top_keys.toArrow()
    if not collected.num_rows:
        return df.join(table, list(keys), how)
    hot_keys = spark.createDataFrame(collected, top_keys.schema)
    n_salts = coalesce("_salts", lit(1))
    salted = join_per_slice(df, hot_keys, keys).withColumn(
        "_salt", pmod(F.hash(*df.columns), n_salts)
    )
    replicated = join_per_slice(table, hot_keys, keys).withColumn(
        "_salt", explode(sequence(lit(0), n_salts - 1))
    )
    return (
        salted.drop("_salts")
        .join(replicated.drop("_salts"), [*keys, "_salt"], how)
        .drop("_salt")
    )
