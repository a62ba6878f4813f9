"""Enrich per-host results with inventory attributes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit

from deskpulse.operators.joins import Dimension

UNKNOWN = "unknown"


def with_inventory(
    df: DataFrame, hosts: DataFrame, *attributes: str, reduced: bool = True
) -> DataFrame:
    """Add string attributes of each row's host, defaulting to ``unknown`` for nulls and unmatched hosts.

    The inventory grows with the fleet, so it is broadcast only when small. ``reduced`` means ``df`` is already
    aggregated and not skewed by host. If it is false, an inventory too large to broadcast uses a salted join.
    """
    inventory = hosts.select("host", *attributes)
    joined = (
        df.join(inventory, "host", "left")
        if reduced
        else Dimension.of(inventory, ["host"]).join(df, "left")
    )
    return joined.withColumns(
        {name: coalesce(name, lit(UNKNOWN)) for name in attributes}
    )


def inner_join_inventory(df: DataFrame, hosts: DataFrame, attribute: str) -> DataFrame:
    """Add an inventory attribute, dropping rows whose host is unmatched or has a null value for it."""
    return df.join(
        hosts.select("host", attribute).where(col(attribute).isNotNull()), "host"
    )
