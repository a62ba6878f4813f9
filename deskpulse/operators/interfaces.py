"""List each host's network interfaces and resolve its primary interface."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from deskpulse.operators.joins import Dimension
from deskpulse.operators.selection import get_first_match
from deskpulse.operators.settings import Setting, get_effective_overrides
from deskpulse.sources.schemas import EVENT_ORDER
from deskpulse.sources.storage import materialize

INTERFACE_SETTING = {"iface": Setting(default=None, unset=("",))}


def interface_inventory(counters: DataFrame) -> DataFrame:
    """Return the first-seen time, last-seen time and capture count for each host's named interfaces."""
    return (
        counters.where(col("iface") != "")
        .select("host", "iface", *EVENT_ORDER)
        .distinct()
        .groupBy("host", "iface")
        .agg(
            F.min("ts").alias("first_seen"),
            F.max("ts").alias("last_seen"),
            count("*").alias("n_captures"),
        )
    )


def resolve_primary_interfaces(routes: DataFrame, overrides: DataFrame) -> DataFrame:
    """Resolve each host's primary ``iface`` from its setting, falling back to its first default route.

    ``chosen_by`` records the source. Each host is resolved once, so its series doesn't switch interfaces.
    """
    first_routes = get_first_match(
        routes, ["host"], EVENT_ORDER, col("route").isNotNull()
    ).select("host", "iface")
    configured = get_effective_overrides(overrides, INTERFACE_SETTING).select(
        "host", "value"
    )
    return configured.join(first_routes, "host", "full").select(
        "host",
        coalesce("value", "iface").alias("iface"),
        when(col("value").isNotNull(), "setting").otherwise("route").alias("chosen_by"),
    )


def filter_primary_interface(
    counters: DataFrame, routes: DataFrame, overrides: DataFrame
) -> DataFrame:
    """Filter samples to each host's primary interface, with no fallback to another, and add ``chosen_by``."""
    primary_ifaces = Dimension.of(
        materialize(resolve_primary_interfaces(routes, overrides)), ["host", "iface"]
    )
    return primary_ifaces.join(counters).select(*counters.columns, "chosen_by")
