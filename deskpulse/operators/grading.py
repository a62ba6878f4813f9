"""Classify readings by severity or band and format them for display."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    map_from_arrays,
    try_element_at,
    when,
)

from deskpulse.functions.display import COLORS, FORMATS, Format, format_reading
from deskpulse.functions.numbers import finite_or_null, is_finite
from deskpulse.functions.severity import (
    POLICIES,
    Policy,
    reading_severity,
    reading_urgency,
)
from deskpulse.operators.joins import Dimension
from deskpulse.operators.spreading import repartition_by_keys
from deskpulse.sources.schemas import MESSAGE_KEYS
from deskpulse.sources.tables import finite_readings


def threshold_alerts(
    readings: DataFrame, policies: Mapping[str, Policy] = POLICIES
) -> DataFrame:
    """Compute each reading's ``severity`` and urgency. Non-finite readings get a null value and neither is set."""
    return readings.select(
        *MESSAGE_KEYS,
        "metric",
        finite_or_null(col("value")).alias("value"),
        reading_severity(policies).alias("severity"),
        reading_urgency(policies).alias("urgent"),
    )


def status_records(
    readings: DataFrame,
    policies: Mapping[str, Policy] = POLICIES,
    formats: Mapping[str, Format] = FORMATS,
) -> DataFrame:
    """Format each finite reading as a status-bar record with full text, short text, color and urgency."""
    return (
        finite_readings(readings)
        .withColumn("short_text", format_reading(formats))
        .select(
            *MESSAGE_KEYS,
            "metric",
            concat_ws(" ", "metric", "short_text").alias("full_text"),
            "short_text",
            try_element_at(_color_map(), reading_severity(policies)).alias("color"),
            reading_urgency(policies).alias("urgent"),
        )
    )


def _color_map() -> Column:
    return map_from_arrays(lit(list(COLORS)), lit(list(COLORS.values())))


def band_lookup(readings: DataFrame, bands: DataFrame) -> DataFrame:
    """Look up each distinct reading's ``band`` on every scale that ``bands`` defines for its metric.

    Ranges may be open, closed or unbounded at either end. Overlaps resolve to the lowest band.
    Unmatched and non-finite values get a null band. A muted volume is treated as 0.
    """
    is_muted = (col("metric") == "volume") & (col("state") == "muted")
    value = when(is_muted, 0.0).otherwise(col("value"))
    lo = col("lo")
    hi = col("hi")
    above_lo = lo.isNull() | (value > lo) | (col("lo_closed") & (value == lo))
    below_hi = hi.isNull() | (value < hi) | (col("hi_closed") & (value == hi))
    # Add a catch-all row with a null band to each scale so that unmatched readings aren't dropped.
    ranges = bands.unionByName(
        bands.select("metric", "scale_name").distinct(), allowMissingColumns=True
    )
    return (
        Dimension.of(ranges, ["metric"])
        .join(
            repartition_by_keys(
                readings.select(*MESSAGE_KEYS, "metric", "value", "state"), ["seq"]
            )
        )
        .where(col("band").isNull() | (is_finite(col("value")) & above_lo & below_hi))
        .groupBy("seq", "scale_name", "host", "ts", "metric")
        .agg(F.min("band").alias("band"))
    )
