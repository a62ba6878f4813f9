"""Format values for display in a status bar."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import col, concat, lit

from deskpulse.functions.lookups import lookup
from deskpulse.functions.numbers import fixed_point
from deskpulse.functions.severity import CRITICAL, HIGH, NOTICE, WARNING


@dataclass(frozen=True)
class Format:
    """A fixed-point number format, zero-padded to ``width`` and followed by a suffix."""

    decimals: int = 0
    width: int = 1
    suffix: str = "%"

    def render(self, value: Column) -> Column:
        """Format the value as a string, preserving nulls."""
        return concat(fixed_point(value, self.decimals, self.width), lit(self.suffix))


PERCENT = Format()
DECIBELS = Format(decimals=2, suffix="dB")
FORMATS = {"cpu": Format(width=2), "temperature": Format(decimals=1, suffix="°C")}

# Text colour by severity. Values with severity "ok" use the bar's default colour.
COLORS = {NOTICE: "#5FA8D3", WARNING: "#E9C46A", HIGH: "#F4845F", CRITICAL: "#D7263D"}


def format_reading(formats: Mapping[str, Format] = FORMATS) -> Column:
    """Format a reading's value using its metric's format, defaulting to an integer percentage."""
    value = col("value")
    formatted_by_metric = {metric: fmt.render(value) for metric, fmt in formats.items()}
    return lookup(col("metric"), formatted_by_metric, PERCENT.render(value))


def format_rates(received: Column, sent: Column, unit: Column) -> Column:
    """Format the receive and send rates, e.g. ``2/1 MB/s``."""
    return concat(
        fixed_point(received), lit("/"), fixed_point(sent), lit(" "), unit, lit("/s")
    )
