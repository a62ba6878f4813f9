"""Resolve layered settings. Precedence, highest first: flag, environment, block instance, default."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, explode, lit

from deskpulse.functions.lookups import lookup
from deskpulse.functions.numbers import finite_or_null
from deskpulse.functions.text import extract_number
from deskpulse.functions.units import DEFAULT_UNIT
from deskpulse.operators.selection import newest

# Sort order for resolving conflicting overrides. The last one takes effect.
OVERRIDE_ORDER = ("precedence", "set_at", "setting_id")


@dataclass(frozen=True)
class Setting:
    """A setting's default value and the sentinel values that, like null, are treated as unset."""

    default: str | None
    unset: tuple[str, ...] = ()


# Probe settings. Probes treat different values as unset, so each setting defines its own.
SETTINGS = {
    "cpu_warn": Setting("50"),
    "cpu_crit": Setting("80"),
    "unit": Setting(DEFAULT_UNIT, unset=("",)),
    "dt": Setting("3", unset=("",)),
    "disk_low": Setting("10", unset=("",)),
    "temp_warn": Setting("70", unset=("", "0")),
    "temp_crit": Setting("90", unset=("", "0")),
}


def parse_numeric_value() -> Column:
    """Parse an override's ``value`` as an unsigned decimal number, returning null if it is invalid."""
    return finite_or_null(
        extract_number("value", r"\A([0-9]+(?:\.[0-9]+)?)\z", "double")
    )


def filter_overrides_with_value(
    overrides: DataFrame, settings: Mapping[str, Setting]
) -> DataFrame:
    """Keep overrides of the given settings whose value is neither null nor an ``unset`` sentinel."""
    value = col("value")
    is_set = {
        name: ~value.isin(*setting.unset)
        for name, setting in settings.items()
        if setting.unset
    }
    candidates = overrides.where(col("name").isin(*settings) & value.isNotNull())
    return candidates.where(lookup(col("name"), is_set, otherwise=True))


def get_effective_overrides(
    overrides: DataFrame, settings: Mapping[str, Setting]
) -> DataFrame:
    """Return the effective override for each host and setting that has one."""
    return newest(
        filter_overrides_with_value(overrides, settings),
        ["host", "name"],
        OVERRIDE_ORDER,
    )


def resolve_settings(
    hosts: DataFrame, overrides: DataFrame, settings: Mapping[str, Setting] = SETTINGS
) -> DataFrame:
    """Resolve the ``value`` and ``precedence`` of every setting for every host. Defaults have precedence 0."""
    host_settings = hosts.select("host", explode(lit(list(settings))).alias("name"))
    default = lookup(
        col("name"), {name: setting.default for name, setting in settings.items()}
    )
    return host_settings.join(
        get_effective_overrides(overrides, settings), ["host", "name"], "left"
    ).select(
        "host",
        "name",
        coalesce("value", default).alias("value"),
        coalesce("precedence", lit(0)).alias("precedence"),
    )
