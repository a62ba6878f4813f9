"""Units of network traffic."""

from pyspark.sql import Column

from deskpulse.functions.lookups import lookup

# Binary prefixes in ascending order, and the bit and byte suffixes with their sizes in bits.
_PREFIXES = "KMGT"
_BITS = {"b": 1, "bit": 1, "bits": 1, "B": 8, "Byte": 8, "Bytes": 8}

BYTES_PER_UNIT = {
    prefix + suffix: 1024**power * bits // 8
    for power, prefix in enumerate(_PREFIXES, start=1)
    for suffix, bits in _BITS.items()
}
DEFAULT_UNIT = "MB"


def unit_size(unit: str) -> int:
    """Return the size in bytes of a unit such as ``KB`` or ``Mbits``. Raise ``ValueError`` for an unknown unit."""
    if unit not in BYTES_PER_UNIT:
        raise ValueError(
            f"unknown unit {unit!r}; choose one of {', '.join(BYTES_PER_UNIT)}"
        )
    return BYTES_PER_UNIT[unit]


def unit_size_of(unit: Column) -> Column:
    """Map a column of unit names to sizes in bytes; null for an unknown unit."""
    return lookup(unit, BYTES_PER_UNIT)
