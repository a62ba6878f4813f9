"""Declared schemas of the input tables.

The first five are *feeds*. ``ts`` is the host's event time and ``received_at`` the collector's ingestion
time. The collector numbers each message on arrival (``seq`` or ``tree_id``); that number breaks ties in
``ts``. A message may be delivered more than once, and its duplicates are identical in every column.
"""

from pyspark.sql.types import StructType

_ENVELOPE_FIELDS = "host bigint, ts timestamp, received_at timestamp"

SCHEMAS = {
    "readings": f"seq bigint, {_ENVELOPE_FIELDS}, metric string, value double, state string",
    "counters": f"seq bigint, {_ENVELOPE_FIELDS}, iface string, rx_bytes bigint, tx_bytes bigint",
    "captures": f"seq bigint, {_ENVELOPE_FIELDS}, source string, payload string",
    "key_presses": f"seq bigint, {_ENVELOPE_FIELDS}, action string",
    "window_trees": f"tree_id bigint, {_ENVELOPE_FIELDS}, payload string",
    "hosts": (
        "host bigint, hostname string, site string, time_zone string, model string, "
        "launcher_prefs array<string>, programs array<string>"
    ),
    "config_files": "file_id bigint, host bigint, kind string, saved_at timestamp, text string",
    "host_settings": (
        "setting_id bigint, host bigint, name string, precedence int, value string, set_at timestamp"
    ),
    "window_rules": (
        "rule_id bigint, class_pattern string, instance_pattern string, role_pattern string, "
        "title_pattern string, action string"
    ),
    "metric_bands": (
        "band_id bigint, metric string, scale_name string, band int, lo double, hi double, "
        "lo_closed boolean, hi_closed boolean"
    ),
}

# Columns that link a derived row to its source message, and the sort keys for event and arrival order.
MESSAGE_KEYS = ("seq", "host", "ts")
EVENT_ORDER = ("ts", "seq")
DELIVERY_ORDER = ("received_at", "seq")

# Columns that identify one gauge's time series.
SERIES_KEYS = ("host", "metric")


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)
