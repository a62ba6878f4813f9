"""Parsers for network interface statistics and routing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    get,
    lit,
    posexplode_outer,
    struct,
    substring_index,
    transform,
    when,
)

from deskpulse.functions.text import (
    MULTILINE_FLAGS,
    extract,
    extract_number,
    fields,
    lines,
    trim_whitespace,
)
from deskpulse.parsers.captures import build_result_columns, filter_by_source
from deskpulse.sources.schemas import MESSAGE_KEYS

# Fields after the interface name: bytes received, seven more receive counters, bytes sent.
BYTE_COUNTERS_PATTERN = (
    r"\A[^:]*:[ \t]*([0-9]+)(?:[ \t]+[0-9]+){7}[ \t]+([0-9]+)(?:[ \t]|\z)"
)
DEFAULT_ROUTE_PATTERN = MULTILINE_FLAGS + r"^(default via.*)"
ROUTED_INTERFACE_PATTERN = (
    MULTILINE_FLAGS
    + r"^default via[^ \t\n]*+(?:[ \t]++[^ \t\n]++){2}[ \t]++([^ \t\n]++)"
)


def net_counters(captures: DataFrame) -> DataFrame:
    """Parse ``iface``, ``rx_bytes`` and ``tx_bytes`` from every line with a colon in each ``net_dev`` capture.

    ``line_no`` is 1-based. A capture with no such line produces one error row with ``line_no`` 0.
    """
    payload, line = col("payload"), col("line")
    rx, tx = col("rx"), col("tx")
    indexed_lines = posexplode_outer(when(payload.contains(":"), lines(payload))).alias(
        "at", "line"
    )
    return (
        filter_by_source(captures, "net_dev")
        .select(*MESSAGE_KEYS, "payload", indexed_lines)
        .where(line.isNull() | line.contains(":"))
        .withColumns(
            {
                "rx": extract_number(line, BYTE_COUNTERS_PATTERN, "bigint", group=1),
                "tx": extract_number(line, BYTE_COUNTERS_PATTERN, "bigint", group=2),
            }
        )
        .select(
            "seq",
            coalesce(col("at") + 1, lit(0)).alias("line_no"),
            "host",
            "ts",
            trim_whitespace(substring_index(line, ":", 1)).alias("iface"),
            *build_result_columns(
                rx.isNotNull() & tx.isNotNull(),
                "no nine counters after a colon",
                rx_bytes=rx,
                tx_bytes=tx,
            ),
        )
    )


def parse_interface_counters(payload: Column | str, iface: Column) -> Column:
    """Parse ``rx_bytes`` and ``tx_bytes`` from an interface's first well-formed line; null if there is none.

    Lines for other interfaces are not parsed.
    """

    def parse_counters(line: Column) -> Column:
        rx, tx = (
            extract_number(line, BYTE_COUNTERS_PATTERN, "bigint", group)
            for group in (1, 2)
        )
        return struct(rx.alias("rx_bytes"), tx.alias("tx_bytes"))

    iface_lines = F.filter(
        lines(payload),
        lambda line: trim_whitespace(substring_index(line, ":", 1)) == iface,
    )
    samples = transform(iface_lines, parse_counters)
    return get(
        F.filter(
            samples,
            lambda sample: sample.rx_bytes.isNotNull() & sample.tx_bytes.isNotNull(),
        ),
        0,
    )


def parse_default_routes(captures: DataFrame) -> DataFrame:
    """Parse the first default gateway ``route`` and its ``iface`` from each ``ip_route`` capture; null if absent."""
    routes = filter_by_source(captures, "ip_route").select(
        *MESSAGE_KEYS, extract("payload", DEFAULT_ROUTE_PATTERN).alias("route")
    )
    return routes.withColumn("iface", get(fields("route"), 4))


def parse_routed_interface(payload: Column | str) -> Column:
    """Extract the interface from the first default gateway route that specifies one; null if there is none."""
    return extract(payload, ROUTED_INTERFACE_PATTERN)
