"""Parse probe output and configuration text.

Lines are delimited by LF, and fields are delimited by one or more spaces or tabs.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    split,
    try_element_at,
)

# Regex flags that make ^, $ and the dot match per line, with LF as the only line terminator.
MULTILINE_FLAGS = "(?dm)"


def lines(text: Column | str) -> Column:
    """Split text into lines, keeping empty lines."""
    return split(text, "\n")


def fields(line: Column | str) -> Column:
    """Split a line into fields separated by spaces or tabs."""
    return regexp_extract_all(line, lit(r"[^ \t]+"), 0)


def trim_whitespace(text: Column | str) -> Column:
    """Strip leading and trailing spaces, tabs, CR and LF."""
    return btrim(text, lit(" \t\r\n"))


def null_if_empty(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def extract(text: Column | str, pattern: str, group: int = 1) -> Column:
    """Extract a capture group from the first match; null if there is no match or the group is empty."""
    return null_if_empty(regexp_extract(text, pattern, group))


def extract_number(
    text: Column | str, pattern: str, number_type: str, group: int = 1
) -> Column:
    """Extract a capture group from the first match as a number; null if there is no match or the cast fails."""
    return regexp_extract(text, pattern, group).try_cast(number_type)


def extract_last(text: Column | str, pattern: str) -> Column:
    """Extract capture group 1, which may be empty, from the last match; null if there is no match."""
    return last_item(regexp_extract_all(text, lit(pattern), 1))


def last_item(array: Column) -> Column:
    """Return the last element of an array, or null if the array is empty."""
    return try_element_at(array, lit(-1))


def parse_percent(text: Column | str) -> Column:
    """Parse a string such as ``42%`` as an integer; null for any other format."""
    return extract_number(text, r"\A([0-9]+)%\z", "int")
