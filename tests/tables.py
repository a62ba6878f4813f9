"""Helpers for building small input tables in tests."""

import os
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from deskpulse.sources.schemas import SCHEMAS

START = datetime(2025, 3, 28, tzinfo=UTC)

_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after START, which is midnight UTC on a Friday."""
    return START + timedelta(seconds=seconds)


def arrow_schema(table_name: str) -> pa.Schema:
    """Return an input table's declared schema as an Arrow schema."""
    return pa.schema(
        (column, _TYPES[dtype])
        for column, dtype in map(str.split, SCHEMAS[table_name].split(", "))
    )


def make_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow input table with defaults for omitted fields. Timestamps may be given as seconds after START."""
    schema = arrow_schema(table_name)
    ts_columns = [field.name for field in schema if pa.types.is_timestamp(field.type)]
    records = []
    for row_number, overrides in enumerate(rows, start=1):
        row = {
            "host": 1,
            schema.names[0]: row_number,
            **dict.fromkeys(ts_columns, overrides.get("ts", row_number)),
            **overrides,
        }
        records.append(
            row
            | {
                column: at(row[column])
                for column in ts_columns
                if not isinstance(row[column], datetime)
            }
        )
    return pa.Table.from_pylist(records, schema)


def append_input_file(data_dir: Path, table_name: str, rows: Iterable[dict]) -> None:
    """Append a Parquet file to an input table, with a later modification time than its existing files."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    # Write to a hidden file, then rename, so a stream watching the directory never reads a partial file.
    staging_path = table_dir / "_landing"
    pq.write_table(make_table(table_name, rows), staging_path)
    os.utime(staging_path, (START.timestamp() + part_number,) * 2)
    staging_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def write_tables(data_dir: Path, **tables: Iterable[dict]) -> str:
    """Write the given input tables, create the others empty, and return the data directory."""
    for table_name in SCHEMAS:
        append_input_file(data_dir, table_name, tables.get(table_name, []))
    return str(data_dir)
