"""Helpers for collecting results and comparing them with reference SQL."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from deskpulse.sources.schemas import SCHEMAS


def run_sql(sql: str, data_dir: Path | str) -> pa.Table:
    """Run a DuckDB query with the tables in ``data_dir`` registered as views."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table_name in SCHEMAS:
            path = Path(data_dir) / f"{table_name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(table_name)
        return pa.table(connection.sql(sql))


def assert_same_rows(actual_df: DataFrame, expected_table: pa.Table) -> None:
    """Assert that columns, types and rows match, ignoring row order and floating-point rounding."""
    actual_table = actual_df.toArrow()
    assert _column_types(actual_table) == _column_types(expected_table)
    actual_rows = _sorted_rows(actual_table)
    expected_rows = _sorted_rows(expected_table)
    for actual, expected in zip(actual_rows, expected_rows):
        assert actual == expected or all(
            map(_values_match, actual, expected)
        ), f"{actual_table.column_names}\n{actual}\n{expected}"
    assert len(actual_rows) == len(expected_rows)


def collect_rows(df: DataFrame, columns: str, by: str = "seq") -> list:
    """Collect the given columns, sorted by ``by``, as tuples (or scalars for a single column)."""
    rows = df.orderBy(*by.split()).select(*columns.split()).toArrow().to_pylist()
    return [
        tuple(row.values()) if len(row) > 1 else row[next(iter(row))] for row in rows
    ]


def data_files(folder: Path | str) -> set[Path]:
    """Recursively list the part files under a folder."""
    return set(Path(folder).rglob("part-*"))


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (field.name, str(field.type).partition("[")[0].removeprefix("large_"))
        for field in table.schema
    ]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    fields_floats_last = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in fields_floats_last])
    normalized = (
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    )
    return list(zip(*(column.to_pylist() for column in normalized)))


def _values_match(one: object, other: object) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-7, abs_tol=1e-12) or (
            math.isnan(one) and math.isnan(other)
        )
    return one == other
