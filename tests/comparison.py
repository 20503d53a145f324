"""Helpers for comparing Spark results with DuckDB results and plain Python values."""

import math
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from feedmill.sources.tables import SCHEMAS, table_path


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    if isinstance(value, dict):
        return tuple(_normalize_value(item) for item in value.values())
    if isinstance(value, list | tuple):
        return tuple(_normalize_value(item) for item in value)
    return value


def _sort_key(value):
    if isinstance(value, tuple):
        return (1, [_sort_key(item) for item in value])
    return (0,) if value is None else (1, value)


def rows_of(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as sorted tuples, nulls first, with nested values as tuples and times in UTC."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return sorted((_normalize_value(row) for row in table.to_pylist()), key=_sort_key)


def run_sql(sql: str, data_dir: str | Path, **extra_tables: DataFrame) -> pa.Table:
    """Run a DuckDB query against the tables in ``data_dir`` and any ``extra_tables``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            path = Path(table_path(data_dir, name))
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.execute(f"CREATE VIEW {name} AS SELECT * FROM '{files}'")
        for name, df in extra_tables.items():
            connection.register(name, df.toArrow())
        return connection.sql(sql).to_arrow_table()


def _values_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-15)
    return type(left) is type(right) and left == right


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert equal columns and rows, ignoring row order and comparing doubles to nine digits."""
    tables = [
        data if isinstance(data, pa.Table) else data.toArrow()
        for data in (actual, expected)
    ]
    assert tables[0].column_names == tables[1].column_names
    actual_rows, expected_rows = map(rows_of, tables)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows, strict=True):
        assert all(map(_values_equal, left, right)), f"{left} instead of {right}"
