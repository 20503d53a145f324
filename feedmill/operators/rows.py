"""Helpers for filtering rows and adding columns to batch or streaming DataFrames."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit


def keep_equal(rows: DataFrame, column: str, value: object) -> DataFrame:
    """Filter to the rows where ``column`` equals ``value``; nulls never match."""
    return rows.filter(col(column) == lit(value))


def validate_output_names(
    existing_names: Iterable[str], output_names: Iterable[str]
) -> None:
    """Reject output names that already exist or are duplicated. Case-insensitive, like Spark."""
    seen = {name.lower() for name in existing_names}
    for name in output_names:
        if name.lower() in seen:
            raise ValueError(f"the field name {name!r} is already in use")
        seen.add(name.lower())


def append_columns(rows: DataFrame, /, **columns: Column) -> DataFrame:
    """Append new columns. Unlike ``withColumns``, this never overwrites an existing column."""
    validate_output_names(rows.columns, columns)
    return rows.withColumns(columns)
