"""Assign rows to fixed-size batches, identified by a regular ``batch_id`` column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from feedmill.functions.numbers import batch_index
from feedmill.operators.rows import append_columns
from feedmill.operators.running import number_rows

# Standard batch sizes: SMALL_BATCH is the default and LARGE_BATCH is used for counting.
SMALL_BATCH = 5
LARGE_BATCH = 100


def with_batch(df: DataFrame, batch_size: int, position: str = "seq") -> DataFrame:
    """Add ``batch_id`` from a 1-based position. Gaps shrink a batch and duplicates enlarge it."""
    return append_columns(df, batch_id=batch_index(col(position), batch_size))


def assign_sequential_batches(
    df: DataFrame, batch_size: int, order: Sequence[Column | str]
) -> DataFrame:
    """Add a consecutive ``position`` and a ``batch_id``. Only the last batch may be partial."""
    batch_id = batch_index(col("position"), batch_size)
    return append_columns(number_rows(df, order, "position"), batch_id=batch_id)
