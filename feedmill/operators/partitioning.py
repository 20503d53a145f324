"""Operators that control and inspect partitioning without adding or dropping rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    element_at,
    lit,
    map_from_entries,
    monotonically_increasing_id,
    pmod,
    raise_error,
    spark_partition_id,
    struct,
    when,
)

from feedmill.operators.rows import append_columns

# ``monotonically_increasing_id`` stores the row index within a partition in its lowest 33 bits.
ROW_INDEX_MASK = 2**33 - 1

MAX_GATHERED_ROWS = 10_000_000


def _validate_partition_count(partitions: int) -> int:
    if partitions < 1:
        raise ValueError(
            f"the number of partitions must be at least 1, not {partitions}"
        )
    return partitions


def limit_parallelism(rows: DataFrame, partitions: int) -> DataFrame:
    """Coalesce the current stage to at most ``partitions`` tasks, without a shuffle."""
    return rows.coalesce(_validate_partition_count(partitions))


def partition_by_key(rows: DataFrame, partitions: int, *keys: str) -> DataFrame:
    """Hash-partition by ``keys``, so equal keys go to the same partition in every run."""
    return rows.repartition(_validate_partition_count(partitions), *keys)


def repartition_round_robin(rows: DataFrame, partitions: int) -> DataFrame:
    """Repartition rows round-robin, regardless of their values."""
    return rows.repartition(_validate_partition_count(partitions))


def with_partition_index(rows: DataFrame, name: str = "partition_idx") -> DataFrame:
    """Add each row's current partition index. Later operations aren't pushed below this one."""
    return append_columns(rows, **{name: spark_partition_id()})


def row_index_in_partition() -> Column:
    """Return the zero-based index of a row within its partition."""
    return monotonically_increasing_id().bitwiseAND(ROW_INDEX_MASK)


def assign_round_robin(rows: DataFrame, partitions: int) -> DataFrame:
    """Assign rows round-robin to evenly sized logical partitions, recorded as ``partition_idx``.

    There is no shuffle, so every task handles all logical partitions and their number doesn't limit
    parallelism. Each task sorts its rows first to keep the assignment deterministic on retry.
    """
    partition_idx = (
        row_index_in_partition() + spark_partition_id()
    ) % _validate_partition_count(partitions)
    return append_columns(
        rows.sortWithinPartitions(*rows.columns),
        partition_idx=partition_idx.cast("int"),
    )


def gather_to_single_partition(
    rows: DataFrame, order: Sequence[Column | str], max_rows: int = MAX_GATHERED_ROWS
) -> DataFrame:
    """Sort a small result into a single partition and add a one-based ``position``.

    The job fails if there are more than ``max_rows`` rows: aggregate first, or number a large
    table with `feedmill.operators.running.number_rows`.
    """
    position = col("position")
    row_limit_error = raise_error(
        f"cannot gather more than {max_rows} rows into one partition"
    )
    return (
        rows.repartition(1)
        .sortWithinPartitions(*order)
        .transform(append_columns, position=row_index_in_partition() + 1)
        .withColumn(
            "position", when(position <= max_rows, position).otherwise(row_limit_error)
        )
    )


def compute_partition_load(
    counts: DataFrame, key: str, partitions: int, by: Sequence[str]
) -> DataFrame:
    """Compute the partition sizes `partition_by_key` would produce, without repartitioning the data.

    ``counts`` holds the ``row_count`` of each ``key`` within each of a small number of groups
    defined by ``by``. The result adds the key's ``share`` of the group's rows, its
    ``partition_idx`` and that partition's total, ``partition_rows``.
    """
    assigned = counts.withColumn(
        "partition_idx", pmod(F.hash(key), lit(_validate_partition_count(partitions)))
    )
    loads = assigned.groupBy(*by, "partition_idx").agg(
        F.sum("row_count").alias("partition_rows")
    )
    totals = loads.groupBy(*by).agg(
        F.sum("partition_rows").alias("_all_rows"),
        map_from_entries(collect_list(struct("partition_idx", "partition_rows"))).alias(
            "_loads"
        ),
    )
    return assigned.join(broadcast(totals), list(by)).select(
        *counts.columns,
        (col("row_count") / col("_all_rows")).alias("share"),
        "partition_idx",
        element_at("_loads", col("partition_idx")).alias("partition_rows"),
    )
