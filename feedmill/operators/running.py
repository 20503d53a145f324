"""Row numbers and running aggregates over groups of any size, including a whole table.

A plain window sorts each group in one task. Here the rows are range-partitioned by the sort order
into slices of similar size, each slice is processed independently, and a small carry table
propagates the aggregates of preceding slices to later ones.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    greatest,
    lit,
    spark_partition_id,
    struct,
    zeroifnull,
)

from feedmill.operators.partitioning import row_index_in_partition
from feedmill.operators.rows import validate_output_names
from feedmill.storage import materialize_measured


@dataclass(frozen=True)
class PrecedingAggregate:
    """An aggregate over the preceding rows, with a function to combine two partial results."""

    value: Column | str
    aggregate: Callable[[Column | str], Column]
    combine: Callable[[Column, Column], Column]


def preceding_sum(value: Column | str) -> PrecedingAggregate:
    """Define the sum of ``value`` over preceding rows, which is 0 for the first row."""
    return PrecedingAggregate(
        value, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def preceding_max(value: Column | str) -> PrecedingAggregate:
    """Define the maximum of ``value`` over preceding rows, which is null for the first row."""
    return PrecedingAggregate(value, F.max, greatest)


def _preceding_window(
    partition_keys: Sequence[Column | str], order: Sequence[Column | str]
):
    window = Window.partitionBy(*partition_keys).orderBy(*order)
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _materialize_slices(range_partitioned: DataFrame) -> tuple[DataFrame, int]:
    # Range boundaries are sampled, so materialize the slices to keep them consistent across reads.
    slices, metrics = materialize_measured(
        range_partitioned.withColumn("_slice", spark_partition_id()),
        "slices",
        last=F.max("_slice"),
    )
    return slices, (metrics["last"] or 0) + 1


def _compute_slice_carries(
    slices: DataFrame, keys: Sequence[str], measures: Mapping[str, PrecedingAggregate]
) -> DataFrame:
    """Compute each group's aggregates over preceding slices, as a single ``_carry`` struct.

    Only a slice's first group can start in an earlier slice, so there is at most one row per slice.
    """
    slice_totals = slices.groupBy("_slice", *keys).agg(
        *(
            measure.aggregate(measure.value).alias(name)
            for name, measure in measures.items()
        )
    )
    window = _preceding_window(keys, ["_slice"])
    carry_columns = (
        measure.aggregate(name).over(window).alias(name)
        for name, measure in measures.items()
    )
    return (
        slice_totals.withColumn("_continues", count("*").over(window) > 0)
        .withColumn("_carry", struct("_slice", *keys, *carry_columns))
        .filter("_continues")
        .select("_carry")
    )


def with_preceding_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    **measures: PrecedingAggregate
) -> DataFrame:
    """Add aggregates over the preceding rows in each row's group.

    ``order`` must be unique within a group. Null keys form a group like any other.
    """
    validate_output_names(rows.columns, measures)
    slices, num_slices = _materialize_slices(rows.repartitionByRange(*keys, *order))
    slice_keys = ["_slice", *keys]
    carry = col("_carry")
    local_aggregates = {
        name: measure.aggregate(measure.value).over(
            _preceding_window(slice_keys, order)
        )
        for name, measure in measures.items()
    }
    result = slices.repartitionById(num_slices, "_slice").withColumns(local_aggregates)
    if num_slices > 1:
        join_condition = [col(name).eqNullSafe(carry[name]) for name in slice_keys]
        result = result.join(
            broadcast(_compute_slice_carries(slices, keys, measures)),
            join_condition,
            "left",
        )
    combined = (
        measure.combine(col(name), carry[name] if num_slices > 1 else lit(None)).alias(
            name
        )
        for name, measure in measures.items()
    )
    return result.select(*rows.columns, *combined)


def number_rows(
    rows: DataFrame, order: Sequence[Column | str], name: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Number rows from 1 without gaps, within each group or over the whole table."""
    if keys:
        counted = with_preceding_aggregates(
            rows, keys, order, **{name: preceding_sum(lit(1))}
        )
        return counted.withColumn(name, col(name) + 1)

    # Without groups, use the row index in each sorted slice to avoid the window and its shuffle.
    validate_output_names(rows.columns, [name])
    range_partitioned = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    slices, num_slices = _materialize_slices(
        range_partitioned.withColumn("_place", row_index_in_partition())
    )
    row_number = col("_place") + 1
    if num_slices > 1:
        offsets = _compute_slice_carries(
            slices, [], {"_offset": preceding_sum(lit(1))}
        ).select("_carry.*")
        slices = slices.join(broadcast(offsets), "_slice", "left")
        row_number += zeroifnull("_offset")
    return slices.select(*rows.columns, row_number.alias(name))
