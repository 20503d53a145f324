"""Bounded-size sketches for approximate distinct counts and item frequencies."""

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    lit,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
    zeroifnull,
)

from feedmill.operators.joins import lookup

# 2**14 registers give a standard error of 0.8% in at most 16 kB.
DISTINCT_SKETCH_BITS = 14

# The error of a frequent-items sketch that tracks k items is at most this factor times total / k.
FREQUENT_ITEMS_ERROR = 3.5
MERGE_GROUPS = 256


def distinct_sketch(column: str) -> Column:
    """Aggregate a column's non-null values into a mergeable HyperLogLog sketch."""
    # Hash the values first, because the sketch ignores empty strings.
    return hll_sketch_agg(
        when(isnotnull(column), xxhash64(column)), DISTINCT_SKETCH_BITS
    )


def distinct_estimate(sketch: Column | str) -> Column:
    """Estimate a sketch's distinct count. The result depends only on the set of input values."""
    # Union the sketch with itself, because an unmerged sketch's estimate depends on input order.
    return hll_sketch_estimate(hll_union(sketch, sketch))


def heavy_hitters(rows: DataFrame, item: str, share: float, error: float) -> DataFrame:
    """Return the items making up at least ``share`` of the rows, with ``estimate`` and ``total``.

    Estimates are within ``error * total`` of the true count, so there are no false negatives and no
    item below ``share - 2 * error`` is reported. Each task builds one small sketch, and the
    sketches are merged in two stages so that no single task has to merge them all.
    """
    if not 0 < 2 * error < share <= 1:
        raise ValueError(
            "share must be at most 1 and more than twice the positive error"
        )
    max_tracked = lit(math.ceil(FREQUENT_ITEMS_ERROR / error))
    max_reported = lit(math.ceil(1 / (share - 2 * error)))
    partial_sketches = (
        rows.filter(isnotnull(item))
        .withColumn("_group", spark_partition_id() % MERGE_GROUPS)
        .groupBy("_group")
        .agg(
            call_function("approx_top_k_accumulate", col(item), max_tracked).alias(
                "sketch"
            ),
            count("*").alias("total"),
        )
    )
    # Group by a constant so that empty input yields no rows; merging zero sketches would fail.
    merged = partial_sketches.groupBy(lit(True)).agg(
        call_function("approx_top_k_combine", col("sketch"), max_tracked).alias(
            "sketch"
        ),
        F.sum("total").alias("total"),
    )
    top_items = call_function("approx_top_k_estimate", col("sketch"), max_reported)
    return merged.select(inline(top_items).alias(item, "estimate"), "total").filter(
        col("estimate") >= (share - error) * col("total")
    )


@dataclass(frozen=True)
class CountMin:
    """A count-min sketch (Cormode and Muthukrishnan, 2005), stored as a table of counters.

    It never underestimates. The probability of overestimating by more than ``e / width`` of the
    total row count is at most ``exp(-depth)``. Sketches merge by summing the counts per cell.
    """

    width: int = 16_384
    depth: int = 5

    def _cells(self, item: str) -> Column:
        cells = (
            pmod(xxhash64(lit(row), item), lit(self.width)) + row * self.width
            for row in range(self.depth)
        )
        return explode(array(*cells)).alias("cell")

    def summarize(self, rows: DataFrame, item: str) -> DataFrame:
        """Return the non-zero counters: at most ``width * depth`` rows of ``cell`` and ``count``."""
        return rows.select(self._cells(item)).groupBy("cell").count()

    def estimate(self, sketch: DataFrame, queries: DataFrame, item: str) -> DataFrame:
        """Return each distinct row of ``queries`` with an ``estimate`` of its item's count."""
        query_cells = queries.select("*", self._cells(item))
        counters = lookup(
            query_cells, sketch.withColumnRenamed("count", "_count"), "cell"
        )
        min_count = F.min(zeroifnull("_count")).alias("estimate")
        return counters.groupBy(*queries.columns).agg(min_count)
