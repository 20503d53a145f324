"""Per-batch aggregations, returned as rows or as count maps.

Data is partially aggregated before the shuffle and maps are built from final counts, so a group's
raw rows are never collected in one task. A map must still fit in a single row: use the row-based
functions when a group can have millions of distinct values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    map_entries,
    map_from_entries,
    posexplode_outer,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from feedmill.operators.partitioning import with_partition_index


def aggregate_batches(
    rows: DataFrame, /, *keys: str, **aggregations: Column
) -> DataFrame:
    """Aggregate each batch independently, optionally grouped by ``keys``."""
    agg_exprs = [expr.alias(name) for name, expr in aggregations.items()]
    return rows.groupBy("batch_id", *keys).agg(*agg_exprs)


def aggregate_partitions(
    rows: DataFrame, /, *keys: str, **aggregations: Column
) -> DataFrame:
    """Aggregate by batch and partition, without merging results across partitions.

    If ``partition_idx`` is missing, it is set to each row's current partition index.
    """
    indexed_rows = (
        rows if "partition_idx" in rows.columns else with_partition_index(rows)
    )
    return aggregate_batches(indexed_rows, "partition_idx", *keys, **aggregations)


def count_per_batch(rows: DataFrame, *keys: str) -> DataFrame:
    """Return the row ``count`` per batch and key. Null keys form their own group."""
    return aggregate_batches(rows, *keys, count=F.count("*"))


def collect_counts(key: str, count_col: str = "count") -> Column:
    """Aggregate a group's counts into a map. Null keys are skipped, as maps cannot hold them."""
    entry = when(
        col(key).isNotNull() & col(count_col).isNotNull(), struct(key, count_col)
    )
    return map_from_entries(sort_array(collect_list(entry)))


def count_map_per_batch(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return one map per batch from each non-null value of ``key`` to its row count."""
    return aggregate_batches(count_per_batch(rows, key), **{name: collect_counts(key)})


def count_map_per_partition(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Return one count map for each non-empty combination of batch and partition."""
    counts = aggregate_partitions(rows, key, count=F.count("*"))
    return aggregate_batches(counts, "partition_idx", **{name: collect_counts(key)})


def sum_entries_by_key(
    rows: DataFrame, keys: Sequence[str], entries: Column | str, name: str
) -> DataFrame:
    """Merge each group's ``(key, count)`` arrays into one map, with the array count in ``lists``.

    Counts are summed by key as 64-bit values. Entries containing a null are skipped, and null
    arrays are treated as empty.
    """
    exploded = rows.select(*keys, posexplode_outer(entries).alias("_place", "_entry"))
    key, count = (
        col("_entry")[field] for field in exploded.schema["_entry"].dataType.names
    )
    sums = exploded.groupBy(*keys, key.alias("_key")).agg(
        F.sum(count).alias("_count"),
        count_if(zeroifnull("_place") == 0).alias("_lists"),
    )
    return sums.groupBy(*keys).agg(
        F.sum("_lists").alias("lists"), collect_counts("_key", "_count").alias(name)
    )


def merge_count_maps(rows: DataFrame, keys: Sequence[str], column: str) -> DataFrame:
    """Sum the count maps in ``column`` within each group."""
    return sum_entries_by_key(rows, keys, map_entries(column), column).drop("lists")
