"""Skew-aware lookup joins, for inputs where one join key may account for many of the rows."""

import math
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    try_element_at,
    xxhash64,
)

from feedmill.storage import cached, materialize

SKEW_SAMPLE_FRACTION = 0.01
BUCKETS_PER_PARTITION = 16


def estimated_bytes(table: DataFrame) -> int:
    """Return Spark's size estimate for a table, which is the file size for file-backed data."""
    return int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table's estimated size is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimated_bytes(table) <= threshold


def _salt_count_per_key(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return the number of salts each key needs to fit in a partition, or None if there is no skew.

    Keys are counted in a fixed number of hash buckets, so neither the collected counts nor the
    returned expression grows with the data.
    """
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = pmod(xxhash64(*keys), lit(num_partitions * BUCKETS_PER_PARTITION))
    sample = rows.select(bucket.alias("bucket")).sample(SKEW_SAMPLE_FRACTION, seed=0)
    bucket_sizes = dict(sample.groupBy("bucket").count().collect())
    target_size = sum(bucket_sizes.values()) / num_partitions
    hot_buckets = {
        key: math.ceil(2 * size / target_size)
        for key, size in bucket_sizes.items()
        if size > target_size
    }
    if not hot_buckets:
        return None
    salt_counts = expr(
        f"map({', '.join(f'{key}L, {count}' for key, count in hot_buckets.items())})"
    )
    return coalesce(try_element_at(salt_counts, bucket), lit(1))


class SkewAwareLookup:
    """Joins ``rows`` to any number of lookup tables similar in size to ``like``.

    Small tables are broadcast. Otherwise, or if ``like`` is omitted, both sides are shuffled: hot
    keys are salted and the matching lookup rows are replicated once per salt. Detecting hot keys
    takes an extra scan of ``rows``; set ``costly`` to materialize them first. For streaming input,
    use one instance per micro-batch.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        like: DataFrame | None = None,
        costly: bool = False,
    ):
        self._keys = list(keys)
        self._is_small = like is not None and fits_broadcast(like)
        self._rows = (
            materialize(rows, "lookup") if costly and not self._is_small else rows
        )
        self._pieces = None if self._is_small else _salt_count_per_key(self._rows, keys)
        if self._pieces is not None:
            # Salt by partition ID: a random salt changes on retry, and a hash can't split duplicates.
            self._rows = self._rows.withColumn(
                "_salt", spark_partition_id() % self._pieces
            )

    @property
    def _join_keys(self) -> list[str]:
        return self._keys if self._pieces is None else [*self._keys, "_salt"]

    @contextmanager
    def pinned(self) -> Iterator[Self]:
        """Cache the rows partitioned and sorted, so joins in this context shuffle only lookup tables.

        Even small tables are not broadcast, because a loop would collect a new one for every join.
        """
        original_rows, keys = self._rows, self._join_keys
        if self._is_small:
            with type(self)(original_rows, keys).pinned() as shuffle_lookup:
                yield shuffle_lookup
            return
        num_partitions = int(
            original_rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        with cached(
            original_rows.repartition(num_partitions, *keys).sortWithinPartitions(*keys)
        ) as cached_rows:
            # Spark only uses a cache's partitioning once the cache is populated.
            cached_rows.count()
            self._rows = cached_rows.hint("merge")
            yield self
        self._rows = original_rows

    def join(self, table: DataFrame, how: str = "left") -> DataFrame:
        """Join the rows to ``table`` using a left, inner, semi or anti join."""
        rows, keys = self._rows, self._keys
        if self._is_small:
            return rows.join(broadcast(table), keys, how)
        if self._pieces is None:
            return rows.join(table, keys, how)
        # Both sides must hash the same types to agree on which keys are hot.
        table = table.withColumns(
            {key: col(key).try_cast(rows.schema[key].dataType) for key in keys}
        )
        replicated = table.withColumn(
            "_salt", explode(sequence(lit(0), self._pieces - 1))
        )
        return rows.join(replicated, self._join_keys, how).drop("_salt")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    *keys: str,
    how: str = "left",
    costly: bool = False,
) -> DataFrame:
    """Join ``rows`` to a single lookup ``table``; see `SkewAwareLookup`. Null keys never match."""
    return SkewAwareLookup(rows, keys, table, costly).join(table, how)


def with_group_total(rows: DataFrame, value: str, name: str, *keys: str) -> DataFrame:
    """Add the sum of ``value`` over each row's group, or over all rows if there are no keys.

    Scans ``rows`` twice instead of using a window, which would process each group in one task.
    """
    if not keys:
        return rows.withColumn(name, rows.agg(F.sum(value)).scalar())
    return lookup(rows, rows.groupBy(*keys).agg(F.sum(value).alias(name)), *keys)
