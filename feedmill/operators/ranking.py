"""Top-N ranking per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc, row_number, spark_partition_id

GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _ranked(
    rows: DataFrame,
    n: int,
    order: Sequence[Column | str],
    keys: Sequence[str],
    name: str,
) -> DataFrame:
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn(name, rank).filter(col(name) <= n)


def top_n(
    rows: DataFrame,
    n: int,
    order: Sequence[Column | str],
    keys: Sequence[str] = (),
    name: str = "rank",
) -> DataFrame:
    """Return the top ``n`` rows of each group, or of the whole table, ranked from 1.

    Each task keeps at most ``n`` rows per group before the shuffle, so large groups don't cause
    skew.
    """
    if n < 0:
        raise ValueError(f"n must not be negative, not {n}")
    if not keys:
        rows = rows.orderBy(*order).limit(n)
    elif n > int(rows.sparkSession.conf.get(GROUP_LIMIT_SETTING)):
        # Above this threshold Spark doesn't push down the window group limit, so apply it manually.
        with_partition_id = rows.withColumn("_share", spark_partition_id())
        rows = _ranked(with_partition_id, n, order, [*keys, "_share"], name).drop(
            "_share", name
        )
    return _ranked(rows, n, order, keys, name)


def top_counts(
    counts: DataFrame, n: int, item: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Rank each group's top ``n`` items by ``count``, breaking ties by ascending item."""
    ranked = top_n(counts, n, [desc("count"), item], keys)
    return ranked.select(
        *keys, "rank", *(name for name in counts.columns if name not in keys)
    )
