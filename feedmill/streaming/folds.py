"""User-defined folds over streams whose batches span micro-batches."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from feedmill.operators.custom import (
    MULTIPLICITY_COLUMN,
    Fold,
    count_occurrences,
    fold_counted,
)
from feedmill.sources.feeds import Feed
from feedmill.storage import cached
from feedmill.streaming.outputs import DeliveryLog, JobOutput


def fold_stream(
    feed: Feed,
    output: JobOutput,
    batched_df: DataFrame,
    fold: Fold,
    fields: Sequence[str],
    order: Sequence[str],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Run `feedmill.operators.custom.fold_batches` over ``batched_df``, a feed's batched rows.

    Fold states cannot be merged, so the latest batch's rows are buffered in ``_state`` until a
    later batch begins. Its result is then written to ``finished`` exactly once. When the feed
    ends, the last batch is folded into ``last``; a later run may still add to that batch. Batches
    must arrive in order: a late row for a finished batch fails the micro-batch before any write.
    """
    spark = feed.spark
    group_cols = ["batch_id", *keys]
    batch_id = col("batch_id")

    def pre_aggregate(df: DataFrame) -> DataFrame:
        return count_occurrences(df, [*group_cols, *order, *fields])

    def apply_fold(df: DataFrame) -> DataFrame:
        return fold_counted(df, fold, fields, group_cols, order)

    pending_log = DeliveryLog(
        spark, f"{output.path}/_state/waiting", pre_aggregate(batched_df).schema
    )
    schema = apply_fold(pending_log.read_delivery(-1)).schema
    finished_log = DeliveryLog(spark, f"{output.path}/finished", schema)
    last_batch_log = DeliveryLog(spark, f"{output.path}/last", schema)

    def process_delivery(delivery_df: DataFrame, delivery_id: int) -> None:
        pending_df = pending_log.read_delivery(delivery_id - 1)
        (open_batch_id,) = pending_df.agg(F.max(batch_id)).first()
        combined_df = pending_df.unionByName(
            delivery_df.withColumn(MULTIPLICITY_COLUMN, lit(1)).select(
                pending_df.columns
            )
        )
        with cached(pre_aggregate(combined_df)) as counted_df:
            min_batch_id, max_batch_id = counted_df.agg(
                F.min(batch_id), F.max(batch_id)
            ).first()
            if open_batch_id is not None and min_batch_id < open_batch_id:
                raise ValueError(
                    f"batch {min_batch_id} is already finished: the feed is not in order"
                )
            finished_log.write(
                apply_fold(counted_df.filter(batch_id < lit(max_batch_id))), delivery_id
            )
            pending_log.write(
                counted_df.filter(batch_id == lit(max_batch_id)), delivery_id
            )

    required_cols = dict.fromkeys([*group_cols, *order, *fields])
    feed.run(output.each_delivery(batched_df.select(*required_cols), process_delivery))
    last_delivery_id = pending_log.last_delivery()
    last_batch_log.write(
        apply_fold(pending_log.read_delivery(last_delivery_id)), last_delivery_id
    )
    return (
        finished_log.read()
        .drop("delivery")
        .unionByName(last_batch_log.read_delivery(last_delivery_id))
    )
