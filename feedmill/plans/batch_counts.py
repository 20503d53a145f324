"""Streaming jobs that compute per-batch counts. Counts reset with each batch.

All batches in a delivery (micro-batch) are processed together, so the cost of a trigger doesn't
depend on the batch size.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    sort_array,
    transform,
    when,
)

from feedmill.functions.maps import get_count, sort_entries_by_key
from feedmill.operators.batching import LARGE_BATCH, SMALL_BATCH, with_batch
from feedmill.operators.counting import (
    collect_counts,
    count_map_per_batch,
    count_map_per_partition,
    count_per_batch,
)
from feedmill.operators.partitioning import assign_round_robin
from feedmill.plans.common import HASHTAG_USES_SQL, batch_sql, explode_hashtags
from feedmill.sources.feeds import Feed, replay, table_feed
from feedmill.sources.tables import read_table
from feedmill.storage import scratch_folder
from feedmill.streaming.batch_tables import counts_table, maps_table
from feedmill.streaming.outputs import DeliveryLog, JobOutput

COUNTING_PARTITIONS = 6


def _write_batch_counts(
    feed: Feed, df: DataFrame, key: str, output: str, batch_size: int
) -> DataFrame:
    batched = with_batch(df, batch_size).select("batch_id", key)
    job = JobOutput(feed.spark, output, f"count_{key}s", batch_size=batch_size)
    table = counts_table(feed.spark, job.path, key)

    def write_delivery(delivery: DataFrame, delivery_id: int) -> None:
        table.write(count_per_batch(delivery, key), delivery_id)

    feed.run(job.each_delivery(batched, write_delivery))
    return table.finish()


def count_locations(
    feed: Feed, output: str, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Count tweets per location within each batch, and write each batch's counts once."""
    return _write_batch_counts(feed, feed.rows, "location", output, batch_size)


def location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tweet counts per location for each batch of 100."""
    return count_locations(
        table_feed(spark, sf_dir), scratch_folder(spark, "location_counts")
    )


LOCATION_COUNTS_SQL = f"""
SELECT {batch_sql(100)} AS batch_id, location, count(*) AS count FROM tweets GROUP BY ALL"""


def small_batch_location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tweet counts per location for each batch of five."""
    output = scratch_folder(spark, "small_batch_location_counts")
    return count_locations(table_feed(spark, sf_dir), output, SMALL_BATCH)


SMALL_BATCH_LOCATION_COUNTS_SQL = f"""
SELECT {batch_sql(5)} AS batch_id, location, count(*) AS count FROM tweets GROUP BY ALL"""


def count_hashtags(feed: Feed, output: str, batch_size: int = LARGE_BATCH) -> DataFrame:
    """Count tweets per hashtag within each batch, and write each batch's counts once."""
    return _write_batch_counts(
        feed, explode_hashtags(feed.rows, "seq"), "hashtag", output, batch_size
    )


def hashtag_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tweet counts per hashtag for each batch of 100."""
    return count_hashtags(
        table_feed(spark, sf_dir), scratch_folder(spark, "hashtag_counts")
    )


HASHTAG_COUNTS_SQL = f"""
SELECT {batch_sql(100)} AS batch_id, hashtag, count(*) AS count
FROM ({HASHTAG_USES_SQL}) GROUP BY ALL"""


def map_locations(
    feed: Feed,
    output: str,
    batch_size: int = LARGE_BATCH,
    column: str = "location_counts",
) -> DataFrame:
    """Write one record per batch, containing a map from location to tweet count."""
    batched = with_batch(feed.rows, batch_size).select("batch_id", "location")
    job = JobOutput(
        feed.spark, output, "map_locations", batch_size=batch_size, column=column
    )
    table = maps_table(feed.spark, job.path, column)

    def write_delivery(delivery: DataFrame, delivery_id: int) -> None:
        table.write(count_map_per_batch(delivery, "location", column), delivery_id)

    feed.run(job.each_delivery(batched, write_delivery))
    return table.finish()


def _build_sorted_count_maps(
    spark: SparkSession, sf_dir: str, batch_size: int, column: str
) -> DataFrame:
    output = scratch_folder(spark, "location_maps")
    count_maps = map_locations(table_feed(spark, sf_dir), output, batch_size, column)
    return count_maps.withColumn(column, sort_entries_by_key(column, "location"))


def _sorted_count_maps_sql(counts_sql: str, column: str) -> str:
    return f"""
SELECT batch_id,
       coalesce(list({{'location': location, 'count': count}} ORDER BY location)
                FILTER (location IS NOT NULL), []) AS {column}
FROM ({counts_sql}) GROUP BY batch_id"""


def location_count_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count map entries for each batch of 100, sorted by location."""
    return _build_sorted_count_maps(spark, sf_dir, LARGE_BATCH, "location_counts")


LOCATION_COUNT_MAP_SQL = _sorted_count_maps_sql(LOCATION_COUNTS_SQL, "location_counts")


def small_batch_location_map(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the count map entries for each batch of five, sorted by location."""
    return _build_sorted_count_maps(spark, sf_dir, SMALL_BATCH, "aggregated_result")


SMALL_BATCH_LOCATION_MAP_SQL = _sorted_count_maps_sql(
    SMALL_BATCH_LOCATION_COUNTS_SQL, "aggregated_result"
)


def partial_maps(batched: DataFrame, partitions: int) -> DataFrame:
    """Assign tweets to partitions round-robin and count locations per batch and partition."""
    partitioned = assign_round_robin(batched.select("batch_id", "location"), partitions)
    return count_map_per_partition(partitioned, "location", "aggregated_result")


def map_locations_per_partition(
    feed: Feed,
    output: str,
    batch_size: int = SMALL_BATCH,
    partitions: int = COUNTING_PARTITIONS,
) -> DataFrame:
    """Write one unmerged map of location counts per batch and partition."""
    batched = with_batch(feed.rows, batch_size).select("batch_id", "location")
    job = JobOutput(
        feed.spark, output, "map_locations_per_partition", batch_size=batch_size
    )
    table = maps_table(feed.spark, job.path, "aggregated_result", per_partition=True)

    def write_delivery(delivery: DataFrame, delivery_id: int) -> None:
        table.write(partial_maps(delivery, partitions), delivery_id)

    feed.run(job.each_delivery(batched, write_delivery))
    return table.finish()


def partial_location_maps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the six per-partition counts and their total for each location and batch of five."""
    output = scratch_folder(spark, "partial_location_maps")
    count_maps = map_locations_per_partition(table_feed(spark, sf_dir), output)
    entries = count_maps.select(
        "*", explode("aggregated_result").alias("location", "count")
    )
    partial_counts = [
        F.sum(when(col("partition_idx") == index, col("count")).otherwise(0))
        for index in range(COUNTING_PARTITIONS)
    ]
    return entries.groupBy("batch_id", "location").agg(
        array(*partial_counts).alias("partials"), F.sum("count").alias("count")
    )


def count_deliveries(feed: Feed, output: str) -> DataFrame:
    """Count tweets per location within each delivery, and write the counts by delivery ID."""
    job = JobOutput(feed.spark, output, "count_deliveries")
    log = DeliveryLog(feed.spark, job.path, "location string, count bigint")

    def write_delivery(delivery: DataFrame, delivery_id: int) -> None:
        log.write(delivery.groupBy("location").count(), delivery_id)

    feed.run(job.each_delivery(feed.rows.select("location"), write_delivery))
    return log.read()


def stream_trigger_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return per-delivery and total location counts from a replay of at least three deliveries."""
    tweets = read_table(spark, sf_dir, "tweets").select("seq", "location")
    feed = replay(tweets, scratch_folder(spark, "replay"), at_least=3)
    counts = count_deliveries(feed, scratch_folder(spark, "stream_trigger_counts"))
    delivery_ids = counts.agg(sort_array(collect_set("delivery"))).scalar()
    by_location = counts.groupBy("location").agg(
        collect_counts("delivery").alias("counts"), F.sum("count").alias("total")
    )
    per_delivery = transform(
        "deliveries", lambda delivery_id: get_count("counts", delivery_id)
    )
    return by_location.withColumn("deliveries", delivery_ids).select(
        "location", per_delivery.alias("per_delivery"), "total"
    )
