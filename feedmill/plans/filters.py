"""Stateless streaming jobs that copy tweets, filter them by actor or uppercase their text.

The partitioned jobs record each tweet's partition index to show how the partitioning strategy
affects load distribution. Spark filters before it shuffles, so only matching rows are shuffled.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from feedmill.functions.text import encode_folder_name, uppercase
from feedmill.operators.joins import lookup
from feedmill.operators.partitioning import (
    limit_parallelism,
    partition_by_key,
    repartition_round_robin,
    with_partition_index,
)
from feedmill.operators.rows import append_columns, keep_equal
from feedmill.plans.common import TARGET_ACTOR
from feedmill.sources.feeds import Feed, table_feed
from feedmill.sources.tables import TWEET_FIELDS, read_table
from feedmill.storage import scratch_folder
from feedmill.streaming.outputs import DeliveryLog, JobOutput

FILTER_PARTITIONS = 5
READERS = 2


def kept_as_read(tweets: DataFrame, actor: str, partitions: int) -> DataFrame:
    """Return an actor's tweets, each with the index of its input partition."""
    return with_partition_index(
        keep_equal(limit_parallelism(tweets, partitions), "actor", actor)
    )


def kept_by_actor(tweets: DataFrame, actor: str, partitions: int) -> DataFrame:
    """Return an actor's tweets with their shared partition index after partitioning by actor."""
    partitioned = partition_by_key(tweets, partitions, "actor")
    return with_partition_index(keep_equal(partitioned, "actor", actor))


def kept_evenly(tweets: DataFrame, actor: str, partitions: int) -> DataFrame:
    """Return an actor's tweets, each with its partition index after a round-robin repartition."""
    return with_partition_index(
        keep_equal(repartition_round_robin(tweets, partitions), "actor", actor)
    )


def with_uppercased_text(tweets: DataFrame) -> DataFrame:
    """Append an ``uppercased_text`` column to the tweets."""
    return append_columns(tweets, uppercased_text=uppercase("text"))


def _write_feed_output(
    feed: Feed, rows: DataFrame, output: str, job: str, **settings
) -> DataFrame:
    feed.run(JobOutput(feed.spark, output, job, **settings).append(rows))
    return feed.spark.read.schema(rows.schema).parquet(output)


def copy_tweets(feed: Feed, output: str) -> DataFrame:
    """Write every tweet's five fields, unchanged, to an output folder."""
    return _write_feed_output(
        feed, feed.rows.select(*TWEET_FIELDS), output, "copy_tweets"
    )


def all_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every tweet, as written by the pass-through streaming job."""
    return copy_tweets(table_feed(spark, sf_dir), scratch_folder(spark, "all_tweets"))


ALL_TWEETS_SQL = "SELECT id, text, actor, location, date FROM tweets"


def follow_actor(feed: Feed, output: str, actor: str = TARGET_ACTOR) -> DataFrame:
    """Filter the feed to one actor and write the text of their tweets."""
    filtered = keep_equal(feed.rows, "actor", actor).select("text", "actor")
    return _write_feed_output(feed, filtered, output, "follow_actor", actor=actor)


def actor_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target actor's tweets."""
    return follow_actor(
        table_feed(spark, sf_dir), scratch_folder(spark, "actor_tweets")
    )


ACTOR_TWEETS_SQL = f"SELECT text, actor FROM tweets WHERE actor = '{TARGET_ACTOR}'"


def uppercase_tweets(feed: Feed, output: str) -> DataFrame:
    """Write every tweet's text together with an uppercased copy."""
    uppercased = with_uppercased_text(feed.rows).select("text", "uppercased_text")
    return _write_feed_output(feed, uppercased, output, "uppercase_tweets")


def uppercased_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the original and uppercased text of every tweet."""
    return uppercase_tweets(
        table_feed(spark, sf_dir), scratch_folder(spark, "uppercased_tweets")
    )


# DuckDB's upper() maps characters one-to-one, so those that expand are replaced explicitly.
UPPERCASED_TWEETS_SQL = """
SELECT text,
       upper(replace(replace(replace(text, 'ß', 'ss'), 'ﬁ', 'fi'), 'ﬂ', 'fl')) AS uppercased_text
FROM tweets"""


def follow_in_parallel(
    feed: Feed,
    output: str,
    actor: str = TARGET_ACTOR,
    partitions: int = FILTER_PARTITIONS,
) -> DataFrame:
    """Filter by actor with parallel readers, each filtering its own input partition."""
    filtered = kept_as_read(feed.rows.select("text", "actor"), actor, partitions)
    return _write_feed_output(feed, filtered, output, "follow_in_parallel", actor=actor)


def parallel_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target actor's tweets, recording which of five readers processed each."""
    feed = table_feed(spark, sf_dir, readers=FILTER_PARTITIONS)
    return follow_in_parallel(feed, scratch_folder(spark, "parallel_filter"))


def follow_by_key(
    feed: Feed,
    output: str,
    actor: str = TARGET_ACTOR,
    partitions: int = FILTER_PARTITIONS,
) -> DataFrame:
    """Partition and filter the stream by actor, so that one partition gets all the matches."""
    filtered = kept_by_actor(feed.rows.select("text", "actor"), actor, partitions)
    return _write_feed_output(
        feed, filtered, output, "follow_by_key", actor=actor, partitions=partitions
    )


def keyed_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target actor's tweets, recording which of five partitions holds them all."""
    return follow_by_key(
        table_feed(spark, sf_dir), scratch_folder(spark, "keyed_filter")
    )


def follow_evenly(
    feed: Feed,
    output: str,
    actor: str = TARGET_ACTOR,
    partitions: int = FILTER_PARTITIONS,
) -> DataFrame:
    """Filter by actor, using round-robin partitioning to avoid skew from a high-volume actor."""
    filtered = kept_evenly(feed.rows.select("text", "actor"), actor, partitions)
    return _write_feed_output(feed, filtered, output, "follow_evenly", actor=actor)


def shuffled_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the target actor's tweets, distributed across five partitions."""
    return follow_evenly(
        table_feed(spark, sf_dir), scratch_folder(spark, "shuffled_filter")
    )


def follow_in_stages(
    feed: Feed,
    output: str,
    actor: str,
    readers: int = READERS,
    partitions: int = FILTER_PARTITIONS,
) -> DataFrame:
    """Filter and repartition by actor, with separate read and shuffle parallelism."""
    filtered = keep_equal(feed.rows.select("actor", "text"), "actor", actor)
    # Recording the reader index also stops Spark from collapsing the two partitioning steps.
    with_reader_idx = with_partition_index(
        limit_parallelism(filtered, readers), "reader_idx"
    )
    partitioned = with_partition_index(
        partition_by_key(with_reader_idx, partitions, "actor")
    )
    return _write_feed_output(
        feed,
        partitioned,
        output,
        "follow_in_stages",
        actor=actor,
        partitions=partitions,
    )


def keyed_actor_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the second most active actor's tweets, using two readers and five keyed partitions."""
    feed = table_feed(spark, sf_dir, readers=READERS)
    output = scratch_folder(spark, "keyed_actor_filter")
    return follow_in_stages(feed, output, "zhumbrel").drop("reader_idx")


def route_to_watchlists(feed: Feed, watchlists: DataFrame, output: str) -> DataFrame:
    """Write each tweet to the folder of every watchlist that contains its actor."""
    job = JobOutput(feed.spark, output, "route_to_watchlists")
    schema = "list_name string, seq bigint, actor string, text string, list string"
    routed_log = DeliveryLog(feed.spark, job.path, schema, folders=["list"])
    memberships = watchlists.select("list_name", "actor").distinct()
    memberships = memberships.withColumn("list", encode_folder_name(col("list_name")))

    def route_batch(batch_df: DataFrame, batch_id: int) -> None:
        routed_log.write(lookup(batch_df, memberships, "actor", how="inner"), batch_id)

    feed.run(job.each_delivery(feed.rows.select("seq", "actor", "text"), route_batch))
    return routed_log.read().drop("list", "delivery")


def watchlist_routing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweets routed to each watchlist."""
    watchlists = read_table(spark, sf_dir, "watchlists")
    output = scratch_folder(spark, "watchlist_routing")
    return route_to_watchlists(table_feed(spark, sf_dir), watchlists, output)


WATCHLIST_ROUTING_SQL = """
SELECT list_name, seq, actor, text
FROM tweets JOIN (SELECT DISTINCT list_name, actor FROM watchlists) USING (actor)"""
