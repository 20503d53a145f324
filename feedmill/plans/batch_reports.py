"""Per-batch reports over a stored tweet log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, struct, when

from feedmill.functions.numbers import parse_counter
from feedmill.operators.batching import (
    LARGE_BATCH,
    assign_sequential_batches,
    with_batch,
)
from feedmill.operators.counting import aggregate_batches, count_per_batch
from feedmill.operators.ranking import top_counts
from feedmill.operators.running import (
    preceding_max,
    preceding_sum,
    with_preceding_aggregates,
)
from feedmill.plans.batch_counts import LOCATION_COUNTS_SQL
from feedmill.plans.common import COUNTER_SQL, batch_sql
from feedmill.sources.tables import read_table


def rebatch_by_arrival(tweets: DataFrame, batch_size: int = LARGE_BATCH) -> DataFrame:
    """Deduplicate a log and assign fixed-size batches in arrival order, ignoring sequence gaps."""
    arrivals = tweets.select("seq", "received_at").distinct()
    return assign_sequential_batches(arrivals, batch_size, ["received_at", "seq"]).drop(
        "received_at"
    )


def fixed_size_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tweet's gapless position and batch ID, using a fixed batch size of 100."""
    return rebatch_by_arrival(read_table(spark, sf_dir, "tweets"))


FIXED_SIZE_BATCHES_SQL = """
SELECT *, (position - 1) // 100 AS batch_id FROM (
    SELECT seq, row_number() OVER (ORDER BY received_at, seq) AS position
    FROM (SELECT DISTINCT seq, received_at FROM tweets)
)"""


def count_across_sources(tweets: DataFrame, batch_size: int = LARGE_BATCH) -> DataFrame:
    """Count tweets and sources per batch and location, batching by each source's own counter."""
    batched = with_batch(
        tweets.withColumn("counter", parse_counter("id")), batch_size, "counter"
    )
    return aggregate_batches(
        batched, "location", count=F.count("*"), sources=count_distinct("source_id")
    )


def multi_source_location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tweet and source counts per location, in batches of 100 tweets from each source."""
    return count_across_sources(read_table(spark, sf_dir, "tweets"))


MULTI_SOURCE_LOCATION_COUNTS_SQL = f"""
SELECT {batch_sql(100, "counter")} AS batch_id, location, count(*) AS count,
       count(DISTINCT source_id) AS sources
FROM (SELECT *, {COUNTER_SQL} AS counter FROM tweets) GROUP BY ALL"""


def rank_batch_locations(
    tweets: DataFrame, n: int = 3, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Rank the top ``n`` locations by tweet count in each batch."""
    counts = count_per_batch(
        with_batch(tweets.dropna(subset="location"), batch_size), "location"
    )
    return top_counts(counts, n, "location", ["batch_id"])


def top_locations_per_batch(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top three locations by tweet count for each batch of 100."""
    return rank_batch_locations(read_table(spark, sf_dir, "tweets"))


TOP_LOCATIONS_PER_BATCH_SQL = f"""
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id ORDER BY count DESC, location) AS INT) AS rank,
       location, count
FROM ({LOCATION_COUNTS_SQL}) WHERE location IS NOT NULL QUALIFY rank <= 3"""


def accumulate_locations(tweets: DataFrame, batch_size: int = LARGE_BATCH) -> DataFrame:
    """Compute each location's per-batch count, running total and delta from the previous batch."""
    running_counts = with_preceding_aggregates(
        count_per_batch(with_batch(tweets, batch_size), "location"),
        ["location"],
        ["batch_id"],
        so_far=preceding_sum("count"),
        last=preceding_max(struct("batch_id", "count")),
    )
    count = col("count")
    previous_count = when(
        col("last.batch_id") == col("batch_id") - 1, col("last.count")
    )
    return running_counts.select(
        "batch_id",
        "location",
        "count",
        (col("so_far") + count).alias("running_total"),
        (count - previous_count.otherwise(0)).alias("delta"),
    )


def running_location_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each location's running total after every batch of 100 in which it occurs."""
    return accumulate_locations(read_table(spark, sf_dir, "tweets"))


RUNNING_LOCATION_TOTALS_SQL = f"""
SELECT *, CAST(sum(count) OVER batches AS BIGINT) AS running_total,
       count - coalesce(max(count) OVER (batches RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING), 0)
           AS delta
FROM ({LOCATION_COUNTS_SQL}) WINDOW batches AS (PARTITION BY location ORDER BY batch_id)"""
