"""Approximate aggregations and sampling with bounded memory per group."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    count,
    hll_union_agg,
    percentile_approx,
    unix_date,
)

from feedmill.operators.sampling import sample_per_group
from feedmill.operators.sketches import (
    CountMin,
    distinct_estimate,
    distinct_sketch,
    heavy_hitters,
)
from feedmill.plans.common import DEFAULT_SEED, explode_hashtags
from feedmill.plans.quality import type_tweets
from feedmill.sources.tables import read_table, read_tables
from feedmill.storage import save, scratch_folder

DELAY_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def estimate_reach(tweets: DataFrame) -> DataFrame:
    """Estimate the number of distinct actors per hashtag."""
    reach = distinct_estimate(distinct_sketch("actor")).alias("reach")
    return (
        explode_hashtags(tweets, "actor")
        .groupBy("hashtag")
        .agg(count("*").alias("count"), reach)
    )


def approx_hashtag_reach(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hashtag's exact tweet count and approximate distinct actor count."""
    return estimate_reach(read_table(spark, sf_dir, "tweets"))


def estimate_active_actors(tweets: DataFrame, output: str, days: int = 3) -> DataFrame:
    """Write daily HyperLogLog sketches per location, and estimate daily and rolling active actors.

    Sketches merge without double-counting actors, so the output can be queried for any date range.
    """
    if days < 2:
        raise ValueError(f"the longer span must be at least two days, not {days}")
    daily_sketches = tweets.groupBy(
        "location", col("received_at").cast("date").alias("day")
    ).agg(count("*").alias("count"), distinct_sketch("actor").alias("actors"))
    window = (
        Window.partitionBy("location")
        .orderBy(unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    return save(daily_sketches, output).select(
        "location",
        "day",
        "count",
        distinct_estimate("actors").alias("actors_1d"),
        distinct_estimate(hll_union_agg("actors").over(window)).alias(
            f"actors_{days}d"
        ),
    )


def approx_rolling_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate daily and rolling three-day active actor counts per location."""
    output = scratch_folder(spark, "approx_rolling_actors")
    return estimate_active_actors(read_table(spark, sf_dir, "tweets"), output)


def find_heavy_hashtags(
    tweets: DataFrame, share: float = 0.005, error: float = 0.0005
) -> DataFrame:
    """Find heavy hitters with at least ``share`` of all uses, without counting every hashtag."""
    frequent_hashtags = heavy_hitters(explode_hashtags(tweets), "hashtag", share, error)
    return frequent_hashtags.withColumnRenamed("total", "total_uses")


def approx_heavy_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the hashtags that account for at least 0.5% of all hashtag uses."""
    return find_heavy_hashtags(read_table(spark, sf_dir, "tweets"))


def estimate_subject_counts(
    tweets: DataFrame, subjects: DataFrame, output: str
) -> DataFrame:
    """Write a count-min sketch of hashtag uses and estimate the count for each known subject."""
    sketch = CountMin()
    summary = save(sketch.summarize(explode_hashtags(tweets), "hashtag"), output)
    return sketch.estimate(summary, subjects, "subject")


def approx_subject_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each subject's approximate usage count, which is never an underestimate."""
    output = scratch_folder(spark, "approx_subject_counts")
    return estimate_subject_counts(
        *read_tables(spark, sf_dir, "tweets", "subjects"), output
    )


def estimate_delays(tweets: DataFrame, accuracy: int = 5000) -> DataFrame:
    """Estimate p50, p95 and p99 delays per source, with relative rank error ``1 / accuracy``."""
    quantiles = percentile_approx(
        "delay_seconds", list(DELAY_QUANTILES.values()), accuracy
    )
    delays_by_source = (
        type_tweets(tweets)
        .groupBy("source_id")
        .agg(
            count("delay_seconds").alias("count"),
            *(
                quantiles[index].alias(name)
                for index, name in enumerate(DELAY_QUANTILES)
            ),
        )
    )
    return delays_by_source.filter(col("count") > 0)


def approx_delay_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return approximate arrival delay quantiles for each source."""
    return estimate_delays(read_table(spark, sf_dir, "tweets"))


def preview_locations(
    tweets: DataFrame, n: int = 30, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Take a uniform, reproducible sample of ``n`` tweets per location."""
    projected = tweets.select("location", "seq", "actor", "text")
    sampled = sample_per_group(projected, ["location"], "seq", n, seed)
    return sampled.select("location", "slot", "seq", "actor", "text")


def sample_tweets_per_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a sample of 30 tweets per location, or all of its tweets if it has fewer."""
    return preview_locations(read_table(spark, sf_dir, "tweets"))
