"""Location analytics: top words and hashtags per location, and hashtag spread across locations."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    explode,
    first,
    row_number,
    struct,
    unix_micros,
)

from feedmill.functions.numbers import floor_div
from feedmill.functions.text import words
from feedmill.functions.times import ntz_to_timestamp, utc_day
from feedmill.operators.ranking import top_counts
from feedmill.plans.common import (
    EVENT_TIME_SQL,
    HASHTAG_USES_SQL,
    RUN_SQL,
    with_valid_event_time,
    explode_hashtags,
    lowercase_sql,
)
from feedmill.sources.tables import read_table


def rank_words(tweets: DataFrame, n: int = 10) -> DataFrame:
    """Rank the ``n`` most frequent words per location, excluding hashtags."""
    occurrences = tweets.select("location", explode(words("text")).alias("word"))
    return top_counts(
        occurrences.groupBy("location", "word").count(), n, "word", ["location"]
    )


def top_words_per_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the ten most frequent words per location."""
    return rank_words(read_table(spark, sf_dir, "tweets"))


TOP_WORDS_PER_LOCATION_SQL = f"""
SELECT location,
       CAST(row_number() OVER (PARTITION BY location ORDER BY count DESC, word) AS INT) AS rank,
       word, count
FROM (
    SELECT location, {lowercase_sql("token")} AS word, count(*) AS count
    FROM (SELECT location, unnest(regexp_extract_all(text, '#?{RUN_SQL}')) AS token FROM tweets)
    WHERE NOT starts_with(token, '#') GROUP BY ALL
) QUALIFY rank <= 10"""


def rank_daily_hashtags(tweets: DataFrame, n: int = 5) -> DataFrame:
    """Rank the top ``n`` hashtags per event date and location, with distinct actor counts."""
    occurrences = explode_hashtags(
        with_valid_event_time(tweets),
        utc_day("event_time").alias("day"),
        "location",
        "actor",
    )
    counts = occurrences.groupBy("day", "location", "hashtag").agg(
        count("*").alias("count"), count_distinct("actor").alias("actors")
    )
    return top_counts(counts, n, "hashtag", ["day", "location"])


def top_hashtags_per_location(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the five most frequent hashtags per day and location."""
    return rank_daily_hashtags(read_table(spark, sf_dir, "tweets"))


TOP_HASHTAGS_PER_LOCATION_SQL = f"""
SELECT day, location,
       CAST(row_number() OVER (PARTITION BY day, location ORDER BY count DESC, hashtag) AS INT)
           AS rank,
       hashtag, count, actors
FROM (
    SELECT CAST({EVENT_TIME_SQL} AS DATE) AS day, location, hashtag, count(*) AS count,
           count(DISTINCT actor) AS actors
    FROM ({HASHTAG_USES_SQL}) GROUP BY ALL
) WHERE day IS NOT NULL QUALIFY rank <= 5"""


def trace_hashtags(tweets: DataFrame) -> DataFrame:
    """Return the first-seen time, first actor and arrival rank per hashtag and location."""
    occurrence = struct("received_at", "seq", "actor").alias("sighting")
    first_occurrences = (
        explode_hashtags(tweets.dropna(subset="location"), "location", occurrence)
        .groupBy("hashtag", "location")
        .agg(F.min("sighting").alias("first"), count("*").alias("count"))
        .withColumn("first_seen", ntz_to_timestamp("first.received_at"))
    )
    # After aggregation a hashtag has one row per location, so window partitions stay small.
    arrival_window = Window.partitionBy("hashtag").orderBy("first")
    lag_us = unix_micros("first_seen") - unix_micros(
        first("first_seen").over(arrival_window)
    )
    return first_occurrences.select(
        "hashtag",
        "location",
        "first_seen",
        col("first.actor").alias("first_actor"),
        "count",
        row_number().over(arrival_window).alias("arrival_rank"),
        floor_div(lag_us, 1_000_000).alias("lag_seconds"),
    )


def hashtag_spread(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return when and in what order each hashtag first appeared in each location."""
    return trace_hashtags(read_table(spark, sf_dir, "tweets"))


HASHTAG_SPREAD_SQL = f"""
SELECT hashtag, location, received_at AS first_seen, actor AS first_actor, count,
       CAST(row_number() OVER route AS INT) AS arrival_rank,
       (epoch_us(received_at) - epoch_us(min(received_at) OVER route)) // 1000000 AS lag_seconds
FROM (
    SELECT *, count(*) OVER (PARTITION BY hashtag, location) AS count
    FROM ({HASHTAG_USES_SQL}) WHERE location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY hashtag, location ORDER BY received_at, seq) = 1
) WINDOW route AS (PARTITION BY hashtag ORDER BY received_at, seq)"""
