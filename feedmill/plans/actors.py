"""Actor activity and hashtag interest analytics."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, try_divide, when

from feedmill.operators.joins import lookup, with_group_total
from feedmill.operators.ranking import top_counts
from feedmill.operators.running import preceding_sum, with_preceding_aggregates
from feedmill.operators.similarity import find_nearest_sets
from feedmill.plans.common import (
    CURRENT_ROSTER_SQL,
    HASHTAG_USES_SQL,
    get_current_roster,
    explode_hashtags,
)
from feedmill.sources.synthetic import sum_interest_weights
from feedmill.sources.tables import read_table, read_tables
from feedmill.storage import materialize_measured


def _tweets_per_actor(tweets: DataFrame) -> DataFrame:
    return tweets.dropna(subset="actor").groupBy("actor").count()


_TWEETS_PER_ACTOR_SQL = """
SELECT actor, count(*) AS count, row_number() OVER (ORDER BY count(*) DESC, actor) AS rank
FROM tweets WHERE actor IS NOT NULL GROUP BY actor"""


def rank_actors(tweets: DataFrame, n: int = 25) -> DataFrame:
    """Rank the top ``n`` actors by tweet count."""
    return top_counts(_tweets_per_actor(tweets), n, "actor")


def top_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the top 25 actors by tweet count across the whole feed."""
    return rank_actors(read_table(spark, sf_dir, "tweets"))


TOP_ACTORS_SQL = f"""
SELECT CAST(rank AS INT) AS rank, actor, count FROM ({_TWEETS_PER_ACTOR_SQL}) WHERE rank <= 25"""


def measure_activity(tweets: DataFrame) -> DataFrame:
    """Compute each actor's share of tweets, rank, and cumulative share by rank."""
    counts, metrics = materialize_measured(
        _tweets_per_actor(tweets), "activity", total=F.sum("count")
    )
    order_by = [desc("count"), "actor"]
    ranked = with_preceding_aggregates(
        counts, [], order_by, ahead=preceding_sum(lit(1)), held=preceding_sum("count")
    )
    count = col("count")
    total = metrics["total"] or 1
    return ranked.select(
        "actor",
        "count",
        (count / total).alias("share"),
        (col("ahead") + 1).alias("rank"),
        ((col("held") + count) / total).alias("cumulative_share"),
    )


def actor_activity_shares(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the distribution of tweets across actors."""
    return measure_activity(read_table(spark, sf_dir, "tweets"))


ACTOR_ACTIVITY_SHARES_SQL = f"""
SELECT actor, count, count / sum(count) OVER () AS share, rank,
       sum(count) OVER (ORDER BY rank) / sum(count) OVER () AS cumulative_share
FROM ({_TWEETS_PER_ACTOR_SQL})"""


def profile_interests(tweets: DataFrame) -> DataFrame:
    """Compute each hashtag's share of an actor's usage and its lift over the feed-wide share."""
    hashtag_uses = explode_hashtags(tweets.dropna(subset="actor"), "actor")
    counts, metrics = materialize_measured(
        hashtag_uses.groupBy("actor", "hashtag").count(), "uses", total=F.sum("count")
    )
    hashtag_totals = counts.groupBy("hashtag").agg(F.sum("count").alias("by_all"))
    with_actor_totals = with_group_total(counts, "count", "by_actor", "actor")
    share = col("count") / col("by_actor")
    lift = share / (col("by_all") / (metrics["total"] or 1))
    return lookup(with_actor_totals, hashtag_totals, "hashtag", costly=True).select(
        "actor", "hashtag", "count", share.alias("share"), lift.alias("lift")
    )


def actor_interest_profiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each actor's hashtag distribution."""
    return profile_interests(read_table(spark, sf_dir, "tweets"))


ACTOR_INTEREST_PROFILES_SQL = f"""
SELECT actor, hashtag, count, count / by_actor AS share, share / (by_all / total) AS lift FROM (
    SELECT actor, hashtag, count(*) AS count, sum(count(*)) OVER (PARTITION BY actor) AS by_actor,
           sum(count(*)) OVER (PARTITION BY hashtag) AS by_all, sum(count(*)) OVER () AS total
    FROM ({HASHTAG_USES_SQL}) WHERE actor IS NOT NULL GROUP BY actor, hashtag
)"""


def measure_drift(
    tweets: DataFrame, actors: DataFrame, interests: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Measure how well each actor's stated interests overlap with the subjects they post about."""
    hashtag_uses = explode_hashtags(tweets.dropna(subset="actor"), "actor").toDF(
        "actor", "subject"
    )
    posted = lookup(
        hashtag_uses, subjects.select("subject"), "subject", how="left_semi"
    )
    weights = lookup(
        sum_interest_weights(interests), subjects, "subject_idx", how="inner"
    )
    stated = weights.join(get_current_roster(actors), "actor_idx")
    actor_subject_totals = (
        posted.select("actor", "subject", lit(1).alias("uses"), lit(0).alias("weight"))
        .unionByName(stated.select("actor", "subject", lit(0).alias("uses"), "weight"))
        .groupBy("actor", "subject")
        .agg(F.sum("uses").alias("uses"), F.sum("weight").alias("weight"))
    )

    # Window partitions are bounded: each actor now has at most one row per known subject.
    actor_window = Window.partitionBy("actor")
    shares = [
        try_divide(name, F.sum(name).over(actor_window)) for name in ("uses", "weight")
    ]
    return (
        actor_subject_totals.withColumn("common", least(*shares))
        .groupBy("actor")
        .agg(
            F.sum("uses").alias("uses"),
            F.sum(when(col("weight") == 0, col("uses")).otherwise(0)).alias(
                "unlisted_uses"
            ),
            least(F.sum("common"), lit(1.0)).alias("overlap"),
            F.sum("weight").alias("weight"),
        )
        .filter((col("uses") > 0) & (col("weight") > 0))
        .drop("weight")
    )


def interest_drift(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the overlap of stated and observed interests for each actor who has both."""
    return measure_drift(
        *read_tables(spark, sf_dir, "tweets", "actors", "interests", "subjects")
    )


INTEREST_DRIFT_SQL = f"""
WITH posted AS (
    SELECT actor, hashtag AS subject, count(*) AS uses,
           count(*) / sum(count(*)) OVER (PARTITION BY actor) AS posted_share
    FROM ({HASHTAG_USES_SQL}) WHERE hashtag IN (SELECT subject FROM subjects)
    GROUP BY actor, hashtag
), stated AS (
    SELECT actor, subject, sum(weight) / sum(sum(weight)) OVER (PARTITION BY actor) AS stated_share
    FROM ({CURRENT_ROSTER_SQL}) JOIN interests USING (actor_idx) JOIN subjects USING (subject_idx)
    WHERE weight > 0 GROUP BY actor, subject
)
SELECT actor, CAST(sum(uses) AS BIGINT) AS uses,
       CAST(coalesce(sum(uses) FILTER (stated_share IS NULL), 0) AS BIGINT) AS unlisted_uses,
       sum(least(posted_share, coalesce(stated_share, 0))) AS overlap
FROM posted LEFT JOIN stated USING (actor, subject)
WHERE actor IN (SELECT actor FROM stated) GROUP BY actor"""


def match_actors(
    tweets: DataFrame, min_hashtags: int = 5, orders: int = 12
) -> DataFrame:
    """Find an approximate nearest neighbour by hashtag set for each actor with enough hashtags."""
    matches = find_nearest_sets(
        explode_hashtags(tweets, "actor"), "actor", "hashtag", min_hashtags, orders
    )
    return matches.withColumnRenamed("size", "hashtags")


def similar_actors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return an approximate nearest neighbour for each actor with at least five hashtags."""
    return match_actors(read_table(spark, sf_dir, "tweets"))
