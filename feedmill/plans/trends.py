"""Trending hashtags: hourly reports, streaming time-decayed scores and a live leaderboard."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode_outer,
    greatest,
    isnull,
    lit,
    timestamp_seconds,
    unix_micros,
    when,
    zeroifnull,
)

from feedmill.functions.numbers import floor_div
from feedmill.functions.text import hashtags
from feedmill.functions.times import HOUR, ntz_to_timestamp, epoch_hour, hour_start
from feedmill.operators.fading import (
    compute_decayed_scores,
    merge_scores,
    running_scores,
    decayed_score_at,
)
from feedmill.operators.leaderboards import BOARD_SCHEMA, NEGLIGIBLE_SCORE, leaderboards
from feedmill.operators.ranking import top_n
from feedmill.plans.common import (
    EVENT_TIME_SQL,
    HASHTAG_USES_SQL,
    with_valid_event_time,
    explode_hashtags,
)
from feedmill.sources.feeds import Feed, ordered_table_feed, table_feed
from feedmill.sources.tables import read_table
from feedmill.storage import materialize, materialize_measured, scratch_folder
from feedmill.streaming.merge_table import MergeTable
from feedmill.streaming.outputs import DeliveryLog, JobOutput

HALF_LIFE = 6 * HOUR
TICK = HOUR // 4


def rank_hourly_trends(
    tweets: DataFrame, n: int = 5, baseline_hours: int = 24, min_count: int = 3
) -> DataFrame:
    """Rank each hour's hashtags by ``count / (1 + trailing hourly average)``."""
    occurrences = explode_hashtags(
        with_valid_event_time(tweets), epoch_hour("event_time").alias("hour")
    )
    baseline_window = (
        Window.partitionBy("hashtag").orderBy("hour").rangeBetween(-baseline_hours, -1)
    )
    count = col("count")
    scored = (
        occurrences.groupBy("hashtag", "hour")
        .count()
        .withColumn("baseline", zeroifnull(F.sum("count").over(baseline_window)))
        .filter(count >= min_count)
        .withColumn(
            "score", baseline_hours * count / (baseline_hours + col("baseline"))
        )
    )
    start = hour_start(col("hour")).alias("hour_start")
    ranked = top_n(scored, n, [desc("score"), "hashtag"], ["hour"])
    return ranked.select(start, "rank", "hashtag", "count", "baseline", "score")


def trending_hashtags(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hour's top five trending hashtags relative to the previous 24 hours."""
    return rank_hourly_trends(read_table(spark, sf_dir, "tweets"))


TRENDING_HASHTAGS_SQL = f"""
WITH hourly AS (
    SELECT date_trunc('hour', {EVENT_TIME_SQL}) AS hour_start, hashtag, count(*) AS count
    FROM ({HASHTAG_USES_SQL}) GROUP BY ALL
), scored AS (
    SELECT *, (SELECT CAST(coalesce(sum(b.count), 0) AS BIGINT) FROM hourly b
               WHERE b.hashtag = h.hashtag AND b.hour_start < h.hour_start
                 AND b.hour_start >= h.hour_start - INTERVAL 24 HOUR) AS baseline
    FROM hourly h WHERE count >= 3 AND hour_start IS NOT NULL
)
SELECT hour_start,
       CAST(row_number() OVER (PARTITION BY hour_start ORDER BY score DESC, hashtag) AS INT)
           AS rank,
       hashtag, count, baseline, score
FROM (SELECT *, 24 * count / (24 + baseline) AS score FROM scored) QUALIFY rank <= 5"""


def _score_table(spark: SparkSession, path: str, half_life_seconds: int) -> MergeTable:
    schema = "hashtag string, count bigint, last_seen timestamp, score double"
    return MergeTable(
        spark,
        path,
        schema,
        lambda states: merge_scores(states, ["hashtag"], half_life_seconds),
    )


def keep_trend_scores(
    feed: Feed, output: str, half_life_seconds: int = HALF_LIFE
) -> DataFrame:
    """Maintain a table of hashtag scores that decay exponentially with the given half-life."""
    job = JobOutput(
        feed.spark, output, "keep_trend_scores", half_life_seconds=half_life_seconds
    )
    table = _score_table(feed.spark, job.path, half_life_seconds)

    def upsert_scores(occurrences: DataFrame, delivery_id: int) -> None:
        table.write(
            compute_decayed_scores(occurrences, ["hashtag"], "time", half_life_seconds),
            delivery_id,
        )

    # Score tweets without hashtags under a null key so the table tracks the feed's latest time.
    timestamped = feed.rows.withColumn("time", ntz_to_timestamp("received_at"))
    occurrences = timestamped.select(
        "time", explode_outer(hashtags("text")).alias("hashtag")
    )
    feed.run(job.each_delivery(occurrences, upsert_scores))
    scores = table.finish()
    decayed_score = decayed_score_at(
        scores.agg(F.max("last_seen")).scalar(), half_life_seconds
    )
    current_score = when(decayed_score < NEGLIGIBLE_SCORE, 0.0).otherwise(decayed_score)
    return scores.withColumn("current_score", current_score).dropna(subset="hashtag")


def stream_trending_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each hashtag's score (six-hour half-life) as of its last use and the feed's end."""
    output = scratch_folder(spark, "stream_trending_scores")
    return keep_trend_scores(table_feed(spark, sf_dir), output)


STREAM_TRENDING_SCORES_SQL = f"""
SELECT hashtag, count, last_seen, score,
       CASE WHEN faded < 1e-12 THEN 0 ELSE faded END AS current_score
FROM (
    SELECT hashtag, count(*) AS count, max(received_at) AS last_seen,
           sum(pow(0.5, (epoch_us(own_end) - epoch_us(received_at)) / 21600e6)) AS score,
           sum(pow(0.5, (epoch_us(feed_end) - epoch_us(received_at)) / 21600e6)) AS faded
    FROM (
        SELECT *, max(received_at) OVER (PARTITION BY hashtag) AS own_end,
               (SELECT max(received_at) FROM tweets) AS feed_end
        FROM ({HASHTAG_USES_SQL})
    ) GROUP BY hashtag
)"""


def _get_leaderboard_changes(snapshots: DataFrame) -> DataFrame:
    """Return the leaderboard rows where a hashtag ``entered``, ``moved`` or ``left``."""
    change_type = (
        when(isnull("previous_rank"), "entered")
        .when(isnull("rank"), "left")
        .when(col("rank") != col("previous_rank"), "moved")
    )
    return snapshots.select(
        timestamp_seconds("tick").alias("as_of"),
        col("key").alias("hashtag"),
        change_type.alias("change"),
        "rank",
        "previous_rank",
        col("score").alias("current_score"),
    ).dropna(subset="change")


def publish_trend_changes(
    feed: Feed,
    output: str,
    n: int = 10,
    half_life_seconds: int = HALF_LIFE,
    tick_seconds: int = TICK,
) -> DataFrame:
    """Publish a per-tick changelog of the top ``n`` hashtags by decayed score.

    The leaderboard at a tick includes the tweets received up to it. Ticks are based on feed
    timestamps, so the changes don't depend on delivery boundaries. A tick's changes are written to
    ``changes`` as soon as a later hashtag occurrence arrives. The result also includes the changes
    for the open tick. A late tweet whose tick was already published counts from the open tick on.
    """
    if tick_seconds < 1:
        raise ValueError(f"a tick must last at least one second, not {tick_seconds}")
    spark, half_life = feed.spark, half_life_seconds
    settings = {"n": n, "half_life_seconds": half_life, "tick_seconds": tick_seconds}
    job = JobOutput(spark, output, "publish_trend_changes", **settings)
    score_table = _score_table(spark, f"{job.path}/scores", half_life)
    state_schema = f"{BOARD_SCHEMA}, is_open boolean"
    state_log = DeliveryLog(spark, f"{job.path}/_state/boards", state_schema)
    changelog = DeliveryLog(
        spark, f"{job.path}/changes", _get_leaderboard_changes(state_log.read()).schema
    )
    tick, is_open = col("tick"), col("is_open")

    def ceil_to_tick(time_col: str) -> Column:
        return (
            -floor_div(-unix_micros(time_col), tick_seconds * 1_000_000) * tick_seconds
        )

    def publish_changes(occurrences: DataFrame, delivery_id: int) -> None:
        # Scores are committed last, so retrying an interrupted delivery reads the same scores.
        if score_table.has_applied(delivery_id):
            return
        prev_state = state_log.read_delivery(delivery_id - 1)
        prev_open_tick = lit(prev_state.agg(F.max(tick)).first()[0]).cast("long")
        bucketed = occurrences.withColumn(
            "tick", greatest(ceil_to_tick("time"), prev_open_tick)
        )
        deltas = materialize(
            compute_decayed_scores(bucketed, ["hashtag", "tick"], "time", half_life),
            "gains",
        )
        stored_scores = score_table.read_matching(deltas.select("hashtag").distinct())
        states = deltas.unionByName(stored_scores.withColumn("tick", prev_open_tick))
        running = running_scores(states, "hashtag", "tick", half_life)
        running = running.select(tick, "hashtag", "score")
        candidates = (
            prev_state.dropna(subset="rank").select(tick, "key", "score").union(running)
        )
        latest_scores = candidates.groupBy("tick", "key").agg(
            F.max("score").alias("score")
        )

        snapshots = leaderboards(latest_scores, n, half_life)
        snapshots, metrics = materialize_measured(snapshots, "boards", tick=F.max(tick))
        snapshots = snapshots.withColumn("is_open", tick == lit(metrics["tick"]))
        closed = snapshots.filter(~is_open)
        changelog.write(
            _get_leaderboard_changes(
                closed.filter(tick >= coalesce(prev_open_tick, tick))
            ),
            delivery_id,
        )
        is_last_closed = tick == closed.agg(F.max(tick)).scalar()
        state_log.write(snapshots.filter(is_open | is_last_closed), delivery_id)
        score_table.write(
            merge_scores(deltas.drop("tick"), ["hashtag"], half_life), delivery_id
        )

    occurrences = explode_hashtags(
        feed.rows.withColumn("time", ntz_to_timestamp("received_at")), "time"
    )
    feed.run(job.each_delivery(occurrences, publish_changes))
    open_snapshot = state_log.read_delivery(state_log.last_delivery()).filter(is_open)
    return (
        changelog.read()
        .drop("delivery")
        .unionByName(_get_leaderboard_changes(open_snapshot))
    )


def stream_live_trend_updates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the tweet log and return the changes to the top ten at 15-minute intervals."""
    feed = ordered_table_feed(
        spark, sf_dir, "received_at", columns=["text", "received_at"]
    )
    return publish_trend_changes(
        feed, scratch_folder(spark, "stream_live_trend_updates")
    )
