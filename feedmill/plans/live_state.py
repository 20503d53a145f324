"""Stateful streaming jobs: running totals, windowed counts, per-source watermarks and sessions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    greatest,
    lit,
    raise_error,
    unix_micros,
    unix_seconds,
    when,
)

from feedmill.functions.times import (
    HOUR,
    ntz_to_timestamp,
    epoch_hour,
    hour_start,
    parse_date,
)
from feedmill.operators.joins import lookup
from feedmill.operators.running import preceding_max, with_preceding_aggregates
from feedmill.operators.sessions import sessionize, merge_sessions
from feedmill.plans.common import (
    CURRENT_ROSTER_SQL,
    EVENT_TIME_SQL,
    HASHTAG_USES_SQL,
    get_current_roster,
    with_valid_event_time,
    explode_hashtags,
)
from feedmill.sources.feeds import Feed, ordered_table_feed, table_feed
from feedmill.sources.tables import read_table
from feedmill.storage import materialize, scratch_folder
from feedmill.streaming.branching import Branch, to_branches
from feedmill.streaming.first_sightings import foreach_deduplicated
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer
from feedmill.streaming.outputs import DeliveryLog, JobOutput


def keep_location_totals(feed: Feed, output: str) -> DataFrame:
    """Maintain each location's running total in Spark's state store, and upsert it into a table."""
    totals = feed.rows.groupBy("location").agg(
        count("*").alias("total"),
        F.min("received_at").alias("first_received_at"),
        F.max("received_at").alias("last_received_at"),
    )
    totals = totals.withColumns(
        {
            name: ntz_to_timestamp(name)
            for name in ("first_received_at", "last_received_at")
        }
    )
    job = JobOutput(feed.spark, output, "keep_location_totals")
    totals_reducer = make_agg_reducer(
        "location", total=F.max, first_received_at=F.min, last_received_at=F.max
    )
    table = MergeTable(feed.spark, job.path, totals.schema, totals_reducer)
    # Spark commits its state only if the updated rows are read, so never skip a replayed batch.
    feed.run(job.each_delivery(totals, lambda updates, _: table.write(updates)))
    return table.finish()


def stream_location_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each location's total tweet count, with its first and last arrival times."""
    output = scratch_folder(spark, "stream_location_totals")
    return keep_location_totals(table_feed(spark, sf_dir), output)


STREAM_LOCATION_TOTALS_SQL = """
SELECT location, count(*) AS total,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at
FROM tweets GROUP BY location"""


def count_by_home(feed: Feed, actors: DataFrame, output: str) -> DataFrame:
    """Count tweets per hour and actor home location, and how many were sent from elsewhere."""
    job = JobOutput(feed.spark, output, "count_by_home")
    table = MergeTable(
        feed.spark,
        job.path,
        "hour_start timestamp, home string, count bigint, away bigint",
        make_agg_reducer("hour_start", "home", count=F.sum, away=F.sum),
    )
    home_locations = materialize(get_current_roster(actors).drop("actor_idx"), "homes")

    def upsert_counts(batch_df: DataFrame, batch_id: int) -> None:
        counts = (
            lookup(batch_df, home_locations, "actor")
            .groupBy("hour_start", "home")
            .agg(
                count("*").alias("count"),
                count_if(col("location") != col("home")).alias("away"),
            )
        )
        table.write(counts, batch_id)

    hour = hour_start(epoch_hour(ntz_to_timestamp("received_at"))).alias("hour_start")
    feed.run(
        job.each_delivery(feed.rows.select(hour, "actor", "location"), upsert_counts)
    )
    return table.finish()


def stream_roster_location_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return tweet counts per arrival hour and home location."""
    output = scratch_folder(spark, "stream_roster_location_counts")
    return count_by_home(
        table_feed(spark, sf_dir), read_table(spark, sf_dir, "actors"), output
    )


STREAM_ROSTER_LOCATION_COUNTS_SQL = f"""
SELECT date_trunc('hour', received_at) AS hour_start, home, count(*) AS count,
       count(*) FILTER (location <> home) AS away
FROM tweets LEFT JOIN ({CURRENT_ROSTER_SQL}) USING (actor) GROUP BY ALL"""


def count_hashtag_windows(
    feed: Feed,
    output: str,
    window_minutes: int = 60,
    slide_minutes: int = 15,
    tolerance_seconds: int = HOUR,
) -> DataFrame:
    """Count hashtags in sliding event-time windows, and write rejected tweets to a side output.

    A tweet is rejected if its event time is invalid or differs from its arrival time by more than
    the tolerance. Rejected tweets go to ``set_aside`` and the counts, including open windows, to
    ``windows``. Each micro-batch's counts are added to the stored counts, so the feed may arrive
    in any order.
    """
    spark = feed.spark
    job = JobOutput(
        spark,
        output,
        "count_hashtag_windows",
        window_minutes=window_minutes,
        slide_minutes=slide_minutes,
        tolerance_seconds=tolerance_seconds,
    )
    delay_micros = unix_micros(ntz_to_timestamp("received_at")) - unix_micros(
        "event_time"
    )
    is_on_time = coalesce(
        F.abs(delay_micros) <= tolerance_seconds * 1_000_000, lit(False)
    )
    window = F.window(
        "event_time", f"{window_minutes} minutes", f"{slide_minutes} minutes"
    )

    def count_by_window(tweets: DataFrame) -> DataFrame:
        hashtag_uses = explode_hashtags(tweets.filter(is_on_time), "event_time")
        counts = hashtag_uses.groupBy(window, "hashtag").count()
        return counts.withColumn("window_start", col("window.start"))

    windows_table = MergeTable(
        spark,
        f"{job.path}/windows",
        "window_start timestamp, hashtag string, count bigint",
        make_agg_reducer("window_start", "hashtag", count=F.sum),
    )
    rejected_log = DeliveryLog(spark, f"{job.path}/set_aside", feed.rows.schema)
    branches = [
        Branch(count_by_window, windows_table),
        Branch(lambda tweets: tweets.filter(~is_on_time), rejected_log),
    ]
    feed.run(
        to_branches(
            job, feed.rows.withColumn("event_time", parse_date("date")), branches
        )
    )
    return windows_table.finish()


def stream_hashtag_windows(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return hashtag counts in one-hour windows that slide every 15 minutes."""
    output = scratch_folder(spark, "stream_hashtag_windows")
    return count_hashtag_windows(table_feed(spark, sf_dir), output)


STREAM_HASHTAG_WINDOWS_SQL = f"""
SELECT time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(back) AS window_start, hashtag,
       count(*) AS count
FROM (
    SELECT *, {EVENT_TIME_SQL} AS event_time, unnest([0, 15, 30, 45]) AS back
    FROM ({HASHTAG_USES_SQL})
)
WHERE event_time BETWEEN received_at - INTERVAL 1 HOUR AND received_at + INTERVAL 1 HOUR
GROUP BY ALL"""


def find_late_tweets(
    feed: Feed, output: str, tolerance_seconds: int = 600
) -> DataFrame:
    """Find tweets that lag their source's maximum event time so far by more than the tolerance.

    Spark's watermark is global and advances only between micro-batches. This job tracks a
    watermark per source and updates it on every row. Each source must arrive in ``seq`` order.
    Duplicates may arrive at any time, but a new out-of-order row fails its micro-batch.
    """
    job = JobOutput(
        feed.spark, output, "find_late_tweets", tolerance_seconds=tolerance_seconds
    )
    late_log = DeliveryLog(
        feed.spark,
        job.path,
        "seq bigint, source_id bigint, event_time timestamp, seconds_behind bigint",
    )
    watermarks_table = MergeTable(
        feed.spark,
        f"{job.path}/_state/marks",
        "source_id bigint, mark timestamp, last_seq bigint",
        make_agg_reducer("source_id", mark=F.max, last_seq=F.max),
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Watermarks are committed last, so an interrupted batch is retried against the same values.
        if watermarks_table.has_applied(batch_id):
            return
        with_running_max = with_preceding_aggregates(
            batch_df, ["source_id"], ["seq"], ahead=preceding_max("event_time")
        )
        stored_watermarks = materialize(watermarks_table.read(), "marks")
        with_watermarks = lookup(with_running_max, stored_watermarks, "source_id")
        lag_seconds = unix_seconds(greatest("mark", "ahead")) - unix_seconds(
            "event_time"
        )
        error_message = concat(lit("the feed is not in order of seq at "), col("seq"))
        is_out_of_order = col("seq") < col("last_seq")
        validated_lag = when(is_out_of_order, raise_error(error_message)).otherwise(
            lag_seconds
        )
        with_watermarks = with_watermarks.withColumn("seconds_behind", validated_lag)
        late_log.write(
            with_watermarks.filter(col("seconds_behind") > tolerance_seconds), batch_id
        )
        watermark_aggs = [
            F.max("event_time").alias("mark"),
            F.max("seq").alias("last_seq"),
        ]
        watermarks_table.write(
            with_running_max.groupBy("source_id").agg(*watermark_aggs), batch_id
        )

    events = with_valid_event_time(feed.rows).select("seq", "source_id", "event_time")
    feed.run(foreach_deduplicated(job, events, [], "seq", ["source_id"], process_batch))
    return late_log.read().drop("delivery")


def stream_late_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweets more than ten minutes behind their source's watermark."""
    output = scratch_folder(spark, "stream_late_tweets")
    feed = ordered_table_feed(
        spark, sf_dir, "seq", columns=["seq", "source_id", "date"]
    )
    return find_late_tweets(feed, output)


STREAM_LATE_TWEETS_SQL = f"""
SELECT seq, source_id, event_time,
       date_diff('second', event_time, max(event_time) OVER (
           PARTITION BY source_id ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
       )) AS seconds_behind
FROM (SELECT DISTINCT seq, source_id, {EVENT_TIME_SQL} AS event_time FROM tweets)
QUALIFY seconds_behind > 600"""


def keep_sessions(feed: Feed, output: str, gap_seconds: int = 1800) -> DataFrame:
    """Maintain a table of each actor's sessions. A late tweet can still merge two sessions."""
    job = JobOutput(feed.spark, output, "keep_sessions", gap_seconds=gap_seconds)
    table = MergeTable(
        feed.spark,
        job.path,
        "actor string, session_start timestamp, session_end timestamp, count bigint",
        lambda partial_sessions: merge_sessions(partial_sessions, "actor", gap_seconds),
    )

    def upsert_sessions(batch_df: DataFrame, batch_id: int) -> None:
        table.write(sessionize(batch_df, "actor", "event_time", gap_seconds), batch_id)

    feed.run(
        job.each_delivery(
            with_valid_event_time(feed.rows).select("actor", "event_time").dropna(),
            upsert_sessions,
        )
    )
    return table.finish()


def stream_actor_sessions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every actor's sessions, using a 30-minute inactivity gap."""
    return keep_sessions(
        table_feed(spark, sf_dir), scratch_folder(spark, "stream_actor_sessions")
    )


STREAM_ACTOR_SESSIONS_SQL = f"""
WITH moments AS (
    SELECT actor, {EVENT_TIME_SQL} AS event_time, count(*) AS tweets FROM tweets GROUP BY ALL
), silences AS (
    SELECT *, date_diff('second', lag(event_time) OVER (PARTITION BY actor ORDER BY event_time),
                        event_time) AS silence
    FROM moments WHERE actor IS NOT NULL AND event_time IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (silence > 1800) OVER (PARTITION BY actor ORDER BY event_time) AS n
    FROM silences
)
SELECT actor, min(event_time) AS session_start, max(event_time) AS session_end,
       CAST(sum(tweets) AS BIGINT) AS count
FROM numbered GROUP BY actor, n"""
