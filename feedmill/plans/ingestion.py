"""Feed ingestion: parsing raw lines, deduplicating redelivered tweets and archiving by day."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    greatest,
    isnull,
    lit,
    octet_length,
    when,
    zeroifnull,
)

from feedmill.functions.numbers import parse_counter
from feedmill.functions.times import ntz_to_timestamp, parse_date, utc_day
from feedmill.operators.rows import append_columns
from feedmill.operators.taps import tap_stream
from feedmill.plans.common import COUNTER_SQL, EVENT_TIME_SQL
from feedmill.sources.feeds import Feed, ordered_table_feed, table_feed
from feedmill.sources.json_lines import with_json_string_fields
from feedmill.sources.tables import TWEET_FIELDS
from feedmill.storage import scratch_folder
from feedmill.streaming.branching import Branch, write_branches
from feedmill.streaming.first_sightings import foreach_deduplicated
from feedmill.streaming.outputs import DeliveryLog, JobOutput


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each JSON ``line`` and append the five tweet fields and a validation ``status``."""
    status = (
        when(~col("is_object"), "malformed")
        .when(greatest(*map(isnull, TWEET_FIELDS)), "bad_field")
        .when(isnull(parse_date("date")), "bad_date")
        .otherwise("ok")
    )
    parsed = with_json_string_fields(lines, "line", TWEET_FIELDS)
    return append_columns(parsed, status=status).drop("is_object")


def ingest_lines(feed: Feed, output: str, quarantine: str) -> DataFrame:
    """Store the raw JSON lines that are valid tweets, and quarantine the others unchanged.

    Lines are deduplicated by ``line_id``. Return both outputs, with every line's ``status``.
    """
    spark = feed.spark
    parsed_stream = parse_lines(feed.rows)
    job = JobOutput(spark, output, "ingest_lines")
    valid_log = DeliveryLog(
        spark,
        job.path,
        parsed_stream.select("line_id", "source_id", *TWEET_FIELDS).schema,
    )
    quarantine_log = DeliveryLog(
        spark,
        JobOutput(spark, quarantine, "quarantine_lines", of=job.path).path,
        parsed_stream.select("line_id", "source_id", "line", "status").schema,
    )
    is_valid = col("status") == "ok"
    branches = [
        Branch(lambda parsed: parsed.filter(is_valid), valid_log),
        Branch(lambda parsed: parsed.filter(~is_valid), quarantine_log),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_branches(parse_lines(batch_df), batch_id, branches)

    feed.run(
        foreach_deduplicated(job, feed.rows, [], "line_id", ["source_id"], write_batch)
    )
    combined = valid_log.read().withColumn("status", lit("ok"))
    combined = combined.unionByName(quarantine_log.read(), allowMissingColumns=True)
    return combined.select("line_id", "source_id", "status", *TWEET_FIELDS)


def ingest_feed_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return every raw line's status, with the parsed fields of the valid lines."""
    folder = scratch_folder(spark, "ingest_feed_lines")
    feed = table_feed(spark, sf_dir, "feed_lines")
    return ingest_lines(feed, f"{folder}/tweets", f"{folder}/quarantine")


_MEMBERS_SQL = ", ".join(
    f"CASE WHEN json_type(doc, '$.{name}') = 'VARCHAR' THEN doc ->> '$.{name}' END AS {name}"
    for name in TWEET_FIELDS
)

INGEST_FEED_LINES_SQL = f"""
WITH documents AS (
    SELECT DISTINCT line_id, source_id, CASE WHEN json_valid(line) THEN line END AS doc
    FROM feed_lines
), checked AS (
    SELECT *, CASE WHEN json_type(doc) IS DISTINCT FROM 'OBJECT' THEN 'malformed'
                   WHEN (id || text || actor || location || date) IS NULL THEN 'bad_field'
                   WHEN ({EVENT_TIME_SQL}) IS NULL THEN 'bad_date'
                   ELSE 'ok' END AS status
    FROM (SELECT *, {_MEMBERS_SQL} FROM documents)
)
SELECT line_id, source_id, status, id, text, actor, location, date FROM checked WHERE status = 'ok'
UNION ALL BY NAME SELECT line_id, source_id, status FROM checked WHERE status <> 'ok'"""


def drop_redeliveries(feed: Feed, output: str) -> DataFrame:
    """Deduplicate an at-least-once feed, appending the first copy of each tweet by ``seq``.

    The deduplication key is the source and that source's counter, falling back to ``seq`` if the
    counter is malformed.
    """
    counter = parse_counter("id")
    keyed_tweets = feed.rows.withColumns(
        {"by_counter": counter.isNotNull(), "number": coalesce(counter, "seq")}
    )
    job = JobOutput(feed.spark, output, "drop_redeliveries")
    output_log = DeliveryLog(feed.spark, job.path, feed.rows.schema)
    keys = ["source_id", "by_counter"]
    feed.run(
        foreach_deduplicated(
            job, keyed_tweets, keys, "number", ["seq"], output_log.write
        )
    )
    return output_log.read().drop("delivery")


def stream_drop_redeliveries(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the feed with replayed rows and redelivered tweets removed."""
    output = scratch_folder(spark, "stream_drop_redeliveries")
    return drop_redeliveries(ordered_table_feed(spark, sf_dir, "seq"), output).drop(
        "received_at"
    )


STREAM_DROP_REDELIVERIES_SQL = f"""
SELECT seq, source_id, id, text, actor, location, date
FROM (SELECT DISTINCT *, {COUNTER_SQL} AS counter FROM tweets)
QUALIFY counter IS NULL OR seq = min(seq) OVER (PARTITION BY source_id, counter)"""


def archive_tweets(feed: Feed, output: str) -> DataFrame:
    """Archive every row, however late, partitioned by event date, and return the archive.

    The ``archived`` tap reports metrics on the rows in the streaming query's progress.
    """
    observed = tap_stream(feed.rows, "archived", ["date"])
    with_day = append_columns(observed, day=utc_day(parse_date("date")))
    feed.run(JobOutput(feed.spark, output, "archive_tweets").append(with_day, "day"))
    return feed.spark.read.schema(with_day.schema).parquet(output)


def archive_by_day(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Archive the feed and return summary statistics for each day."""
    archive = archive_tweets(
        table_feed(spark, sf_dir), scratch_folder(spark, "archive_by_day")
    )
    daily_stats = archive.groupBy("day").agg(
        count("*").alias("row_count"),
        count_distinct("seq").alias("distinct_tweets"),
        F.sum(zeroifnull(octet_length("text"))).alias("text_bytes"),
        F.max("received_at").alias("last_received_at"),
    )
    return daily_stats.withColumn(
        "last_received_at", ntz_to_timestamp("last_received_at")
    )


ARCHIVE_BY_DAY_SQL = f"""
SELECT CAST({EVENT_TIME_SQL} AS DATE) AS day,
       count(*) AS row_count,
       count(DISTINCT seq) AS distinct_tweets,
       CAST(coalesce(sum(strlen(text)), 0) AS BIGINT) AS text_bytes,
       max(received_at) AS last_received_at
FROM tweets GROUP BY ALL"""
