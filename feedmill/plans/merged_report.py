"""A single streaming job that merges two raw feeds into a daily report."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    collect_list,
    count,
    count_if,
    desc,
    explode,
    greatest,
    isnull,
    lit,
    max_by,
    sort_array,
    struct,
    when,
)

from feedmill.functions.numbers import parse_counter
from feedmill.functions.text import hashtags
from feedmill.functions.times import parse_date, utc_day
from feedmill.operators.ranking import top_n
from feedmill.plans.common import COUNTER_SQL, EVENT_TIME_SQL, HASHTAGS_SQL
from feedmill.plans.ingestion import INGEST_FEED_LINES_SQL
from feedmill.sources.feeds import Feed, ordered_table_feed
from feedmill.sources.json_lines import with_json_string_fields
from feedmill.sources.tables import TWEET_FIELDS
from feedmill.storage import cached, scratch_folder
from feedmill.streaming.branching import Branch, write_branches
from feedmill.streaming.first_sightings import foreach_deduplicated
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer
from feedmill.streaming.outputs import DeliveryLog, JobOutput

REPORT_KEYS = ["day", "location"]
COUNTS_SCHEMA = (
    "day date, location string, hashtag string, count bigint, from_lines bigint"
)
REPORT_SCHEMA = (
    "day date, location string, count bigint, from_lines bigint, "
    "top_hashtags array<struct<hashtag: string, count: bigint>>"
)


def _union_feeds(tweets: DataFrame, lines: DataFrame) -> DataFrame:
    """Union both feeds, tagging each row with its source ``table`` and a ``reason`` if invalid."""
    tagged_tweets = tweets.withColumnRenamed("seq", "position").withColumn(
        "table", lit("tweets")
    )
    parsed = with_json_string_fields(lines, "line", TWEET_FIELDS)
    parsed = parsed.withColumnRenamed("line_id", "position")
    parsed = parsed.withColumn("table", lit("feed_lines"))
    reason = (
        when(~col("is_object"), "malformed")
        .when(greatest(*map(isnull, TWEET_FIELDS)), "bad_field")
        .when(isnull("counter"), "bad_id")
        .when(isnull("day"), "bad_date")
    )
    return (
        tagged_tweets.unionByName(parsed, allowMissingColumns=True)
        .withColumns(
            {"counter": parse_counter("id"), "day": utc_day(parse_date("date"))}
        )
        .withColumn("reason", reason)
    )


def _count_records(records: DataFrame) -> DataFrame:
    """Count records per day, location and hashtag, with a null-hashtag row holding the total."""
    hashtag = explode(array_append(hashtags("text"), lit(None))).alias("hashtag")
    exploded = records.select(*REPORT_KEYS, "table", hashtag)
    return exploded.groupBy(*REPORT_KEYS, "hashtag").agg(
        count("*").alias("count"),
        count_if(col("table") == "feed_lines").alias("from_lines"),
    )


def _build_report(counts: DataFrame, n: int) -> DataFrame:
    # The null-hashtag total has the highest count and sorts first on ties, so it is always kept.
    top_counts = top_n(counts, n + 1, [desc("count"), "hashtag"], REPORT_KEYS)
    entry = struct("rank", struct("hashtag", "count").alias("entry"))
    ranked = sort_array(collect_list(when(col("rank") > 1, entry)))
    totals = (F.max(name).alias(name) for name in ("count", "from_lines"))
    return top_counts.groupBy(*REPORT_KEYS).agg(
        *totals, ranked["entry"].alias("top_hashtags")
    )


def report_merged_feeds(
    feed: Feed, lines: Feed, output: str, quarantine: str, n: int = 5
) -> DataFrame:
    """Merge the tweet log and a JSON lines feed into daily counts and top hashtags per location.

    Invalid records go to ``quarantine`` unchanged. Valid records are deduplicated by table, source
    and id: the first is written to ``records`` and counted in ``report`` under its event date,
    however late it arrives. Each feed must arrive in position order.
    """
    spark = feed.spark
    records = _union_feeds(feed.rows, lines.rows)
    job = JobOutput(spark, output, "report_merged_feeds", n=n)
    lineage_cols = ["table", "position", "source_id"]
    is_valid = isnull("reason")
    valid_log = DeliveryLog(
        spark,
        f"{job.path}/records",
        records.select(*lineage_cols, *TWEET_FIELDS, "day").schema,
    )
    quarantine_log = DeliveryLog(
        spark,
        JobOutput(spark, quarantine, "quarantine_records", of=job.path).path,
        records.select(
            *lineage_cols, *TWEET_FIELDS, "received_at", "line", "reason"
        ).schema,
    )
    counts_reducer = make_agg_reducer(
        *REPORT_KEYS, "hashtag", count=F.sum, from_lines=F.sum
    )
    counts_table = MergeTable(
        spark, f"{job.path}/_state/counts", COUNTS_SCHEMA, counts_reducer
    )
    report_reducer = make_agg_reducer(
        *REPORT_KEYS,
        count=F.max,
        from_lines=F.max,
        top_hashtags=lambda name: max_by(name, "count"),
    )
    report_table = MergeTable(
        spark, f"{job.path}/report", REPORT_SCHEMA, report_reducer
    )
    branches = [
        Branch(lambda df: df.filter(is_valid), valid_log),
        Branch(lambda df: df.filter(~is_valid), quarantine_log),
    ]

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        write_branches(batch_df, batch_id, branches, cache=False)
        with cached(_count_records(valid_log.read_delivery(batch_id))) as batch_counts:
            counts_table.write(batch_counts, batch_id)
            updated_keys = batch_counts.filter(isnull("hashtag")).select(*REPORT_KEYS)
            report_table.write(
                _build_report(counts_table.read_matching(updated_keys), n), batch_id
            )

    # Deduplicate valid records by their source's counter, and invalid records by position.
    dedup_id = when(is_valid, col("counter")).otherwise(col("position"))
    keyed_records = records.withColumns({"valid": is_valid, "number": dedup_id})
    # Shuffle and cache only the fields that each record's output needs.
    quarantine_only_cols = {
        name: when(~is_valid, col(name)) for name in ("received_at", "line")
    }
    pruned_records = keyed_records.withColumns(quarantine_only_cols).drop(
        "is_object", "counter"
    )
    keys = ["table", "source_id", "valid"]
    stream = foreach_deduplicated(
        job, pruned_records, keys, "number", ["position"], write_batch, cache=True
    )
    feed.alongside(lines).run(stream)
    return report_table.finish()


def merged_feeds_report(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count both feeds' valid, distinct records per day and location, with the top five hashtags."""
    folder = scratch_folder(spark, "merged_feeds_report")
    tweets = ordered_table_feed(spark, sf_dir, "seq")
    lines = ordered_table_feed(spark, sf_dir, "line_id", "feed_lines")
    return report_merged_feeds(
        tweets, lines, f"{folder}/output", f"{folder}/quarantine"
    )


MERGED_FEEDS_REPORT_SQL = f"""
WITH records AS (
    SELECT false AS is_line, seq AS position, source_id, id, text, actor, location, date FROM tweets
    UNION ALL
    SELECT true, line_id, source_id, id, text, actor, location, date FROM ({INGEST_FEED_LINES_SQL})
), counted AS (
    SELECT *, CAST({EVENT_TIME_SQL} AS DATE) AS day FROM records
    WHERE (text || actor || location) IS NOT NULL AND day IS NOT NULL
      AND ({COUNTER_SQL}) IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY is_line, source_id, id ORDER BY position) = 1
), leaders AS (
    SELECT day, location,
           list({{'hashtag': hashtag, 'count': count}} ORDER BY count DESC, hashtag)[:5] AS leading
    FROM (
        SELECT day, location, hashtag, count(*) AS count
        FROM (SELECT *, unnest({HASHTAGS_SQL}) AS hashtag FROM counted) GROUP BY ALL
    ) GROUP BY ALL
)
SELECT day, location, count(*) AS count, count(*) FILTER (is_line) AS from_lines,
       coalesce(any_value(leaders.leading), []) AS top_hashtags
FROM counted LEFT JOIN leaders USING (day, location) GROUP BY day, location"""
