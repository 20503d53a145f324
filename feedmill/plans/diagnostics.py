"""Job diagnostics: debug taps, partition skew, and single-file exports of small results."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    count,
    count_if,
    desc,
    inline,
    isnull,
    lit,
    struct,
    timestamp_micros,
    unix_micros,
)

from feedmill.functions.times import ntz_to_timestamp
from feedmill.operators.partitioning import (
    gather_to_single_partition,
    compute_partition_load,
    with_partition_index,
)
from feedmill.operators.rows import keep_equal
from feedmill.operators.taps import StageTap, Tap, preview, build_tap_report
from feedmill.plans.common import TARGET_ACTOR, HASHTAG_USES_SQL, explode_hashtags
from feedmill.sources.feeds import Feed, table_feed
from feedmill.sources.tables import TWEET_FIELDS, read_table
from feedmill.storage import materialize, save, scratch_folder
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer
from feedmill.streaming.outputs import DeliveryLog, JobOutput

TAP_POINTS = ("read", "kept", "emitted")


def follow_with_taps(
    tweets: DataFrame,
    output: str,
    actor: str = TARGET_ACTOR,
    fields: Sequence[str] = TWEET_FIELDS,
) -> DataFrame:
    """Write and preview one actor's tweets, and report metrics before and after the filter."""
    before_tap = Tap("before", fields)
    after_tap = Tap("after", fields)
    actor_tweets = save(
        after_tap(keep_equal(before_tap(tweets), "actor", actor)), output
    )
    preview(actor_tweets, fields)
    return build_tap_report(tweets.sparkSession, before_tap, after_tap)


def debug_tap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row count, null count and max length per field, before and after the actor filter."""
    return follow_with_taps(
        read_table(spark, sf_dir, "tweets"), scratch_folder(spark, "debug_tap")
    )


DEBUG_TAP_SQL = " UNION ALL ".join(
    f"""
SELECT '{tap}' AS tap, '{field}' AS field, count(*) AS rows_seen,
       count(*) - count({field}) AS nulls, CAST(max(length({field})) AS INT) AS max_length
FROM tweets WHERE {predicate}"""
    for tap, predicate in (("before", "true"), ("after", f"actor = '{TARGET_ACTOR}'"))
    for field in TWEET_FIELDS
)


def watch_feed(
    feed: Feed, output: str, fields: Sequence[str] = TWEET_FIELDS
) -> DataFrame:
    """Print the first tweets of each delivery and write its per-field metrics."""
    job = JobOutput(feed.spark, output, "watch_feed")
    schema = "field string, rows_seen bigint, nulls bigint, max_length int"
    log = DeliveryLog(feed.spark, job.path, schema)

    def profile_delivery(delivery: DataFrame, delivery_id: int) -> None:
        preview(delivery, fields)
        tap = Tap("feed", fields)
        tap(delivery).write.format("noop").mode("append").save()
        log.write(build_tap_report(feed.spark, tap), delivery_id)

    feed.run(job.each_delivery(feed.rows.select(*fields), profile_delivery))
    return log.read()


def stream_field_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row count, null count and max length per tweet field across all deliveries."""
    metrics = watch_feed(
        table_feed(spark, sf_dir), scratch_folder(spark, "stream_field_profile")
    )
    return metrics.groupBy("field").agg(
        F.sum("rows_seen").alias("rows_seen"),
        F.sum("nulls").alias("nulls"),
        F.max("max_length").alias("max_length"),
    )


STREAM_FIELD_PROFILE_SQL = (
    f"SELECT * EXCLUDE (tap) FROM ({DEBUG_TAP_SQL}) WHERE tap = 'before'"
)


def _tap_metrics() -> list[Column]:
    return [
        count("*").alias("row_count"),
        count_if(isnull("actor")).alias("null_actors"),
        unix_micros(F.max(ntz_to_timestamp("received_at"))).alias("last_micros"),
    ]


def count_with_taps(
    feed: Feed, output: str, fields: Sequence[str] = ("actor", "location", "hashtag")
) -> DataFrame:
    """Count tweets that have a location per actor and hashtag, collecting metrics at each stage.

    The ``read``, ``kept`` and ``emitted`` taps collect metrics without an extra pass. For each
    delivery they print a preview of ``fields`` and append their metrics to ``taps``. Returns the
    aggregated tap metrics along with the same metrics for the ``store`` table.
    """
    spark = feed.spark
    job = JobOutput(spark, output, "count_with_taps")
    schema = "point string, row_count bigint, null_actors bigint, last_micros bigint"
    log = DeliveryLog(spark, f"{job.path}/taps", schema)
    reducer = make_agg_reducer("actor", "hashtag", count=F.sum, received_at=F.max)
    schema = "actor string, hashtag string, count bigint, received_at timestamp_ntz"
    store = MergeTable(spark, f"{job.path}/store", schema, reducer)

    def build_metrics_df(metrics: dict[str, Sequence]) -> DataFrame:
        rows = (
            struct(lit(point), *(lit(value).cast("long") for value in metrics[point]))
            for point in metrics
        )
        metrics_df = spark.range(1, numPartitions=1).select(inline(array(*rows)))
        return metrics_df.toDF("point", "row_count", "null_actors", "last_micros")

    def process_delivery(delivery: DataFrame, delivery_id: int) -> None:
        # The store is written last, so an interrupted delivery's metrics are recomputed on retry.
        if store.has_applied(delivery_id):
            return
        read_tap, kept_tap, emitted_tap = taps = [
            StageTap(_tap_metrics(), fields) for _ in TAP_POINTS
        ]
        tapped = emitted_tap(
            explode_hashtags(
                kept_tap(read_tap(delivery).dropna(subset="location")), "*"
            )
        )

        # Spark drops the metrics of a stage with no output, so add an all-null placeholder row.
        placeholder = delivery.sparkSession.range(1, numPartitions=1).to(store.schema)
        hashtag_uses = tapped.withColumn("count", lit(1)).to(store.schema)
        counts = materialize(
            reducer(hashtag_uses.unionByName(placeholder)), "counts"
        ).dropna(subset="hashtag")
        metrics = {}
        for point, tap in zip(TAP_POINTS, taps, strict=True):
            metrics[point], preview_rows = tap.seen()
            print(
                f"delivery {delivery_id}, {point}: {metrics[point][0]} rows",
                *preview_rows,
                sep="\n",
            )
        log.write(build_metrics_df(metrics), delivery_id)
        store.write(counts, delivery_id)

    unused_columns = set(feed.rows.columns) - {
        "text",
        "actor",
        "location",
        "received_at",
        *fields,
    }
    feed.run(job.each_delivery(feed.rows.drop(*unused_columns), process_delivery))
    store_metrics = store.read().agg(lit("stored").alias("point"), *_tap_metrics())
    default_metrics = build_metrics_df(dict.fromkeys(TAP_POINTS, (0, 0, None)))
    all_metrics = (
        log.read()
        .drop("delivery")
        .unionByName(default_metrics)
        .unionByName(store_metrics)
    )
    return all_metrics.groupBy("point").agg(
        F.sum("row_count").alias("row_count"),
        F.sum("null_actors").alias("null_actors"),
        timestamp_micros(F.max("last_micros")).alias("last_received_at"),
    )


def stream_stage_taps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return row count, null actor count and latest arrival time at each of the four stages."""
    return count_with_taps(
        table_feed(spark, sf_dir), scratch_folder(spark, "stream_stage_taps")
    )


STREAM_STAGE_TAPS_SQL = f"""
WITH read AS (FROM tweets), kept AS (FROM tweets WHERE location IS NOT NULL),
     emitted AS (FROM ({HASHTAG_USES_SQL}) WHERE location IS NOT NULL),
     stored AS (SELECT actor, max(received_at) AS received_at FROM emitted GROUP BY actor, hashtag)
""" + " UNION ALL ".join(
    f"""
SELECT '{point}' AS point, count(*) AS row_count, count(*) - count(actor) AS null_actors,
       max(received_at) AS last_received_at
FROM {point}""" for point in (*TAP_POINTS, "stored")
)


def export_location_totals(tweets: DataFrame, output: str) -> DataFrame:
    """Write total counts per location to a single file, sorted by count descending."""
    totals = tweets.groupBy("location").count()
    sorted_totals = gather_to_single_partition(
        totals, [desc("count"), asc_nulls_last("location")]
    )
    return save(with_partition_index(sorted_totals), output)


def gather_global(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the counts per location to a single file and return its rows."""
    output = scratch_folder(spark, "gather_global")
    return export_location_totals(read_table(spark, sf_dir, "tweets"), output)


GATHER_GLOBAL_SQL = """
SELECT location, count(*) AS count,
       row_number() OVER (ORDER BY count(*) DESC, location NULLS LAST) AS position,
       0 AS partition_idx
FROM tweets GROUP BY location"""


def profile_partitions(
    tweets: DataFrame, keys: Sequence[str] = ("actor", "location"), partitions: int = 5
) -> DataFrame:
    """Report the expected skew from partitioning by each string column in ``keys`` separately."""
    key_values = tweets.unpivot([], list(keys), "key_column", "key_value")
    counts = key_values.groupBy("key_column", "key_value").agg(
        count("*").alias("row_count")
    )
    return compute_partition_load(counts, "key_value", partitions, by=["key_column"])


def partition_profile(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the assigned partition (out of five) and its load for each actor and location."""
    return profile_partitions(read_table(spark, sf_dir, "tweets"))
