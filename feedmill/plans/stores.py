"""Jobs that update stored tables: batch corrections, all-time totals and the actor roster."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    isnotnull,
    isnull,
    lit,
    posexplode,
    rank,
    struct,
    try_subtract,
    unix_micros,
    when,
    zeroifnull,
)

from feedmill.functions.numbers import floor_div
from feedmill.functions.times import HOUR, ntz_to_timestamp
from feedmill.operators.batching import LARGE_BATCH, with_batch
from feedmill.operators.counting import aggregate_batches
from feedmill.operators.joins import lookup
from feedmill.operators.running import (
    preceding_max,
    preceding_sum,
    with_preceding_aggregates,
)
from feedmill.plans.common import (
    CURRENT_ROSTER_SQL,
    HASHTAG_USES_SQL,
    batch_sql,
    get_current_roster,
    explode_hashtags,
)
from feedmill.sources.feeds import Feed, table_feed
from feedmill.sources.tables import read_table, read_tables
from feedmill.storage import cached, materialize, scratch_folder
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer
from feedmill.streaming.outputs import JobOutput


def _get_latest_revisions(rows: DataFrame) -> DataFrame:
    """Return the rows of each batch's highest revision, breaking ties by the latest write."""
    window = Window.partitionBy("batch_id").orderBy(desc("revision"), desc("written"))
    return rows.withColumn("place", rank().over(window)).filter(col("place") == 1)


def correct_replayed_batches(
    tweets: DataFrame, output: str, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Write location counts per batch, then overwrite the batches that contain replayed tweets.

    Initial counts have revision 1. A batch with a duplicate ``seq`` is rewritten as revision 2
    with deduplicated counts. Stored batches with no rows in ``tweets`` are unchanged.
    """
    deduped = tweets.groupBy("seq", "location").agg(count("*").alias("copies"))
    counts = aggregate_batches(
        with_batch(deduped, batch_size),
        "location",
        rows=F.sum("copies"),
        tweets=count("*"),
    )
    job = JobOutput(
        tweets.sparkSession, output, "correct_replayed_batches", batch_size=batch_size
    )
    table = MergeTable(
        tweets.sparkSession,
        job.path,
        "batch_id bigint, location string, count bigint, revision int, written bigint",
        _get_latest_revisions,
        ordered_by="batch_id",
    )

    def write_revision(rows: DataFrame, count_col: str, revision: int) -> None:
        version_cols = {"revision": lit(revision), "written": lit(table.version)}
        table.write(rows.withColumns({"count": col(count_col), **version_cols}))

    with cached(counts):
        write_revision(counts, "rows", revision=1)
        replayed_batches = counts.filter(col("rows") > col("tweets")).select("batch_id")
        write_revision(
            counts.join(replayed_batches, "batch_id", "left_semi"), "tweets", revision=2
        )
    return table.finish().drop("written")


def rewrite_replayed_batches(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored counts for each batch of 100 after correcting for replays."""
    output = scratch_folder(spark, "rewrite_replayed_batches")
    return correct_replayed_batches(read_table(spark, sf_dir, "tweets"), output)


REWRITE_REPLAYED_BATCHES_SQL = f"""
SELECT batch_id, location, count(DISTINCT seq) AS count,
       CASE WHEN bool_or(count(*) > count(DISTINCT seq)) OVER (PARTITION BY batch_id)
            THEN 2 ELSE 1 END AS revision
FROM (SELECT *, {batch_sql(100)} AS batch_id FROM tweets) GROUP BY batch_id, location"""


def keep_hashtag_totals(
    feed: Feed, output: str, stored_totals: DataFrame | None = None
) -> DataFrame:
    """Upsert each delivery's hashtag counts into a table of all-time totals, exactly once.

    The table is seeded with a copy of ``stored_totals``, if given. ``added`` is the part of a
    total that came from the feed.
    """
    job = JobOutput(feed.spark, output, "keep_hashtag_totals")
    table = MergeTable(
        feed.spark,
        job.path,
        "hashtag string, added bigint, total bigint, updated_at timestamp_ntz, inherited boolean",
        make_agg_reducer(
            "hashtag", added=F.sum, total=F.sum, updated_at=F.max, inherited=bool_or
        ),
    )
    if stored_totals is not None:
        seed_cols = {"added": lit(0), "inherited": lit(True)}
        table.write(stored_totals.withColumns(seed_cols), "opening-totals")

    def upsert_counts(occurrences: DataFrame, delivery_id: int) -> None:
        counts = occurrences.groupBy("hashtag").agg(
            count("*").alias("added"),
            count("*").alias("total"),
            F.max("received_at").alias("updated_at"),
        )
        table.write(counts.withColumn("inherited", lit(False)), delivery_id)

    feed.run(
        job.each_delivery(explode_hashtags(feed.rows, "received_at"), upsert_counts)
    )
    outcome = (
        when(~col("inherited"), "inserted")
        .when(col("added") > 0, "updated")
        .otherwise("kept")
    )
    updated_at = ntz_to_timestamp("updated_at").alias("updated_at")
    return table.finish().select(
        "hashtag", "added", "total", updated_at, outcome.alias("outcome")
    )


def upsert_hashtag_totals(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the stored totals after upserting the entire feed."""
    initial_totals = read_table(spark, sf_dir, "stored_totals")
    output = scratch_folder(spark, "upsert_hashtag_totals")
    return keep_hashtag_totals(table_feed(spark, sf_dir), output, initial_totals)


UPSERT_HASHTAG_TOTALS_SQL = f"""
SELECT hashtag, coalesce(uses, 0) AS added, coalesce(s.total, 0) + coalesce(uses, 0) AS total,
       greatest(s.updated_at, last_use) AS updated_at,
       CASE WHEN s.total IS NULL THEN 'inserted' WHEN uses > 0 THEN 'updated' ELSE 'kept' END
           AS outcome
FROM stored_totals s FULL JOIN (
    SELECT hashtag, count(*) AS uses, max(received_at) AS last_use
    FROM ({HASHTAG_USES_SQL}) GROUP BY hashtag
) USING (hashtag)"""


def look_up_past_totals(
    drafts: DataFrame, subjects: DataFrame, tweets: DataFrame, stored_totals: DataFrame
) -> DataFrame:
    """Look up usage counts for each draft's subject as of the time the draft was written.

    To avoid a range join, drafts and hashtag occurrences are unioned into one timeline per subject.
    Each draft reads the running total at its timestamp and one hour earlier. A skewed subject's
    timeline is split across many tasks.
    """
    enriched = lookup(drafts, subjects, "subject_idx").select(
        "draft_id", "subject", "epoch_ms"
    )
    is_complete = isnotnull("subject") & isnotnull("epoch_ms")
    hour_before = coalesce(try_subtract("epoch_ms", lit(HOUR * 1000)), "epoch_ms")
    lookup_points = enriched.filter(is_complete).select(
        "subject",
        "draft_id",
        posexplode(array(hour_before, "epoch_ms")).alias("step", "moment"),
    )

    # Round timestamps up to the millisecond so an occurrence never counts toward an earlier draft.
    usage = explode_hashtags(
        tweets, ntz_to_timestamp("received_at").alias("time")
    ).toDF("time", "subject")
    usage = (
        lookup(usage, subjects.select("subject"), "subject", how="semi")
        .groupBy("subject", floor_div(unix_micros("time") + 999, 1000).alias("moment"))
        .agg(count("*").alias("uses"), F.max("time").alias("time"))
    )
    timeline = materialize(
        usage.unionByName(lookup_points, allowMissingColumns=True), "timeline"
    )
    running_totals = with_preceding_aggregates(
        timeline,
        ["subject"],
        ["moment", "draft_id", "step"],
        used=preceding_sum("uses"),
        last_used=preceding_max("time"),
    )
    draft_totals = (
        running_totals.dropna(subset="draft_id")
        .groupBy("draft_id", "subject")
        .agg(
            F.max("used").alias("used"),
            (F.max("used") - F.min("used")).alias("last_hour"),
            F.max("last_used").alias("last_used"),
        )
    )
    initial_totals = stored_totals.select(col("hashtag").alias("subject"), "total")
    total = (col("used") + zeroifnull("total")).alias("total")
    return (
        lookup(draft_totals, initial_totals, "subject", costly=True)
        .select("draft_id", "subject", total, "last_hour", "last_used")
        .unionByName(
            enriched.filter(~is_complete).drop("epoch_ms"), allowMissingColumns=True
        )
    )


def hashtag_totals_as_of(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each draft's subject with its point-in-time total, last-hour count and last use."""
    tables = read_tables(spark, sf_dir, "drafts", "subjects", "tweets", "stored_totals")
    return look_up_past_totals(*tables)


HASHTAG_TOTALS_AS_OF_SQL = f"""
WITH asked AS (
    SELECT draft_id, subject, CAST(epoch_ms AS HUGEINT) * 1000 AS moment,
           subject IS NOT NULL AND epoch_ms IS NOT NULL AS is_complete
    FROM drafts LEFT JOIN subjects USING (subject_idx)
)
SELECT draft_id, subject, if(is_complete, count(seq) + coalesce(max(s.total), 0), NULL) AS total,
       if(is_complete, count(seq) FILTER (moment - epoch_us(received_at) < 3600000000), NULL)
           AS last_hour,
       max(received_at) AS last_used
FROM asked LEFT JOIN stored_totals s ON s.hashtag = subject
LEFT JOIN ({HASHTAG_USES_SQL}) u ON u.hashtag = subject AND epoch_us(received_at) <= moment
GROUP BY draft_id, subject, is_complete"""


def _latest_per_actor(rows: DataFrame) -> DataFrame:
    # Registration rows have a null timestamp, so they sort before any tweet.
    latest = F.max(struct("seen_at", "seen_seq", "location")).alias("latest")
    registration_aggs = [F.max(name).alias(name) for name in ("actor_idx", "home")]
    merged = rows.groupBy("actor").agg(*registration_aggs, latest)
    return merged.select("actor", "actor_idx", "home", "latest.*")


def update_roster(tweets: DataFrame, actors: DataFrame, output: str) -> DataFrame:
    """Upsert each actor's latest reported location into the stored roster.

    The first run seeds the roster from ``actors``. Tweets that were already merged, or are older
    than the actor's stored record, have no effect.
    """
    job = JobOutput(tweets.sparkSession, output, "update_roster")
    roster = MergeTable(
        tweets.sparkSession,
        job.path,
        "actor string, actor_idx bigint, home string, "
        "seen_at timestamp_ntz, seen_seq bigint, location string",
        _latest_per_actor,
    )
    roster.write(
        get_current_roster(actors).withColumn("location", col("home")), "registrations"
    )

    location_updates = tweets.dropna(subset=["actor", "location"]).select(
        "actor",
        col("received_at").alias("seen_at"),
        col("seq").alias("seen_seq"),
        "location",
    )
    roster.write(_latest_per_actor(location_updates.to(roster.schema)))

    outcome = (
        when(isnull("actor_idx"), "inserted")
        .when(col("location").eqNullSafe(col("home")), "kept")
        .otherwise("updated")
    )
    seen_at = ntz_to_timestamp("seen_at").alias("seen_at")
    current = roster.finish()
    return current.select(
        "actor", "actor_idx", "location", seen_at, outcome.alias("outcome")
    )


def upsert_actor_locations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the roster after upserting the locations from all tweets."""
    output = scratch_folder(spark, "upsert_actor_locations")
    return update_roster(*read_tables(spark, sf_dir, "tweets", "actors"), output)


UPSERT_ACTOR_LOCATIONS_SQL = f"""
SELECT actor, actor_idx, coalesce(t.location, home) AS location, received_at AS seen_at,
       CASE WHEN actor_idx IS NULL THEN 'inserted'
            WHEN coalesce(t.location, home) IS DISTINCT FROM home THEN 'updated'
            ELSE 'kept' END AS outcome
FROM ({CURRENT_ROSTER_SQL}) FULL JOIN (
    SELECT * FROM tweets WHERE actor IS NOT NULL AND location IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY actor ORDER BY received_at DESC, seq DESC) = 1
) t USING (actor)"""
