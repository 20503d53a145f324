"""Build tweet fields from drafts, which contain only lookup keys and a timestamp."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col

from feedmill.functions.text import with_hashtag
from feedmill.functions.times import format_epoch_ms
from feedmill.operators.joins import lookup
from feedmill.operators.running import number_rows
from feedmill.plans.common import trim_sql
from feedmill.sources.tables import TWEET_FIELDS, read_table, read_tables


def compose_texts(
    drafts: DataFrame, sentences: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add ``text`` from each draft's sentence and subject hashtag, or null if either is missing."""
    joined = lookup(lookup(drafts, subjects, "subject_idx"), sentences, "line_no")
    return joined.select(*drafts.columns, with_hashtag("line", "subject").alias("text"))


def append_hashtag(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweet text for each draft."""
    tables = read_tables(spark, sf_dir, "drafts", "sentences", "subjects")
    return compose_texts(*tables).select("draft_id", "text")


APPEND_HASHTAG_SQL = f"""
SELECT draft_id, {trim_sql("line")} || ' #' || subject AS text
FROM drafts LEFT JOIN sentences USING (line_no) LEFT JOIN subjects USING (subject_idx)"""


def date_drafts(drafts: DataFrame) -> DataFrame:
    """Add a ``date`` column with each draft's creation time in the feed's date format."""
    return drafts.withColumn("date", format_epoch_ms(col("epoch_ms")))


def format_date(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each draft's timestamp in 12-hour format."""
    return date_drafts(read_table(spark, sf_dir, "drafts")).select("draft_id", "date")


FORMAT_DATE_SQL = """
SELECT draft_id,
       CASE WHEN d.epoch_ms BETWEEN epoch_ms(TIMESTAMP '1900-01-01')
                                AND epoch_ms(TIMESTAMP '9999-12-31 23:59:59.999')
            THEN strftime(make_timestamp(d.epoch_ms * 1000), '%Y-%m-%d %I:%M:%S %p') END AS date
FROM drafts d"""


def number_drafts(drafts: DataFrame) -> DataFrame:
    """Add a string ``id``: a gapless sequence number per source, ordered by creation time."""
    numbered = number_rows(
        drafts, [asc_nulls_last("epoch_ms"), "draft_id"], "id", ["source_id"]
    )
    return numbered.withColumn("id", col("id").cast("string"))


def sequence_id(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweet ID for each draft."""
    drafts = read_table(spark, sf_dir, "drafts").select(
        "draft_id", "source_id", "epoch_ms"
    )
    return number_drafts(drafts).drop("epoch_ms")


SEQUENCE_ID_SQL = """
SELECT draft_id, source_id,
       CAST(row_number() OVER (PARTITION BY source_id ORDER BY epoch_ms NULLS LAST, draft_id)
            AS VARCHAR) AS id
FROM drafts"""


def resolve_indexes(
    drafts: DataFrame, actors: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add ``actor``, ``location`` and ``subject`` by joining drafts to the lookup tables."""
    authors = actors.select("actor_idx", "actor", "location")
    resolved = lookup(lookup(drafts, subjects, "subject_idx"), authors, "actor_idx")
    return resolved.select(*drafts.columns, "actor", "location", "subject")


def actor_lookup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the actor, location and subject for each draft."""
    resolved = resolve_indexes(
        *read_tables(spark, sf_dir, "drafts", "actors", "subjects")
    )
    return resolved.select("draft_id", "actor", "location", "subject")


ACTOR_LOOKUP_SQL = """
SELECT draft_id, actor, location, subject
FROM drafts LEFT JOIN actors USING (actor_idx) LEFT JOIN subjects USING (subject_idx)"""


def assemble_tweets(
    drafts: DataFrame, actors: DataFrame, sentences: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Convert each draft into the five tweet fields that its source will emit."""
    numbered = date_drafts(number_drafts(drafts))
    resolved = resolve_indexes(numbered, actors, subjects)
    with_sentences = lookup(resolved, sentences, "line_no", costly=True)
    tweets = with_sentences.withColumn("text", with_hashtag("line", "subject"))
    return tweets.select("draft_id", "source_id", *TWEET_FIELDS)


def assembled_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return a complete tweet record for each draft."""
    return assemble_tweets(
        *read_tables(spark, sf_dir, "drafts", "actors", "sentences", "subjects")
    )


ASSEMBLED_TWEETS_SQL = f"""
SELECT draft_id, source_id, id, text, actor, location, date
FROM ({SEQUENCE_ID_SQL})
JOIN ({APPEND_HASHTAG_SQL}) USING (draft_id)
JOIN ({ACTOR_LOOKUP_SQL}) USING (draft_id)
JOIN ({FORMAT_DATE_SQL}) USING (draft_id)"""
