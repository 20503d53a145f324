"""Data quality checks: record validation, counter and date parsing, and sequence gap detection."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_remove,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    exists,
    explode,
    greatest,
    isnotnull,
    isnull,
    lit,
    size,
    substring_index,
    unix_seconds,
    when,
)

from feedmill.functions.numbers import parse_counter
from feedmill.functions.times import ntz_to_timestamp, parse_date
from feedmill.operators.bitsets import find_missing_ranges
from feedmill.operators.joins import lookup
from feedmill.plans.common import COUNTER_SQL, EVENT_TIME_SQL
from feedmill.sources.tables import TWEET_FIELDS, read_table, read_tables
from feedmill.storage import save, scratch_folder


def _last_tag(text: Column) -> Column:
    return substring_index(text, " #", -1).alias("_last_tag")


def with_validation_problems(
    tweets: DataFrame, actors: DataFrame, subjects: DataFrame
) -> DataFrame:
    """Add a ``problems`` column listing the validation rules that each tweet fails."""
    actor_locations = actors.groupBy("actor").agg(
        collect_set("location").alias("_homes")
    )
    # Use the text after the last " #" as the join key: only subjects that share it can be a suffix.
    suffix = concat(lit(" #"), "subject")
    suffixes = subjects.groupBy(_last_tag(suffix)).agg(
        collect_set(suffix).alias("_endings")
    )
    text = col("text")
    joined = lookup(tweets.select("*", _last_tag(text)), suffixes, "_last_tag")
    joined = lookup(joined, actor_locations, "actor")

    has_subject = coalesce(exists("_endings", lambda x: text.endswith(x)), lit(False))
    rules = {
        "null_field": greatest(*map(isnull, TWEET_FIELDS)),
        "bad_id": isnotnull("id") & parse_counter("id").isNull(),
        "bad_date": isnotnull("date") & parse_date("date").isNull(),
        "unknown_actor": isnotnull("actor") & isnull("_homes"),
        "wrong_location": (size("_homes") > 0)
        & ~array_contains("_homes", col("location")),
        "no_subject": text.isNotNull() & ~has_subject,
    }
    rule_results = array(
        *(when(failed, name).otherwise("") for name, failed in rules.items())
    )
    return joined.select(
        *tweets.columns, array_remove(rule_results, "").alias("problems")
    )


def quarantine_tweets(
    tweets: DataFrame, actors: DataFrame, subjects: DataFrame, output: str
) -> DataFrame:
    """Quarantine tweets that fail validation and report the failure count per rule.

    Writes ``tweets/verdict=valid`` and ``tweets/verdict=quarantined`` in a single pass, then the
    tweet count per problem to ``report``. Returns each quarantined tweet's problems.
    """
    status = when(size("problems") == 0, "valid").otherwise("quarantined")
    validated = with_validation_problems(tweets, actors, subjects).withColumn(
        "verdict", status
    )
    validated.write.partitionBy("verdict").parquet(f"{output}/tweets")

    stored = tweets.sparkSession.read.schema(validated.schema).parquet(
        f"{output}/tweets"
    )
    invalid = (
        stored.filter(col("verdict") == "quarantined")
        .select("seq", "problems")
        .distinct()
    )
    by_problem = invalid.select(explode("problems").alias("problem")).groupBy("problem")
    save(by_problem.agg(count("*").alias("tweets")), f"{output}/report")
    return invalid


def validate_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweets that fail validation, with the rules they fail."""
    tables = read_tables(spark, sf_dir, "tweets", "actors", "subjects")
    return quarantine_tweets(*tables, scratch_folder(spark, "validate_tweets"))


VALIDATE_TWEETS_SQL = f"""
SELECT * FROM (
    SELECT seq, list_filter([
        CASE WHEN (id || text || actor || location || date) IS NULL THEN 'null_field' END,
        CASE WHEN id IS NOT NULL AND ({COUNTER_SQL}) IS NULL THEN 'bad_id' END,
        CASE WHEN date IS NOT NULL AND ({EVENT_TIME_SQL}) IS NULL THEN 'bad_date' END,
        CASE WHEN actor IS NOT NULL AND actor NOT IN (SELECT actor FROM actors)
             THEN 'unknown_actor' END,
        CASE WHEN NOT (SELECT bool_or(a.location = t.location) FROM actors a
                       WHERE a.actor = t.actor) THEN 'wrong_location' END,
        CASE WHEN text IS NOT NULL
              AND NOT EXISTS (SELECT 1 FROM subjects WHERE ends_with(t.text, ' #' || subject))
             THEN 'no_subject' END
    ], lambda problem: problem IS NOT NULL) AS problems
    FROM (SELECT DISTINCT * FROM tweets) t
) WHERE len(problems) > 0"""


def type_tweets(tweets: DataFrame) -> DataFrame:
    """Parse each tweet's counter and date into sortable types and compute its ingestion delay."""
    event_time = parse_date("date")
    delay = unix_seconds(ntz_to_timestamp("received_at")) - unix_seconds(event_time)
    return tweets.select(
        "seq",
        "source_id",
        parse_counter("id").alias("counter"),
        event_time.alias("event_time"),
        delay.alias("delay_seconds"),
    )


def typed_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tweet's counter, event time and delay, with nulls for malformed values."""
    return type_tweets(read_table(spark, sf_dir, "tweets"))


TYPED_TWEETS_SQL = f"""
SELECT seq, source_id, {COUNTER_SQL} AS counter, {EVENT_TIME_SQL} AS event_time,
       date_diff('second', event_time, date_trunc('second', received_at)) AS delay_seconds
FROM tweets"""


def find_lost_tweets(tweets: DataFrame) -> DataFrame:
    """Find the ranges of missing counter values for each source."""
    counters = tweets.select("source_id", parse_counter("id").alias("counter"))
    return find_missing_ranges(counters, ["source_id"], "counter")


def source_counter_gaps(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the gaps in each source's counter sequence."""
    return find_lost_tweets(read_table(spark, sf_dir, "tweets"))


SOURCE_COUNTER_GAPS_SQL = f"""
SELECT source_id, previous + 1 AS first_missing, counter - 1 AS last_missing,
       counter - previous - 1 AS missing
FROM (
    SELECT *, lag(counter, 1, 0) OVER (PARTITION BY source_id ORDER BY counter) AS previous
    FROM ({TYPED_TWEETS_SQL}) WHERE counter IS NOT NULL
) WHERE counter - previous > 1"""
