"""Shared tweet and roster transformations, and their DuckDB SQL equivalents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, explode, isnotnull, max_by

from feedmill.functions.text import hashtags
from feedmill.functions.times import parse_date

# Default actor for the filter jobs: the feed's most active author.
TARGET_ACTOR = "vrolquin"

DEFAULT_SEED = 42


def explode_hashtags(tweets: DataFrame, *columns: Column | str) -> DataFrame:
    """Return one row per tweet and distinct ``hashtag`` in its text, with the given columns."""
    return tweets.select(*columns, explode(hashtags("text")).alias("hashtag"))


def with_valid_event_time(tweets: DataFrame) -> DataFrame:
    """Parse ``date`` into ``event_time`` and drop tweets without a valid date."""
    # Wrap in explode so the date is parsed once; a plain column is re-evaluated for the filter.
    event_time = explode(array(parse_date("date")))
    return tweets.withColumn("event_time", event_time).filter(isnotnull("event_time"))


def get_current_roster(actors: DataFrame) -> DataFrame:
    """Return the ``actor_idx`` and ``home`` location from each actor's latest registration."""
    return actors.groupBy("actor").agg(
        F.max("actor_idx").alias("actor_idx"),
        max_by("location", "actor_idx").alias("home"),
    )


RUN_SQL = r"[\p{L}\p{Nd}_]+"

COUNTER_SQL = (
    "CASE WHEN regexp_full_match(id, '[1-9][0-9]{0,17}') THEN CAST(id AS BIGINT) END"
)

EVENT_TIME_SQL = r"""
CASE WHEN regexp_full_match(date, '\d{4}-\d\d-\d\d (0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M')
     THEN try_strptime(date, '%Y-%m-%d %I:%M:%S %p') END"""

CURRENT_ROSTER_SQL = """
SELECT actor, actor_idx, location AS home FROM actors
QUALIFY row_number() OVER (PARTITION BY actor ORDER BY actor_idx DESC) = 1"""


def batch_sql(batch_size: int, position: str = "seq") -> str:
    """Build batch ID SQL. DuckDB's ``//`` truncates towards zero, so negatives are offset."""
    return f"(CASE WHEN {position} > 0 THEN {position} - 1 ELSE {position} - {batch_size} END // {batch_size})"


def lowercase_sql(expr: str) -> str:
    """Build SQL for full Unicode lowercasing.

    DuckDB maps each character independently, so dotted I and final sigma need special handling.
    """
    cased = r"\p{Lu}\p{Ll}"
    sigma_expr = rf"regexp_replace({expr}, '([{cased}])Σ($|[^{cased}])', '\1ς\2', 'g')"
    return f"lower(replace({sigma_expr}, 'İ', 'i' || chr(775)))"


def trim_sql(expr: str) -> str:
    """Build SQL that strips leading and trailing characters in the range U+0000 to U+0020."""
    return rf"regexp_replace({expr}, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')"


HASHTAGS_SQL = f"""list_distinct(list_transform(
    regexp_extract_all(text, '#({RUN_SQL})', 1), lambda tag: {lowercase_sql("tag")}))"""

HASHTAG_USES_SQL = f"""
SELECT *, unnest({HASHTAGS_SQL}) AS hashtag
FROM (SELECT *, row_number() OVER (ORDER BY seq) AS row_id FROM tweets)"""
