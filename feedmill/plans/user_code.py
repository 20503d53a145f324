"""Examples of running user-defined Python code in a job with `feedmill.operators.custom`."""

import logging
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring_index, when

from feedmill.operators.batching import LARGE_BATCH, with_batch
from feedmill.operators.custom import (
    Fold,
    PartitionCode,
    flat_map_rows,
    fold_batches,
    fold_partitions,
    filter_rows,
    with_partition_code,
)
from feedmill.plans.common import TARGET_ACTOR, batch_sql
from feedmill.shipping import register_pickle_by_value
from feedmill.sources.shared_tables import share_with_tasks
from feedmill.sources.tables import read_table, read_tables

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)

# In these examples, a word is any sequence of characters other than spaces and control characters.
WORD_PATTERN = re.compile(r"[^\x00-\x20]+")


def is_short(text: str, max_length: int) -> bool:
    return len(text) <= max_length


def is_placed_and_not_by(location: str, actor: str, muted: str) -> bool:
    return location != "" and actor != muted


def keep_short_placed_tweets(
    tweets: DataFrame, max_length: int = 140, muted: str = TARGET_ACTOR
) -> DataFrame:
    """Chain two Python predicates: keep short tweets with a location, excluding the muted actor."""
    short_tweets = filter_rows(tweets, is_short, ["text"], max_length=max_length)
    return filter_rows(
        short_tweets, is_placed_and_not_by, ["location", "actor"], muted=muted
    )


def custom_filter(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the tweets that pass both example predicates."""
    tweets = read_table(spark, sf_dir, "tweets").select(
        "seq", "text", "actor", "location"
    )
    return keep_short_placed_tweets(tweets)


CUSTOM_FILTER_SQL = f"""
SELECT seq, text, actor, location FROM tweets
WHERE length(text) <= 140 AND location <> '' AND actor <> '{TARGET_ACTOR}'"""


def numbered_words(text: str | None) -> Iterable[tuple[int, str]]:
    return enumerate(WORD_PATTERN.findall(text or ""), start=1)


def split_words(tweets: DataFrame) -> DataFrame:
    """Tokenize tweets with a Python flat map, emitting one row per word with its position."""
    return flat_map_rows(tweets, numbered_words, ["text"], "position int, word string")


def custom_word_split(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return one row for each word in each tweet."""
    tweets = read_table(spark, sf_dir, "tweets").select("seq", "actor", "text")
    return split_words(tweets).drop("text")


CUSTOM_WORD_SPLIT_SQL = r"""
SELECT seq, actor, CAST(generate_subscripts(words, 1) AS INT) AS position, unnest(words) AS word
FROM (SELECT *, regexp_extract_all(text, '[^\x00-\x20]+') AS words FROM tweets)"""


class LongestRunState:
    """Fold accumulator tracking the current and longest runs of rows with the same location."""

    def __init__(self, *key: object):
        self.rows = 0
        self.location = None
        self.length = 0
        self.first_seq = None
        self.best = (None, 0, None)

    def repeat(self, count: int, seq: int, location: str | None) -> Self:
        if location != self.location:
            self.location, self.length, self.first_seq = location, 0, seq
        self.rows += count
        self.length += count
        if location is not None and self.length > self.best[1]:
            self.best = (location, self.length, self.first_seq)
        return self

    def step(self, seq: int, location: str | None) -> Self:
        return self.repeat(1, seq, location)

    def finish(self) -> tuple:
        return self.rows, *self.best


LONGEST_RUN_FOLD = Fold(
    start=LongestRunState,
    step=LongestRunState.step,
    repeat=LongestRunState.repeat,
    finish=LongestRunState.finish,
    output="row_count bigint, run_location string, run_length bigint, run_first_seq bigint",
)


def find_longest_runs(tweets: DataFrame, batch_size: int = LARGE_BATCH) -> DataFrame:
    """Fold each batch in Python to find its longest run of consecutive same-location tweets."""
    return fold_batches(
        with_batch(tweets, batch_size), LONGEST_RUN_FOLD, ["seq", "location"], ["seq"]
    )


def custom_batch_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the longest same-location run in each batch of 100."""
    return find_longest_runs(read_table(spark, sf_dir, "tweets"))


CUSTOM_BATCH_FOLD_SQL = f"""
WITH copies AS (
    SELECT {batch_sql(100)} AS batch_id, seq, location, count(*) AS n FROM tweets GROUP BY ALL
), runs AS (
    SELECT batch_id, location, CAST(sum(n) AS BIGINT) AS length, min(seq) AS first_seq
    FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id ORDER BY seq)
                  - row_number() OVER (PARTITION BY batch_id, location ORDER BY seq) AS run
        FROM copies
    ) WHERE location IS NOT NULL GROUP BY batch_id, location, run
    QUALIFY row_number() OVER (PARTITION BY batch_id ORDER BY length DESC, first_seq) = 1
)
SELECT batch_id, row_count, location AS run_location, coalesce(length, 0) AS run_length,
       first_seq AS run_first_seq
FROM (SELECT batch_id, CAST(sum(n) AS BIGINT) AS row_count FROM copies GROUP BY batch_id)
LEFT JOIN runs USING (batch_id)"""


def find_runs_per_partition(
    tweets: DataFrame, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Find the longest same-location run per partition and batch, without a shuffle."""
    batched = with_batch(tweets, batch_size)
    return fold_partitions(batched, LONGEST_RUN_FOLD, ["seq", "location"], ["seq"])


def custom_partition_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the longest same-location run per input partition and batch of 100."""
    return find_runs_per_partition(read_table(spark, sf_dir, "tweets"))


@dataclass
class SubjectTagger:
    """Per-partition context holding the partition index, a subject lookup and a row counter."""

    partition_idx: int
    subjects: Mapping[str, int]
    position: int = 0

    def tag(self, trailing_tag: str | None) -> tuple:
        self.position += 1
        return self.subjects.get(trailing_tag), self.partition_idx, self.position

    def close(self) -> None:
        logger.info("partition %d tagged %d tweets", self.partition_idx, self.position)


def tag_subjects(tweets: DataFrame, subjects: DataFrame) -> DataFrame:
    """Look up trailing hashtags and number the rows, using Python code with per-partition setup.

    Each partition loads the subjects from the shared folder independently during setup.
    """
    subject_lookup = subjects.groupBy("subject").agg(
        F.min("subject_idx").alias("subject_idx")
    )
    load_subject_lookup = share_with_tasks(subject_lookup, "subjects")

    def setup(partition_idx: int) -> SubjectTagger:
        columns = load_subject_lookup().to_pydict()
        return SubjectTagger(partition_idx, dict(zip(*columns.values(), strict=True)))

    output_schema = "subject_idx bigint, partition_idx int, position bigint"
    partition_code = PartitionCode(
        setup, SubjectTagger.tag, SubjectTagger.close, output_schema
    )
    trailing_tag = when(col("text").contains("#"), substring_index("text", "#", -1))
    rows = tweets.select("seq", trailing_tag.alias("closing_tag"))
    return with_partition_code(rows, partition_code, ["closing_tag"]).drop(
        "closing_tag"
    )


def partition_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each tweet's trailing subject index, partition and position in that partition."""
    return tag_subjects(*read_tables(spark, sf_dir, "tweets", "subjects"))
