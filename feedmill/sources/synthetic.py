"""A synthetic feed for load tests. Each tweet depends only on the seed and its sequence number."""

from dataclasses import dataclass, replace
from datetime import UTC, datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, isnotnull, lit

from feedmill.concurrency import run_concurrently
from feedmill.functions.randomness import exponential, uniform
from feedmill.functions.text import with_hashtag
from feedmill.functions.times import epoch_seconds_to_ntz, format_epoch_ms, to_utc
from feedmill.operators.joins import lookup
from feedmill.operators.sampling import (
    ArrayWeightedSampler,
    UniformSampler,
    WeightedSampler,
)
from feedmill.sources.tables import read_tables

FEED_START = datetime(2024, 3, 4, tzinfo=UTC)

# Weights are integers, so random weights are scaled up by this factor before rounding.
WEIGHT_SCALE = 1_000_000


def sum_interest_weights(interests: DataFrame) -> DataFrame:
    """Sum the positive weights for each actor and subject."""
    positive_df = interests.filter(col("weight") > 0)
    return positive_df.groupBy("actor_idx", "subject_idx").agg(
        F.sum("weight").alias("weight")
    )


def sentence_choice(sentences: DataFrame) -> UniformSampler:
    """Build a uniform sampler over the non-null lines, ordered by ``line_no``."""
    candidates_df = sentences.filter(isnotnull("line")).select("line_no", "line")
    return UniformSampler(candidates_df, ["line_no"])


@dataclass(frozen=True)
class Population:
    """The tables that tweets are sampled from. Each has the declared schema of the same name."""

    actors: DataFrame
    interests: DataFrame
    subjects: DataFrame
    sentences: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the population tables from ``folder``."""
        return cls(
            *read_tables(spark, folder, "actors", "interests", "subjects", "sentences")
        )

    def with_random_weights(self, seed: int) -> Self:
        """Return a copy with random activity and interest weights in place of the stored ones.

        Exponential weights make every normalized distribution of activity or interest equally
        likely.
        """

        def random_weight(*key_cols: str) -> Column:
            return ceil(exponential(seed, "weight", *key_cols) * WEIGHT_SCALE)

        pairs_df = self.interests.select("actor_idx", "subject_idx").distinct()
        return replace(
            self,
            actors=self.actors.withColumn("activity", random_weight("actor_idx")),
            interests=pairs_df.withColumn("weight", random_weight(*pairs_df.columns)),
        )


def _build_author_choices(
    population: Population,
) -> tuple[WeightedSampler, ArrayWeightedSampler]:
    """Build samplers for actors interested in a known subject and for each actor's subjects."""
    weights_df = sum_interest_weights(population.interests)
    matched_df = lookup(weights_df, population.subjects, "subject_idx", how="inner")
    subject_sampler = ArrayWeightedSampler(
        matched_df, "subject_idx", "weight", keys=["actor_idx"]
    )
    authors_df = population.actors.join(
        subject_sampler.groups(), "actor_idx", "left_semi"
    )
    return WeightedSampler(authors_df, "actor_idx", "activity"), subject_sampler


class TweetGenerator:
    """Samples an actor by activity, a subject by that actor's interests and a sentence uniformly.

    No shuffle is needed as long as the population is small enough to broadcast.
    """

    def __init__(self, population: Population, seed: int, start: datetime = FEED_START):
        self._seed = seed
        self._start_second = int(to_utc(start).timestamp())
        (self._actors, self._subjects), self._sentences = run_concurrently(
            population.actors.sparkSession,
            lambda: _build_author_choices(population),
            lambda: sentence_choice(population.sentences),
        )

    def tweets(self, seq_df: DataFrame) -> DataFrame:
        """Generate a tweet for each ``seq`` in ``seq_df``, timestamped ``seq`` seconds after start.

        The result has the columns of the tweets table plus the three sampled indexes. It is empty
        if there are no actors or no sentences to sample.
        """
        sampled_df = seq_df.select("seq")
        for salt, sampler in (
            ("actor", self._actors),
            ("subject", self._subjects),
            ("sentence", self._sentences),
        ):
            sampled_df = sampler.pick(sampled_df, uniform(self._seed, salt, "seq"))
        epoch_seconds = col("seq") + self._start_second
        return sampled_df.dropna(subset=["subject_idx", "line_no"]).select(
            "seq",
            lit(1).cast("bigint").alias("source_id"),
            col("seq").cast("string").alias("id"),
            with_hashtag("line", "subject").alias("text"),
            "actor",
            "location",
            format_epoch_ms(epoch_seconds * 1000).alias("date"),
            epoch_seconds_to_ntz(epoch_seconds).alias("received_at"),
            "actor_idx",
            "subject_idx",
            "line_no",
        )
