"""Synthetic feed generation: the sentence pool, random weights, sampling and tweets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from feedmill.concurrency import run_concurrently
from feedmill.operators.batching import SMALL_BATCH
from feedmill.operators.sampling import WeightedSampler, with_dirichlet_weights
from feedmill.plans.common import DEFAULT_SEED, trim_sql
from feedmill.sources.feeds import counter_feed
from feedmill.sources.lines import read_sentences, write_lines
from feedmill.sources.synthetic import (
    Population,
    TweetGenerator,
    sentence_choice,
    sum_interest_weights,
)
from feedmill.sources.tables import SCHEMAS, TWEET_FIELDS, read_table, read_tables
from feedmill.storage import save, scratch_folder
from feedmill.streaming.outputs import DeliveryLog, JobOutput

TWEETS_PER_ACTOR = 20
TWEETS_PER_TASK = 2_000_000


def text_line_scan(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Export the sentence pool to text files and read it back."""
    folder = scratch_folder(spark, "text_line_scan")
    write_lines(read_table(spark, sf_dir, "sentences"), "line", folder)
    return read_sentences(spark, folder)


TEXT_LINE_SCAN_SQL = rf"""
SELECT line, {trim_sql("line")} AS sentence FROM (
    SELECT unnest(regexp_split_to_array(line || chr(10), '\r\n|\r|\n')[:-2]) AS line FROM sentences
)"""


def draw_weights(
    actors: DataFrame, interests: DataFrame, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Draw random probability vectors: one over all actors, and one per actor over subjects."""
    activity_weights = with_dirichlet_weights(
        actors.select("actor_idx"), "actor_idx", seed
    )
    actor_subjects = interests.select("actor_idx", "subject_idx").distinct()
    interest_weights = with_dirichlet_weights(
        actor_subjects, "subject_idx", seed, keys=["actor_idx"]
    )
    return interest_weights.select(lit("interest").alias("kind"), "*").unionByName(
        activity_weights.withColumn("kind", lit("activity")), allowMissingColumns=True
    )


def random_weights(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return random activity and interest weights for the roster."""
    return draw_weights(*read_tables(spark, sf_dir, "actors", "interests"))


def choose_actors_and_subjects(
    draws: DataFrame, actors: DataFrame, interests: DataFrame
) -> DataFrame:
    """For each recorded draw, sample an actor by activity and a subject by their interests."""
    actor_sampler, subject_sampler = run_concurrently(
        draws.sparkSession,
        lambda: WeightedSampler(
            actors.select("actor_idx", "activity"), "actor_idx", "activity"
        ),
        lambda: WeightedSampler(
            sum_interest_weights(interests), "subject_idx", "weight", ["actor_idx"]
        ),
    )
    with_actor = actor_sampler.pick(
        draws.select("draw_id", "u_actor", "u_subject"), col("u_actor")
    )
    return subject_sampler.pick(with_actor.drop("u_actor"), col("u_subject")).drop(
        "u_subject"
    )


def weighted_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled actor and subject for every draw."""
    return choose_actors_and_subjects(
        *read_tables(spark, sf_dir, "draws", "actors", "interests")
    )


WEIGHTED_CHOICE_SQL = """
WITH by_activity AS (
    SELECT actor_idx, sum(activity) OVER (ORDER BY actor_idx) AS running,
           sum(activity) OVER () AS total
    FROM actors WHERE activity > 0
), by_interest AS (
    SELECT actor_idx, subject_idx,
           sum(weight) OVER (PARTITION BY actor_idx ORDER BY subject_idx) AS running,
           sum(weight) OVER (PARTITION BY actor_idx) AS total
    FROM interests WHERE weight > 0
), with_actor AS (
    SELECT draw_id, u_subject,
           (SELECT min(actor_idx) FROM by_activity
            WHERE NOT isnan(u_actor) AND running >= least(u_actor, 1) * total) AS actor_idx
    FROM draws
)
SELECT draw_id, actor_idx,
       (SELECT min(subject_idx) FROM by_interest i
        WHERE i.actor_idx = d.actor_idx AND NOT isnan(u_subject)
          AND running >= least(u_subject, 1) * total) AS subject_idx
FROM with_actor d"""


def choose_sentences(draws: DataFrame, sentences: DataFrame) -> DataFrame:
    """For each recorded draw, sample a sentence uniformly from the pool."""
    sentence_draws = draws.select("draw_id", "u_sentence")
    return (
        sentence_choice(sentences)
        .pick(sentence_draws, col("u_sentence"))
        .drop("u_sentence")
    )


def uniform_choice(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the sampled sentence for every draw."""
    return choose_sentences(*read_tables(spark, sf_dir, "draws", "sentences"))


UNIFORM_CHOICE_SQL = """
WITH pool AS (
    SELECT *, row_number() OVER (ORDER BY line_no) - 1 AS number
    FROM sentences WHERE line IS NOT NULL
), picks AS (
    SELECT draw_id, CASE WHEN NOT isnan(u_sentence)
                         THEN least(greatest(floor(u_sentence * n), 0), n - 1) END AS number
    FROM (SELECT *, (SELECT count(*) FROM pool) AS n FROM draws)
)
SELECT draw_id, line_no, line FROM picks LEFT JOIN pool USING (number)"""


def _build_generator(
    population: Population, seed: int, reweigh: bool
) -> TweetGenerator:
    return TweetGenerator(
        population.with_random_weights(seed) if reweigh else population, seed
    )


def write_synthetic_feed(
    population: Population,
    output: str,
    rows: int,
    seed: int = DEFAULT_SEED,
    reweigh: bool = False,
) -> DataFrame:
    """Write a reproducible synthetic feed to a new folder, from which any job can stream it.

    With ``reweigh``, the population's weights are also randomized.
    """
    if rows < 0:
        raise ValueError(f"the number of rows must not be negative, not {rows}")
    spark = population.actors.sparkSession
    num_partitions = max(spark.sparkContext.defaultParallelism, rows // TWEETS_PER_TASK)
    seq_numbers = spark.range(1, rows + 1, numPartitions=num_partitions).toDF("seq")
    return save(_build_generator(population, seed, reweigh).tweets(seq_numbers), output)


def _generate_standard_feed(
    spark: SparkSession, sf_dir: str, reweigh: bool
) -> DataFrame:
    population = Population.read(spark, sf_dir)
    output = scratch_folder(spark, "synthetic_feed")
    num_rows = TWEETS_PER_ACTOR * population.actors.count()
    tweets = write_synthetic_feed(population, output, num_rows, reweigh=reweigh)
    return tweets.select(*TWEET_FIELDS, "actor_idx", "subject_idx", "line_no")


def generate_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a feed of 20 tweets per registered actor, with each tweet's sampled indexes."""
    return _generate_standard_feed(spark, sf_dir, reweigh=False)


def generate_reweighted_tweets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Generate a feed like ``generate_tweets``, but with random activity and interest weights."""
    return _generate_standard_feed(spark, sf_dir, reweigh=True)


def emit_synthetic_feed(
    population: Population,
    output: str,
    batch_size: int = SMALL_BATCH,
    every: str | None = None,
    seed: int = DEFAULT_SEED,
    reweigh: bool = False,
) -> DataFrame:
    """Run a stream that appends one batch of synthetic tweets to a folder per trigger interval.

    Without ``every`` it appends the next batch and stops. The tweets are the same as those of
    ``write_synthetic_feed``.
    """
    spark = population.actors.sparkSession
    settings = {"batch_size": batch_size, "seed": seed, "reweigh": reweigh}
    job = JobOutput(spark, output, "emit_synthetic_feed", **settings)
    output_log = DeliveryLog(spark, job.path, SCHEMAS["tweets"])
    generator = _build_generator(population, seed, reweigh)
    feed = counter_feed(spark, batch_size, every)

    def emit_batch(seq_numbers: DataFrame, batch_id: int) -> None:
        # Skip batches already written: downstream jobs would read rewritten files as new tweets.
        if not output_log.has_delivery(batch_id):
            output_log.write(generator.tweets(seq_numbers), batch_id)

    feed.run(job.each_delivery(feed.rows, emit_batch))
    return output_log.read()
