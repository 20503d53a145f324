"""Test that approximate results stay within their stated error bounds."""

import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, median, when

from feedmill.operators.sketches import CountMin, heavy_hitters
from feedmill.plans import estimates
from feedmill.plans.common import HASHTAG_USES_SQL
from feedmill.plans.quality import TYPED_TWEETS_SQL
from feedmill.sources.tables import read_table
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql

USE_COUNTS_SQL = f"SELECT hashtag, count(*) FROM ({HASHTAG_USES_SQL}) GROUP BY hashtag"


@pytest.fixture(params=["medium", "awkward"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_close(estimated, exact, num_exact_columns: int) -> None:
    for row, exact_row in zip(rows_of(estimated), rows_of(exact), strict=True):
        assert row[:num_exact_columns] == exact_row[:num_exact_columns]
        assert row[num_exact_columns:] == pytest.approx(
            exact_row[num_exact_columns:], rel=0.03
        )


def test_approx_hashtag_reach_is_within_tolerance(spark, tables):
    exact_sql = f"SELECT hashtag, count(*), count(DISTINCT actor) FROM ({HASHTAG_USES_SQL}) GROUP BY 1"
    assert_close(
        estimates.approx_hashtag_reach(spark, tables), run_sql(exact_sql, tables), 2
    )


def test_reach_counts_empty_actor_but_not_null(spark):
    rows = [make_tweet(1, actor="", text="#a"), make_tweet(2, actor=None, text="#b")]
    reach_df = estimates.estimate_reach(make_df(spark, "tweets", rows * 2))
    assert rows_of(reach_df) == [("a", 2, 1), ("b", 2, 0)]


def test_high_cardinality_reach_is_accurate_and_ignores_duplicates_and_partitioning(
    spark,
):
    tweets = spark.range(60_000).select(
        F.hex("id").alias("actor"), lit("#all").alias("text")
    )
    variants = [
        tweets,
        tweets.coalesce(1),
        tweets.union(tweets).repartition(1).sortWithinPartitions(1),
    ]
    (reach,) = {estimates.estimate_reach(df).first().reach for df in variants}
    assert reach == pytest.approx(60_000, rel=0.03)


def test_approx_rolling_actors_is_within_tolerance(spark, tables, far_from_utc):
    exact_sql = """
        WITH daily AS (SELECT *, CAST(received_at AS DATE) AS day FROM tweets)
        SELECT location, day, count(*), count(DISTINCT actor) AS one,
               (SELECT count(DISTINCT actor) FROM daily e
                WHERE e.location IS NOT DISTINCT FROM d.location AND d.day - e.day BETWEEN 0 AND 2)
        FROM daily d GROUP BY location, day"""
    assert_close(
        estimates.approx_rolling_actors(spark, tables), run_sql(exact_sql, tables), 3
    )


def test_approx_heavy_hashtags_are_within_error_bounds(spark, tables):
    counts = dict(rows_of(run_sql(USE_COUNTS_SQL, tables)))
    total = sum(counts.values())
    actual = rows_of(estimates.approx_heavy_hashtags(spark, tables))
    assert {row[0] for row in actual} >= {
        tag for tag in counts if counts[tag] >= 0.005 * total
    }
    for hashtag, estimate, total_uses in actual:
        assert total_uses == total
        assert counts[hashtag] >= 0.004 * total
        assert abs(estimate - counts[hashtag]) <= 0.0005 * total


def test_heavy_hitters_are_found_when_sketch_capacity_is_exceeded(spark):
    item = when(col("id") % 50 == 0, "spread").when(col("id") < 5000, "early")
    df = spark.range(200_000, numPartitions=5).select(
        item.otherwise(F.hex("id")).alias("item")
    )
    actual = {
        row.item: row.estimate
        for row in heavy_hitters(df, "item", 0.02, 0.005).collect()
    }
    assert actual == pytest.approx({"spread": 4000, "early": 4900}, abs=0.005 * 200_000)


def test_approx_subject_counts_are_within_error_bounds(spark, tables):
    counts = dict(rows_of(run_sql(USE_COUNTS_SQL, tables)))
    actual = rows_of(estimates.approx_subject_counts(spark, tables))
    assert [row[:2] for row in actual] == rows_of(run_sql("FROM subjects", tables))
    for _, subject, estimate in actual:
        assert 0 <= estimate - counts.get(subject, 0) <= 0.0005 * sum(counts.values())


def test_saturated_count_min_has_fixed_size_and_never_underestimates(spark):
    sketch = CountMin(width=100, depth=3)
    summary_df = sketch.summarize(spark.range(10_000), "id")
    assert summary_df.count() == 300
    actual = [
        row.estimate
        for row in sketch.estimate(summary_df, spark.range(50), "id").collect()
    ]
    assert 1 <= min(actual) and max(actual) <= 1 + math.e / 100 * 10_000


def test_approx_delay_quantiles_are_within_rank_error(spark, tables):
    sql = f"""SELECT source_id, list(delay_seconds) FROM ({TYPED_TWEETS_SQL})
              WHERE event_time IS NOT NULL GROUP BY 1"""
    delays = dict(rows_of(run_sql(sql, tables)))
    actual = rows_of(estimates.approx_delay_quantiles(spark, tables))
    assert [row[:2] for row in actual] == [
        (source, len(source_delays)) for source, source_delays in delays.items()
    ]
    for source, count, *quantiles in actual:
        for q, value in zip((0.5, 0.95, 0.99), quantiles, strict=True):
            assert value in delays[source]
            assert (
                sum(delay < value for delay in delays[source])
                <= (q + 0.001) * count + 1
            )
            assert (
                sum(delay <= value for delay in delays[source])
                >= (q - 0.001) * count - 1
            )


def test_sample_fills_slots_with_distinct_source_tweets(spark, tables):
    sample_df = estimates.sample_tweets_per_location(spark, tables)
    slots_sql = """SELECT location, CAST(unnest(generate_series(1, least(count(DISTINCT seq), 30)))
                                     AS INT) AS slot FROM tweets GROUP BY location"""
    assert_same_rows(sample_df.select("location", "slot"), run_sql(slots_sql, tables))
    source_sql = "SELECT DISTINCT location, seq, actor, text FROM tweets SEMI JOIN drawn USING (seq)"
    assert_same_rows(
        sample_df.drop("slot"), run_sql(source_sql, tables, drawn=sample_df)
    )


def test_sample_is_unbiased_and_deterministic_per_seed(spark, medium):
    tweets = read_table(spark, medium, "tweets")
    sample = rows_of(estimates.preview_locations(tweets))
    assert rows_of(estimates.preview_locations(tweets.repartition(5))) == sample
    assert rows_of(estimates.preview_locations(tweets, seed=1)) != sample
    median_seq = tweets.agg(median("seq")).first()[0]
    num_below_median = sum(seq < median_seq for _, _, seq, *_ in sample)
    assert abs(num_below_median - len(sample) / 2) < 2 * math.sqrt(len(sample))
