"""Tests for random weights, samplers and synthetic feed generation."""

import math
from bisect import bisect_left
from collections import defaultdict
from dataclasses import replace
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, explode, lit, zeroifnull

from feedmill.operators.sampling import (
    ArrayWeightedSampler,
    UniformSampler,
    WeightedSampler,
)
from feedmill.plans import batch_counts, generation, quality
from feedmill.plans.common import trim_sql
from feedmill.sources.feeds import file_feed
from feedmill.sources.synthetic import Population
from feedmill.sources.tables import read_tables
from tests.awkward import make_df
from tests.comparison import assert_same_rows, rows_of, run_sql


def collect_picks(spark, sampler, draws) -> list:
    draws_df = make_df(spark, "place int, u double", enumerate(draws))
    return [index for _, index in rows_of(sampler.pick(draws_df, col("u")).drop("u"))]


@pytest.mark.parametrize(
    ("weights", "numbers", "chosen"),
    [
        ([1, 1, 2], [0, 0.1, 0.25, 0.26, 0.5, 0.99], [0, 0, 0, 1, 1, 2]),
        ([0, 5, None, -1], [-1, 0, 1, 7, None, math.nan], [1, 1, 1, 1, None, None]),
        ([1, 1, 10**12, 1], [0, 1.5e-12, 3e-12, 0.5, 1], [0, 1, 2, 2, 3]),
        ([2**63 - 1] * 2, [0.4, 0.6], [0, 1]),
        ([], [0.5], [None]),
    ],
)
def test_weighted_samplers_pick_by_inverse_cdf(spark, weights, numbers, chosen):
    candidates_df = make_df(spark, "index int, weight bigint", enumerate(weights))
    assert (
        collect_picks(spark, WeightedSampler(candidates_df, "index", "weight"), numbers)
        == chosen
    )
    per_draw_df = candidates_df.withColumn(
        "place", explode(lit(list(range(len(numbers)))))
    )
    assert (
        collect_picks(
            spark,
            ArrayWeightedSampler(per_draw_df, "index", "weight", ["place"]),
            numbers,
        )
        == chosen
    )


@pytest.mark.parametrize("kind", [WeightedSampler, ArrayWeightedSampler])
def test_weighted_samplers_are_exact_with_skewed_weights(spark, kind):
    weights = {
        "a": [1] * 300 + [10**7] + [2] * 300 + [10**13, 3],
        "b": [5, 1],
        "c": [1] * 8,
    }
    cumulative = {
        group: list(accumulate(group_weights))
        for group, group_weights in weights.items()
    }
    candidates = [
        (group, *pair)
        for group, group_weights in weights.items()
        for pair in enumerate(group_weights)
    ]
    sampler = kind(
        make_df(spark, "group string, index int, weight bigint", candidates),
        "index",
        "weight",
        keys=["group"],
    )
    draws = [
        (group, (boundary + offset) / boundaries[-1])
        for group, boundaries in cumulative.items()
        for boundary in boundaries
        for offset in (-0.5, 0)
    ]
    expected = [
        (g, u, bisect_left(cumulative[g], u * cumulative[g][-1])) for g, u in draws
    ]
    sampled_df = sampler.pick(make_df(spark, "group string, u double", draws), col("u"))
    assert rows_of(sampled_df) == sorted(expected)


def test_uniform_sampler_returns_nulls_without_candidates(spark):
    empty_sampler = UniformSampler(make_df(spark, "index int", []), ["index"])
    assert collect_picks(spark, empty_sampler, [0, 0.5, math.inf]) == [None] * 3


def test_random_weights_are_flat_dirichlet_vectors(spark, medium):
    vectors = defaultdict(list)
    for kind, actor, _, weight in generation.random_weights(spark, medium).collect():
        vectors[kind, actor if kind == "interest" else None].append(weight)
    assert all(
        sum(vector) == pytest.approx(1) and min(vector) >= 0
        for vector in vectors.values()
    )
    for kind in ("activity", "interest"):
        # Under a flat Dirichlet distribution, the marginal CDF values are uniform.
        cdf_values = sorted(
            1 - (1 - weight) ** (len(vector) - 1)
            for (vector_kind, _), vector in vectors.items()
            for weight in vector
            if vector_kind == kind and len(vector) > 1
        )
        max_deviation = max(
            abs(value - rank / len(cdf_values)) for rank, value in enumerate(cdf_values)
        )
        assert max_deviation < 2 / math.sqrt(len(cdf_values))


def test_random_weights_are_deterministic_per_seed(spark, small):
    tables = read_tables(spark, small, "actors", "interests")
    weights_df = generation.draw_weights(*tables)
    assert_same_rows(
        generation.draw_weights(*(table.repartition(7) for table in tables)), weights_df
    )
    assert rows_of(generation.draw_weights(*tables, seed=1)) != rows_of(weights_df)


def test_generated_tweets_match_population_distribution(spark, medium):
    generated_df = generation.generate_tweets(spark, medium)
    expected_sql = f"""
        SELECT CAST(n AS VARCHAR) AS id, {trim_sql("line")} || ' #' || subject AS text,
               actors.actor, actors.location,
               strftime(TIMESTAMP '2024-03-04' + to_seconds(n), '%Y-%m-%d %I:%M:%S %p') AS date,
               actor_idx, subject_idx, line_no
        FROM (SELECT unnest(generate_series(1, 20 * count(*))) AS n FROM actors)
        LEFT JOIN (made JOIN actors USING (actor_idx) JOIN subjects USING (subject_idx)
                   JOIN sentences USING (line_no)) ON id = CAST(n AS VARCHAR)"""
    assert_same_rows(generated_df, run_sql(expected_sql, medium, made=generated_df))

    outliers_sql = """
        WITH usable AS (
            SELECT actor_idx, subject_idx,
                   sum(weight) / sum(sum(weight)) OVER (PARTITION BY actor_idx) AS interest
            FROM interests JOIN subjects USING (subject_idx) WHERE weight > 0 GROUP BY 1, 2
        ), chances AS (
            SELECT *, activity * interest / sum(activity * interest) OVER () AS chance
            FROM usable JOIN actors USING (actor_idx) WHERE activity > 0
            UNION ALL BY NAME
            SELECT line_no, 1 / count(*) OVER () AS chance FROM sentences WHERE line IS NOT NULL
        ), expected AS (
            SELECT {0}, sum(chance) * (SELECT count(*) FROM made) AS e FROM chances
            WHERE {0} IS NOT NULL GROUP BY 1
        )
        FROM expected FULL JOIN (SELECT {0}, count(*) AS n FROM made GROUP BY 1) USING ({0})
        WHERE e IS NULL OR abs(coalesce(n, 0) - e) > 5 * sqrt(e) + 3"""
    for index_col in ("actor_idx", "subject_idx", "line_no"):
        assert (
            rows_of(run_sql(outliers_sql.format(index_col), medium, made=generated_df))
            == []
        )


@pytest.fixture
def population(spark):
    return Population(
        make_df(
            spark,
            "actors",
            [(0, "ana", "Spain", 1), (5, "bo", "UK", 3), (6, "idle", "UK", 9)],
        ),
        make_df(
            spark,
            "interests",
            [(0, 1, 1), (0, 2, 1), (5, 2, 4), (5, 1, 0), (6, 404, 1)],
        ),
        make_df(spark, "subjects", [(1, "life"), (2, "data")]),
        make_df(
            spark, "sentences", [(0, " Tea time.\r"), (1, None), (2, "More rows.")]
        ),
    )


def test_synthetic_feed_is_valid_and_deterministic_across_query_plans(
    population, tmp_path, request
):
    baseline_df = generation.write_synthetic_feed(population, f"{tmp_path}/a", 300)
    validated_df = quality.with_validation_problems(
        baseline_df, population.actors, population.subjects
    )
    assert rows_of(
        validated_df.select("actor", "subject_idx", "problems").distinct()
    ) == [
        ("ana", 1, ()),
        ("ana", 2, ()),
        ("bo", 2, ()),
    ]
    request.getfixturevalue("as_if_large")
    assert_same_rows(
        generation.write_synthetic_feed(population, f"{tmp_path}/b", 300), baseline_df
    )


def test_reweighting_replaces_zero_activity_weights(population, tmp_path):
    inactive_population = replace(
        population, actors=population.actors.withColumn("activity", lit(0))
    )
    assert (
        generation.write_synthetic_feed(
            inactive_population, f"{tmp_path}/a", 50
        ).count()
        == 0
    )
    reweighted_df = generation.write_synthetic_feed(
        inactive_population, f"{tmp_path}/b", 50, reweigh=True
    )
    assert reweighted_df.count() == 50


def test_reweighted_feed_uses_only_declared_interests(spark, small):
    generated_df = generation.generate_reweighted_tweets(spark, small)
    actors, interests = read_tables(spark, small, "actors", "interests")
    assert (
        generated_df.select("id").distinct().count()
        == generated_df.count()
        == 20 * actors.count()
    )
    assert (
        generated_df.join(interests, ["actor_idx", "subject_idx"], "left_anti").count()
        == 0
    )
    inactive_actors = actors.filter(zeroifnull("activity") <= 0)
    assert generated_df.join(inactive_actors, "actor_idx", "left_semi").count() > 0


def test_streaming_source_appends_one_full_batch_per_run(spark, population, tmp_path):
    for _ in range(2):
        emitted_df = generation.emit_synthetic_feed(
            population, f"{tmp_path}/feed", batch_size=5
        )
    assert rows_of(emitted_df.select("seq", "delivery")) == [
        (n + 1, n // 5) for n in range(10)
    ]
    feed = file_feed(spark, f"{tmp_path}/feed")
    counts_df = batch_counts.count_locations(feed, f"{tmp_path}/counts", batch_size=5)
    assert rows_of(counts_df.groupBy("batch_id").sum("count")) == [(0, 5), (1, 5)]
