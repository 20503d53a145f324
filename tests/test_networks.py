"""Tests co-occurrence, connected components and nearest neighbours against brute-force results."""

import random
from collections import defaultdict

import pytest

from feedmill.operators import similarity
from feedmill.operators.cooccurrence import explode_distinct_sets, find_frequent_pairs
from feedmill.operators.graphs import connected_components
from feedmill.plans import actors, network
from feedmill.plans.common import HASHTAG_USES_SQL
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql


@pytest.fixture(scope="module")
def long_lists(spark):
    """Tweets mixing short and long (up to 90) overlapping hashtag lists, some duplicated."""
    rng, texts = random.Random(11), []
    for size in [
        90,
        70,
        70,
        40,
        20,
        12,
        9,
        9,
        8,
        *(rng.randint(1, 3) for _ in range(150)),
    ]:
        text = " ".join(f"#t{tag_id}" for tag_id in rng.sample(range(400), size))
        texts += [text] * rng.choice([1, 1, 2, 3, 25])
    return make_df(
        spark, "tweets", [make_tweet(seq, text=text) for seq, text in enumerate(texts)]
    )


@pytest.mark.parametrize(
    ("job", "sql"),
    [
        (network.relate_hashtags, network.RELATED_HASHTAGS_SQL),
        (network.group_hashtags, network.HASHTAG_COMMUNITIES_SQL),
    ],
    ids=["related", "communities"],
)
def test_pair_pruning_preserves_results(long_lists, tmp_path, job, sql):
    assert_same_rows(job(long_lists), run_sql(sql, tmp_path, tweets=long_lists))


def test_pair_count_is_linear_for_large_repeated_list(spark):
    df = make_df(spark, "items array<int>", [(list(range(5000)),)] * 3)
    pairs = find_frequent_pairs(
        explode_distinct_sets(df, df["items"]), at_least=2, partners=0
    )
    assert rows_of(pairs) == [(0, other, 3, 3) for other in range(1, 5000)]


def test_connected_components_handles_long_chains(spark):
    chain = random.Random(2).sample(range(200), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        (300, 301),
        (301, 300),
        (302, 301),
        (400, 400),
    ]
    labels = connected_components(make_df(spark, "a int, b int", edges), "a", "b")
    components = defaultdict(list)
    for node, component_id in rows_of(labels):
        components[component_id].append(node)
    assert sorted(components.values()) == [list(range(200)), [300, 301, 302]]


def jaccard(left: set, right: set) -> float:
    return len(left & right) / len(left | right)


@pytest.mark.parametrize("block_size", [similarity.BLOCK_SIZE, 16])
def test_approximate_neighbours_are_near_optimal(
    spark, medium, monkeypatch, block_size
):
    monkeypatch.setattr(similarity, "BLOCK_SIZE", block_size)
    sets_sql = f"""
        SELECT actor, list(DISTINCT hashtag) AS tags FROM ({HASHTAG_USES_SQL})
        WHERE actor IS NOT NULL GROUP BY actor HAVING len(tags) >= 5"""
    sets = {actor: set(tags) for actor, tags in rows_of(run_sql(sets_sql, medium))}
    neighbours = rows_of(actors.similar_actors(spark, medium))
    assert [row[:2] for row in neighbours] == [
        (actor, len(tags)) for actor, tags in sets.items()
    ]
    for actor, _, neighbour, score in neighbours:
        assert neighbour != actor
        assert score == (
            jaccard(sets[actor], sets[neighbour]) if neighbour is not None else 0
        )
    optimal_total = sum(
        max(jaccard(sets[a], sets[b]) for b in sets if b != a) for a in sets
    )
    assert sum(score for *_, score in neighbours) >= 0.9 * optimal_total


def test_finds_nearest_neighbour_and_exact_similarity_for_large_sets(spark):
    sets = {
        "a": range(2000),
        "b": range(500, 2500),
        "c": range(1990, 2010),
        "alone": [-1, -2],
    }
    rows = [(name, item) for name, items in sets.items() for item in items] + [
        (None, 1)
    ]
    result = similarity.find_nearest_sets(
        make_df(spark, "name string, tag int", rows), "name", "tag"
    )
    assert rows_of(result)[:3] == [
        ("a", 2000, "b", 0.6),
        ("alone", 2, None, 0),
        ("b", 2000, "a", 0.6),
    ]
