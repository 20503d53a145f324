"""Test that graph iterations shuffle their scores, even when they are small enough to broadcast."""

import pytest

from feedmill import storage
from feedmill.operators.joins import SkewAwareLookup
from feedmill.plans import network
from tests.awkward import make_df, make_tweet
from tests.comparison import rows_of


@pytest.fixture
def stored_plans(monkeypatch, capsys) -> list[str]:
    """Capture the final adaptive (AQE) physical plan of every saved DataFrame."""
    plans, original_save = [], storage.save

    def record_plan_and_save(df, *args):
        df.collect()
        df.explain()
        plans.append(capsys.readouterr().out)
        return original_save(df, *args)

    monkeypatch.setattr(storage, "save", record_plan_and_save)
    return plans


@pytest.fixture
def tweets(spark):
    rows = [
        make_tweet(1, actor="a", text="#x #y"),
        make_tweet(2, actor="b", text="#x #z"),
    ]
    return make_df(spark, "tweets", rows)


def test_hub_scores_are_never_broadcast(tweets, stored_plans):
    scores = {
        name: score
        for _, name, score in rows_of(network.score_hubs(tweets, iterations=3))
    }
    assert scores == pytest.approx({"a": 0.5, "b": 0.5, "x": 0.5, "y": 0.25, "z": 0.25})
    assert any("Join" in plan for plan in stored_plans)
    assert not any("Broadcast" in plan for plan in stored_plans)


def test_hashtag_ranks_are_never_broadcast(tweets, stored_plans):
    scores = dict(rows_of(network.rank_hashtags(tweets, iterations=1)))
    leaf_score = 0.05 + 0.85 / 6
    assert scores == pytest.approx(
        {"x": 1 - 2 * leaf_score, "y": leaf_score, "z": leaf_score}
    )
    assert any("Join" in plan for plan in stored_plans)
    assert not any("Broadcast" in plan for plan in stored_plans)


def test_pinned_lookup_shuffles_even_small_tables(spark, stored_plans):
    lookup_df = spark.range(3)
    with SkewAwareLookup(spark.range(10), ["id"], like=lookup_df).pinned() as pinned:
        joined_df = storage.materialize(pinned.join(lookup_df, "inner"), "joined")
    assert rows_of(joined_df) == [(0,), (1,), (2,)]
    assert "Broadcast" not in stored_plans[0]
