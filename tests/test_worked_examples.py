"""Tests on small synthetic feeds with hand-computed results, independent of the reference SQL."""

import json
from datetime import timedelta

import pytest

from feedmill.plans import (
    diagnostics,
    ingestion,
    live_state,
    network,
    quality,
    stores,
    trends,
    user_folds,
)
from feedmill.sources.feeds import replay
from tests.awkward import NOON, make_df, make_tweet
from tests.comparison import rows_of

MINUTE = timedelta(minutes=1)
HOUR = timedelta(hours=1)
NOON_MS = 1_709_121_600_000


@pytest.fixture
def tweets_of(spark):
    """Factory for a DataFrame of tweets numbered from 1, applying overrides to valid defaults."""
    return lambda *rows: make_df(
        spark, "tweets", [make_tweet(n, **row) for n, row in enumerate(rows, 1)]
    )


@pytest.fixture
def feed_of(tweets_of, tmp_path):
    """Like `tweets_of`, but builds a feed with one tweet per micro-batch."""
    return lambda *rows: replay(tweets_of(*rows), f"{tmp_path}/in", at_least=len(rows))


def test_reports_each_rule_violation(spark, tweets_of, tmp_path):
    tweets = tweets_of(
        {},
        {"id": "07", "date": "2024-02-30 01:00:00 AM"},
        {"actor": "Ana", "text": "no space#glimvorax"},
        {"location": "Elsewhere"},
        {"location": None, "text": None},
        {"actor": "nomad", "location": "Elsewhere"},
    )
    actor_rows = [(1, "ana", "Norvia", 1), (2, "ana", "New", 1), (3, "nomad", None, 1)]
    actors = make_df(spark, "actors", actor_rows)
    subjects = make_df(spark, "subjects", [(1, "glimvorax")])
    assert rows_of(
        quality.quarantine_tweets(tweets, actors, subjects, str(tmp_path))
    ) == [
        (2, ("bad_id", "bad_date")),
        (3, ("unknown_actor", "no_subject")),
        (4, ("wrong_location",)),
        (5, ("null_field",)),
    ]


def test_trend_baseline_is_previous_24_hours(tweets_of):
    posts = [(0, "#old #new")] * 4 + [(0, "#old #rare")]
    posts += [(-24, "#old")] * 16 + [(-25, "#new")] * 2
    tweets = tweets_of(
        *({"written": NOON + hours * HOUR, "text": text} for hours, text in posts)
    )
    assert rows_of(trends.rank_hourly_trends(tweets)) == [
        (NOON - 24 * HOUR, 1, "old", 16, 0, 16.0),
        (NOON, 1, "new", 4, 0, 4.0),
        (NOON, 2, "old", 5, 16, 3.0),
    ]


def test_on_time_tweet_is_counted_in_four_sliding_windows(feed_of, tmp_path):
    feed = feed_of(
        {}, {"written": NOON + 29 * MINUTE}, {"received_at": NOON + 61 * MINUTE}
    )
    windows = rows_of(live_state.count_hashtag_windows(feed, f"{tmp_path}/out"))
    counts = {(start - NOON) // MINUTE: count for start, _, count in windows}
    assert counts == {-45: 1, -30: 2, -15: 2, 0: 2, 15: 1}


@pytest.mark.parametrize("size", ["as it is", "as_if_large"])
def test_pagerank_and_hits_scores_after_one_iteration(request, tweets_of, size):
    if size == "as_if_large":
        request.getfixturevalue(size)
    posts = [("ana", "#a #b")] * 3 + [("bo", "#a #c"), ("bo", "#alone")]
    tweets = tweets_of(*({"actor": actor, "text": text} for actor, text in posts))

    # Each node starts at 1/4 and receives a quarter of the dangling node's rank.
    contribs = {"a": 1 / 2, "b": 3 / 16, "c": 1 / 16, "alone": 0}
    ranks = {
        tag: 0.15 / 4 + 0.85 * (contrib + 1 / 16) for tag, contrib in contribs.items()
    }
    assert dict(rows_of(network.rank_hashtags(tweets, iterations=1))) == pytest.approx(
        ranks
    )

    scores = {
        name: score
        for _, name, score in rows_of(network.score_hubs(tweets, iterations=1))
    }
    expected = {
        "a": 2 / 5,
        "b": 1 / 5,
        "c": 1 / 5,
        "alone": 1 / 5,
        "ana": 3 / 7,
        "bo": 4 / 7,
    }
    assert scores == pytest.approx(expected)


def test_parse_lines_accepts_any_valid_json_in_extra_fields(spark):
    record = {
        "id": "1",
        "text": "]",
        "actor": "",
        "location": "é",
        "date": make_tweet(1)["date"],
    }
    status_by_extra = {
        "9" * 5000: "ok",
        "[" * 20_000 + "]" * 20_000: "ok",
        '{"twice": 1, "twice": "}"}': "ok",
        "[" * 2000 + "]" * 1999: "malformed",
        "[" * 2000 + "1 2" + "]" * 2000: "malformed",
        "-[]": "malformed",
        "NaN": "malformed",
        "01": "malformed",
    }
    prefix = json.dumps(record).removesuffix("}")
    lines = [
        (n, 1, f'{prefix}, "extra": {extra}}}')
        for n, extra in enumerate(status_by_extra)
    ]
    parsed = (
        ingestion.parse_lines(make_df(spark, "feed_lines", lines))
        .orderBy("line_id")
        .collect()
    )
    assert [row.status for row in parsed] == list(status_by_extra.values())
    assert all(
        row[name] == value for row in parsed[:3] for name, value in record.items()
    )


def test_as_of_lookup_includes_events_up_to_draft_timestamp(spark, tweets_of):
    arrival_times = [NOON - HOUR, NOON, NOON, NOON + timedelta(microseconds=1)]
    tweets = tweets_of(*({"received_at": time} for time in arrival_times))
    timestamps_ms = [NOON_MS - 1, NOON_MS, 2**63 - 1, -(2**63), None]
    lookups = [*((1, epoch_ms) for epoch_ms in timestamps_ms), (2, 0), (9, 0)]
    drafts = make_df(
        spark, "drafts", [(n, 0, 0, 0, *lookup) for n, lookup in enumerate(lookups)]
    )
    subjects = make_df(spark, "subjects", [(1, "glimvorax"), (2, "unused")])
    initial_totals = make_df(spark, "stored_totals", [("glimvorax", 100, NOON)])
    assert rows_of(
        stores.look_up_past_totals(drafts, subjects, tweets, initial_totals)
    ) == [
        (0, "glimvorax", 101, 1, arrival_times[0]),
        (1, "glimvorax", 103, 2, NOON),
        (2, "glimvorax", 104, 0, arrival_times[3]),
        (3, "glimvorax", 100, 0, None),
        (4, "glimvorax", None, None, None),
        (5, "unused", 0, 0, None),
        (6, None, None, None, None),
    ]


def test_batch_leader_changes_only_on_strictly_greater_count(feed_of, tmp_path):
    feed = feed_of(*({"location": location} for location in ["a", "b", "b", "a", None]))
    assert rows_of(
        user_folds.follow_batch_leaders(feed, f"{tmp_path}/out", batch_size=4)
    ) == [
        (0, 4, "b", 2, 1),
        (1, 1, None, 0, 0),
    ]


def test_tap_metrics_include_fully_filtered_micro_batches(feed_of, tmp_path, capsys):
    feed = feed_of(
        {"text": "#one #two", "actor": None}, {"text": "plain"}, {"location": None}
    )
    received_at = make_tweet(1)["received_at"]
    assert rows_of(diagnostics.count_with_taps(feed, f"{tmp_path}/out")) == [
        ("emitted", 2, 2, received_at),
        ("kept", 2, 1, received_at),
        ("read", 3, 1, received_at),
        ("stored", 2, 2, received_at),
    ]
    assert capsys.readouterr().out.count("Norvia") == 6
