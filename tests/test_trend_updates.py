"""Tests the streaming leaderboard against a pure-Python reference recomputed at every tick."""

from collections import Counter
from datetime import datetime, timedelta

import pytest

from feedmill.plans import trends
from feedmill.plans.common import HASHTAG_USES_SQL
from feedmill.sources.feeds import replay
from feedmill.sources.tables import read_table
from tests.awkward import NOON, make_df, make_tweet
from tests.comparison import rows_of, run_sql

TICK = timedelta(seconds=trends.TICK)
HOUR = timedelta(hours=1)


def reference_changes(events: list[tuple[datetime, str]]) -> list[tuple]:
    changes, ranks = [], {}
    for tick in sorted({time + (NOON - time) % TICK for time, _ in events}):
        scores = Counter()
        for time, hashtag in events:
            if time <= tick:
                scores[hashtag] += 0.5 ** ((tick - time) / (6 * HOUR))
        top_tags = sorted(
            (-score, tag) for tag, score in scores.items() if score >= 1e-12
        )[:10]
        prev_ranks = ranks
        ranks = {tag: rank for rank, (_, tag) in enumerate(top_tags, 1)}
        for tag in sorted(prev_ranks | ranks):
            change = (
                "left"
                if tag not in ranks
                else "moved" if tag in prev_ranks else "entered"
            )
            if prev_ranks.get(tag) != ranks.get(tag):
                score = pytest.approx(scores[tag])
                changes.append(
                    (tick, tag, change, ranks.get(tag), prev_ranks.get(tag), score)
                )
    return changes


@pytest.fixture(scope="module")
def expected(awkward):
    events = run_sql(f"SELECT received_at, hashtag FROM ({HASHTAG_USES_SQL})", awkward)
    return reference_changes(rows_of(events))


def test_standard_query_publishes_changes_for_every_tick(
    spark, awkward, expected, far_from_utc
):
    assert rows_of(trends.stream_live_trend_updates(spark, awkward)) == expected


def test_result_is_independent_of_micro_batching(
    spark, awkward, expected, tmp_path, as_if_large
):
    feed = replay(
        read_table(spark, awkward, "tweets"),
        f"{tmp_path}/in",
        "received_at",
        at_least=4,
    )
    assert rows_of(trends.publish_trend_changes(feed, f"{tmp_path}/out")) == expected


def collect_changes(spark, base_dir, posts, deliveries: int) -> list[tuple]:
    rows = [
        make_tweet(seq, text=text, received_at=NOON + hours * HOUR)
        for seq, (hours, text) in enumerate(posts)
    ]
    feed = replay(make_df(spark, "tweets", rows), f"{base_dir}/in", at_least=deliveries)
    changes = trends.publish_trend_changes(
        feed, f"{base_dir}/out", n=1, half_life_seconds=3600
    )
    return [((row[0] - NOON) / HOUR, *row[1:3]) for row in rows_of(changes)]


def test_spike_within_one_micro_batch_enters_and_leaves_leaderboard(spark, tmp_path):
    posts = [*((hours, "#steady") for hours in range(6)), *[(1, "#surge")] * 4]
    assert collect_changes(spark, tmp_path, posts, deliveries=1) == [
        (0, "steady", "entered"),
        (1, "steady", "left"),
        (1, "surge", "entered"),
        (3, "steady", "entered"),
        (3, "surge", "left"),
    ]


def test_late_tweets_are_counted_from_current_tick(spark, tmp_path):
    posts = [(0, "#a"), (1, "#a"), (1, "no hashtag"), (0.75, "#b"), (0.75, "#b")]
    assert collect_changes(spark, tmp_path, posts, deliveries=5) == [
        (0, "a", "entered"),
        (1, "a", "left"),
        (1, "b", "entered"),
    ]
