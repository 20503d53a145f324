"""Tests that the merged report reads each micro-batch once and routes edge cases correctly."""

import json
from datetime import date

import pytest

from feedmill.plans.merged_report import report_merged_feeds
from feedmill.sources.feeds import Feed, replay
from feedmill.sources.tables import TWEET_FIELDS
from feedmill.streaming.outputs import DeliveryLog
from tests.awkward import make_df, make_tweet
from tests.comparison import rows_of

DAY = date(2024, 2, 28)


def line(seq: int, **fields) -> str:
    record = make_tweet(seq, **fields)
    return json.dumps({name: record[name] for name in TWEET_FIELDS})


@pytest.fixture
def report_of(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)

    def run_report(tweets: list, lines: list, min_batches: int):
        feeds = (
            replay(
                make_df(spark, table, rows),
                f"{tmp_path}/{table}",
                order_col,
                at_least=min_batches,
            )
            for table, rows, order_col in [
                ("tweets", tweets, "seq"),
                ("feed_lines", lines, "line_id"),
            ]
        )
        return rows_of(
            report_merged_feeds(*feeds, f"{tmp_path}/out", f"{tmp_path}/quarantine")
        )

    return run_report


def test_reads_each_micro_batch_once(report_of, monkeypatch):
    queries, original_run = [], Feed.run
    monkeypatch.setattr(Feed, "run", lambda *args: queries.extend(original_run(*args)))
    report_of(
        [make_tweet(seq) for seq in range(1, 7)],
        [(n, 9, line(n)) for n in range(1, 5)],
        2,
    )
    input_counts = [progress.numInputRows for progress in queries[0].recentProgress]
    assert sum(input_counts) == 10 > max(input_counts)


def test_broadcasts_matching_bitmaps_when_small(
    report_of, configure, monkeypatch, capsys
):
    # The stored bitmaps exceed this threshold on disk, but the matching rows fit within it.
    configure("spark.sql.autoBroadcastJoinThreshold", 200)
    original_write = DeliveryLog.write

    def explain_then_write(self, df, batch_id):
        df.explain()
        original_write(self, df, batch_id)

    monkeypatch.setattr(DeliveryLog, "write", explain_then_write)
    report_of([make_tweet(1), make_tweet(2)], [], 2)
    joins = [
        node for node in capsys.readouterr().out.splitlines() if "LeftOuter" in node
    ]
    assert joins and all("BroadcastHashJoin" in node for node in joins)


def test_removes_duplicates_and_quarantines_invalid_rows(
    spark, report_of, as_if_large, tmp_path
):
    # These tweets and invalid lines are synthetic test data.
    tweets = [
        *[make_tweet(1, id="1", text="#A #b #a")] * 2,
        make_tweet(2, id="2", text="", location=""),
        *[make_tweet(3, id="3", text=None, location=None)] * 2,
        make_tweet(4, id="1", text="sent again #c"),
    ]
    valid_line, bad_id_line = line(1, id="1", text="#b"), line(2, id="07")
    lines = [
        (1, 77, valid_line),
        (2, 77, bad_id_line),
        *[(3, 77, None)] * 2,
        (4, 77, valid_line),
    ]
    assert report_of(tweets, lines, 4) == [
        (DAY, "", 1, 0, ()),
        (DAY, "Norvia", 2, 1, (("b", 2), ("a", 1))),
    ]
    records = spark.read.parquet(f"{tmp_path}/out/records")
    assert rows_of(records.select("table", "position", "text")) == [
        ("feed_lines", 1, "#b"),
        ("tweets", 1, "#A #b #a"),
        ("tweets", 2, ""),
    ]
    quarantined = spark.read.parquet(f"{tmp_path}/quarantine")
    assert rows_of(
        quarantined.select("table", "position", "id", "received_at", "line", "reason")
    ) == [
        ("feed_lines", 2, "07", None, bad_id_line, "bad_id"),
        ("feed_lines", 3, None, None, None, "malformed"),
        ("tweets", 3, "3", make_tweet(3)["received_at"], None, "bad_field"),
    ]


def test_empty_feeds_produce_empty_report(report_of):
    assert report_of([], [], 1) == []
