"""Test that the branches and their summary count each batch's locations only once."""

import pytest

from feedmill.plans import branches
from feedmill.plans.common import TARGET_ACTOR
from feedmill.sources.feeds import file_feed
from feedmill.streaming.merge_table import MergeTable
from tests.awkward import make_df, make_tweet
from tests.comparison import assert_same_rows, rows_of, run_sql


@pytest.fixture
def summary_of(spark, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)

    def run(*micro_batches: list, names=branches.BRANCHES):
        for rows in micro_batches:
            make_df(spark, "tweets", rows).coalesce(1).write.parquet(
                f"{tmp_path}/in", "append"
            )
        feed = file_feed(spark, f"{tmp_path}/in", files_per_delivery=1)
        return branches.run_branches(feed, f"{tmp_path}/out", names)

    return run


def test_count_maps_reuse_cached_grouped_counts(summary_of, monkeypatch):
    sources, original_write = [], MergeTable.write

    def spy_write(self, changes, change):
        source = changes._jdf.queryExecution().optimizedPlan().collectLeaves().head()
        sources.append((source.nodeName(), list(source.schema().names())))
        original_write(self, changes, change)

    monkeypatch.setattr(MergeTable, "write", spy_write)
    summary_of([make_tweet(1), make_tweet(2)], names=["map", "grouped"])
    assert sources == [("InMemoryRelation", ["batch_id", "location", "count"])] * 2


def test_stored_counts_are_not_reshuffled_by_batch_id(summary_of, capsys):
    summary_of([make_tweet(1), make_tweet(6)], names=["map", "grouped"]).explain()
    shuffles = [
        line for line in capsys.readouterr().out.splitlines() if "Exchange" in line
    ]
    assert len(shuffles) == 1 and "batch_id" not in shuffles[0]


def test_edge_case_rows_in_batches_spanning_micro_batches(
    spark, summary_of, as_if_large, tmp_path
):
    # These tweets are synthetic test data.
    duplicate = make_tweet(1, actor=TARGET_ACTOR, text=None)
    first = [
        duplicate,
        duplicate,
        make_tweet(2, location=None),
        make_tweet(6, location=""),
        make_tweet(-7),
    ]
    second = [
        duplicate,
        make_tweet(3, location=None),
        make_tweet(7, actor=None),
        make_tweet(11, location=None),
    ]
    tweets = make_df(spark, "tweets", first + second)
    expected = run_sql(branches.FAN_OUT_SQL, tmp_path, tweets=tweets)
    assert_same_rows(summary_of(first, [], second), expected)


def test_tweet_with_null_seq_is_not_assigned_to_a_batch(summary_of):
    names = ["grouped", "map", "partial"]
    summary = summary_of([make_tweet(1), {**make_tweet(2), "seq": None}], names=names)
    assert rows_of(summary) == [(name, "Norvia", 2, 1) for name in names]
