"""Write amplification tests: writes scale with the micro-batch, not with the stored data."""

import os

import numpy as np
import pyarrow.parquet as pq
import pytest

from feedmill.plans import batch_counts, ingestion, live_state, stores, trends
from feedmill.sources.feeds import file_feed
from feedmill.sources.tables import table_path
from feedmill.streaming.merge_table import MergeTable
from tests.comparison import assert_same_rows, run_sql

NUM_DELIVERIES = 10


@pytest.fixture
def ordered_feed(spark, medium, tmp_path, configure):
    configure("spark.sql.shuffle.partitions", 2)

    def make_feed(num_batches: int, jitter: int = 0):
        tweets = pq.read_table(table_path(medium, "tweets")).sort_by("seq")
        delays = np.random.default_rng(0).uniform(0, jitter, len(tweets))
        tweets = tweets.take(np.argsort(np.arange(len(tweets)) + delays))
        (tmp_path / "inbox").mkdir()
        for batch_id in range(num_batches):
            start, end = (
                len(tweets) * bound // num_batches for bound in (batch_id, batch_id + 1)
            )
            pq.write_table(
                tweets[start:end], path := tmp_path / f"inbox/{batch_id}.parquet"
            )
            os.utime(path, (1e9 + batch_id, 1e9 + batch_id))
        return file_feed(spark, f"{tmp_path}/inbox", files_per_delivery=1)

    return make_feed


@pytest.fixture
def commits(monkeypatch):
    """Record the number of rows written and replaced by every MergeTable commit."""
    row_counts = []
    original_commit = MergeTable._commit

    def record_commit(self, added, replaced, change):
        row_counts.append(
            (sum(part.rows for part in added), sum(part.rows for part in replaced))
        )
        original_commit(self, added, replaced, change)

    monkeypatch.setattr(MergeTable, "_commit", record_commit)
    return row_counts


@pytest.mark.parametrize(
    ("jitter", "most"), [(0, 1.25), (120, 1.5)], ids=["ordered", "nearly"]
)
def test_location_counts_have_low_write_amplification(
    spark, medium, ordered_feed, commits, tmp_path, jitter, most
):
    counts = batch_counts.count_locations(
        ordered_feed(NUM_DELIVERIES, jitter), f"{tmp_path}/out"
    )
    assert len(commits) == NUM_DELIVERIES
    assert sum(written for written, _ in commits) < most * counts.count()
    stored_df = spark.read.parquet(f"{tmp_path}/out").drop("part")
    assert_same_rows(stored_df, run_sql(batch_counts.LOCATION_COUNTS_SQL, medium))


@pytest.mark.parametrize(
    "job",
    [
        stores.keep_hashtag_totals,
        trends.keep_trend_scores,
        live_state.keep_sessions,
        ingestion.drop_redeliveries,
    ],
)
def test_stores_write_only_changed_rows(ordered_feed, commits, tmp_path, job):
    job(ordered_feed(4), f"{tmp_path}/out")
    written, replaced = zip(*commits[:4], strict=True)
    assert replaced == (0, 0, 0, 0) and max(written) < 1.5 * written[0]
    assert sum(row_count for row_count, _ in commits[4:]) <= sum(written)
