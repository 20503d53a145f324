"""Tests that low-parallelism stages do not have to read the entire feed at once."""

from pathlib import Path

import pytest

from feedmill.plans import branches, filters
from feedmill.sources import feeds
from feedmill.sources.tables import read_table, table_path
from tests.comparison import assert_same_rows, run_sql

NUM_FILES = 10


@pytest.fixture(scope="module")
def in_files(spark, small, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("in_files"))
    tweets = read_table(spark, small, "tweets")
    tweets.repartition(NUM_FILES).write.parquet(table_path(data_dir, "tweets"))
    return data_dir


def test_parallel_branch_limits_parallelism_after_filtering(
    spark, in_files, tmp_path, monkeypatch
):
    input_counts = []
    original_limit_parallelism = filters.limit_parallelism

    def record_input_count(df, partitions):
        input_counts.append(
            spark.read.parquet(*df.inputFiles()).count() if df.inputFiles() else 0
        )
        return original_limit_parallelism(df, partitions)

    monkeypatch.setattr(filters, "limit_parallelism", record_input_count)
    branches.run_branches(
        feeds.table_feed(spark, in_files), str(tmp_path), ["parallel"]
    )
    filtered_df = spark.read.parquet(f"{tmp_path}/parallel")
    expected_sql = filters.ACTOR_TWEETS_SQL
    assert_same_rows(
        filtered_df.select("text", "actor"), run_sql(expected_sql, in_files)
    )
    assert {row.partition_idx for row in filtered_df.collect()} == set(range(5))
    assert input_counts == [filtered_df.count()]


@pytest.mark.parametrize(
    ("query", "actor", "readers"),
    [
        (filters.parallel_filter, "vrolquin", 5),
        (filters.keyed_actor_filter, "zhumbrel", 2),
    ],
)
def test_micro_batch_size_scales_with_readers(
    spark, in_files, monkeypatch, query, actor, readers
):
    files = Path(table_path(in_files, "tweets")).glob("*.parquet")
    monkeypatch.setattr(
        feeds, "BYTES_PER_PARTITION", max(file.stat().st_size for file in files)
    )
    queries, original_run = [], feeds.Feed.run
    monkeypatch.setattr(
        feeds.Feed, "run", lambda *args: queries.extend(original_run(*args))
    )
    filtered_df = query(spark, in_files).select("actor", "text")
    expected_sql = f"SELECT actor, text FROM tweets WHERE actor = '{actor}'"
    assert_same_rows(filtered_df, run_sql(expected_sql, in_files))
    assert queries[0].lastProgress.batchId + 1 == NUM_FILES // readers
