"""Partitioning tests. A row's exact partition is unspecified, so these check invariants."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql.functions import col

from feedmill.operators.partitioning import (
    gather_to_single_partition,
    partition_by_key,
    with_partition_index,
)
from feedmill.plans import batch_counts, diagnostics, filters
from feedmill.sources.feeds import file_feed
from feedmill.sources.tables import read_table
from tests.comparison import assert_same_rows, rows_of, run_sql


def shares(df, column="partition_idx") -> dict[int, float]:
    counts = Counter(index for (index,) in df.select(column).collect())
    return {index: count / counts.total() for index, count in counts.items()}


@pytest.fixture(scope="module")
def many_files(spark, medium, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("files") / "tweets")
    read_table(spark, medium, "tweets").repartition(12).write.parquet(path)
    return path


@pytest.fixture
def wide_feed(spark, many_files, configure):
    configure("spark.sql.files.maxPartitionBytes", "1MB")
    return file_feed(spark, many_files)


@pytest.mark.parametrize(
    ("job", "used"),
    [
        (filters.follow_in_parallel, 3),
        (filters.follow_by_key, 1),
        (filters.follow_evenly, 3),
    ],
)
def test_partitioning_preserves_rows(medium, wide_feed, tmp_path, job, used):
    filtered_df = job(wide_feed, str(tmp_path), partitions=3)
    assert_same_rows(
        filtered_df.drop("partition_idx"), run_sql(filters.ACTOR_TWEETS_SQL, medium)
    )
    assert len(shares(filtered_df)) == used
    assert set(shares(filtered_df)) <= {0, 1, 2}


def test_reader_and_partition_counts_are_independent(wide_feed, tmp_path):
    filtered_df = filters.follow_in_stages(
        wide_feed, str(tmp_path), "vrolquin", readers=2, partitions=7
    )
    assert set(shares(filtered_df, "reader_idx")) == {0, 1}
    assert len(shares(filtered_df)) == 1


def test_shuffled_filter_distributes_hot_key_evenly(spark, medium):
    partition_shares = shares(filters.shuffled_filter(spark, medium))
    assert partition_shares == pytest.approx(dict.fromkeys(range(5), 0.2), abs=0.02)


@pytest.mark.parametrize(
    ("query", "most"), [(filters.parallel_filter, 5), (filters.keyed_filter, 1)]
)
def test_standard_filters_use_at_most_five_partitions(spark, medium, query, most):
    filtered_df = query(spark, medium)
    assert_same_rows(
        filtered_df.drop("partition_idx"), run_sql(filters.ACTOR_TWEETS_SQL, medium)
    )
    assert len(shares(filtered_df)) <= most and set(shares(filtered_df)) <= set(
        range(5)
    )


def test_filter_actor_is_configurable(spark, medium):
    assert_same_rows(
        filters.keyed_actor_filter(spark, medium).drop("partition_idx"),
        run_sql("SELECT actor, text FROM tweets WHERE actor = 'zhumbrel'", medium),
    )


def test_partial_counts_are_balanced_and_sum_to_totals(spark, medium):
    rows = rows_of(batch_counts.partial_location_maps(spark, medium))
    totals_sql = f"FROM ({batch_counts.SMALL_BATCH_LOCATION_COUNTS_SQL}) WHERE location IS NOT NULL"
    assert [(*key, count) for *key, _, count in rows] == rows_of(
        run_sql(totals_sql, medium)
    )
    assert all(sum(partials) == count for *_, partials, count in rows)
    loads = [sum(column) for column in zip(*(row[2] for row in rows), strict=True)]
    assert [load / sum(loads) for load in loads] == pytest.approx([1 / 6] * 6, abs=0.02)


def test_partition_profile_matches_actual_repartition(spark, awkward):
    profile = diagnostics.partition_profile(spark, awkward)
    for key in ("actor", "location"):
        shuffled_df = with_partition_index(
            partition_by_key(read_table(spark, awkward, "tweets"), 5, key)
        )
        expected_sql = f"""
            SELECT '{key}' AS key_column, {key} AS key_value, count(*) AS row_count,
                   count(*) / sum(count(*)) OVER () AS share, partition_idx,
                   CAST(sum(count(*)) OVER (PARTITION BY partition_idx) AS BIGINT) AS partition_rows
            FROM moved GROUP BY {key}, partition_idx"""
        assert_same_rows(
            profile.filter(col("key_column") == key),
            run_sql(expected_sql, awkward, moved=shuffled_df),
        )


def test_export_writes_single_sorted_file(spark, small, tmp_path, as_if_large):
    diagnostics.export_location_totals(
        read_table(spark, small, "tweets"), f"{tmp_path}/out"
    )
    (output_file,) = Path(tmp_path, "out").glob("*.parquet")
    positions = pq.read_table(output_file)["position"].to_pylist()
    assert positions == list(range(1, len(positions) + 1))


def test_gather_raises_when_max_rows_exceeded(spark):
    with pytest.raises(SparkRuntimeException, match="cannot gather more than 9 rows"):
        gather_to_single_partition(spark.range(10), ["id"], max_rows=9).collect()


def test_taps_preview_rows_without_changing_output(spark, small, tmp_path, capsys):
    tweets = read_table(spark, small, "tweets")
    diagnostics.follow_with_taps(tweets, f"{tmp_path}/out", fields=["actor"])
    assert capsys.readouterr().out.count("vrolquin") == 30
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/out"), tweets.filter("actor = 'vrolquin'")
    )
