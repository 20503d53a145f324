"""Test batching, counting and ranking on twelve tweets that can be checked by hand."""

import pytest
from pyspark.sql.functions import col, count, desc, lit

from feedmill.functions.maps import get_count
from feedmill.operators import counting
from feedmill.operators.batching import assign_sequential_batches, with_batch
from feedmill.operators.partitioning import assign_round_robin
from feedmill.operators.ranking import top_counts, top_n
from feedmill.operators.rows import append_columns, keep_equal
from tests.awkward import make_df
from tests.comparison import rows_of

HOMES = {
    "ana": "Spain",
    "bo": "Spain",
    "cy": "USA",
    "di": "UK",
    "ed": "France",
    "fay": "USA",
}
AUTHORS = ["ana", "bo", "cy", "di", "cy", "ed", "fay", "fay", "fay", "ana", "cy", "di"]


@pytest.fixture
def batched(spark):
    rows = [(seq, actor, HOMES[actor]) for seq, actor in enumerate(AUTHORS, start=1)]
    return with_batch(
        make_df(spark, "seq bigint, actor string, location string", rows), 5
    )


def test_last_batch_may_be_partial(batched):
    assert rows_of(counting.count_per_batch(batched)) == [(0, 5), (1, 5), (2, 2)]


@pytest.mark.parametrize(
    ("actor", "kept"), [("cy", [3, 5, 11]), ("Cy", []), (None, [])]
)
def test_keep_equal_requires_exact_match(batched, actor, kept):
    assert [seq for seq, *_ in rows_of(keep_equal(batched, "actor", actor))] == kept


def test_append_columns_adds_columns_last_and_rejects_name_conflicts(batched):
    assert append_columns(batched, rows=lit(1)).columns == [*batched.columns, "rows"]
    with pytest.raises(ValueError, match="already in use"):
        append_columns(batched, Actor=lit(1))


def test_count_map_resets_for_each_batch(batched):
    count_maps = counting.count_map_per_batch(batched, "location", "counts")
    assert dict(count_maps.collect()) == {
        0: {"Spain": 2, "UK": 1, "USA": 2},
        1: {"France": 1, "Spain": 1, "USA": 3},
        2: {"UK": 1, "USA": 1},
    }
    france_counts = count_maps.select("batch_id", get_count("counts", "France"))
    assert rows_of(france_counts) == [(0, 0), (1, 1), (2, 0)]


def test_null_keys_are_grouped_but_excluded_from_count_maps(spark):
    df = make_df(spark, "batch_id bigint, location string", [(0, None), (0, None)])
    assert rows_of(counting.count_per_batch(df, "location")) == [(0, None, 2)]
    assert dict(counting.count_map_per_batch(df, "location", "counts").collect()) == {
        0: {}
    }


def test_merged_partition_maps_match_batch_maps(batched):
    partition_maps = counting.count_map_per_partition(
        batched.repartition(6), "location", "counts"
    )
    batch_maps = counting.count_map_per_batch(batched, "location", "counts")
    assert partition_maps.count() > batch_maps.count()
    assert rows_of(
        counting.merge_count_maps(partition_maps, ["batch_id"], "counts")
    ) == rows_of(batch_maps)


def test_round_robin_spreads_five_rows_over_five_of_six_partitions(batched):
    partition_counts = counting.aggregate_partitions(
        assign_round_robin(batched.coalesce(1), 6), rows=count("*")
    )
    assert rows_of(partition_counts.filter("batch_id = 0")) == [
        (0, index, 1) for index in range(5)
    ]


def test_top_counts_breaks_ties_by_ascending_item(batched):
    counts = counting.count_per_batch(batched, "location")
    assert rows_of(top_counts(counts, 1, "location", ["batch_id"])) == [
        (0, 1, "Spain", 2),
        (1, 1, "USA", 3),
        (2, 1, "UK", 1),
    ]
    overall = top_counts(batched.groupBy("location").count(), 2, "location")
    assert rows_of(overall) == [(1, "USA", 6), (2, "Spain", 3)]


@pytest.mark.parametrize("keys", [[], ["batch_id"]])
def test_top_n_is_empty_for_zero_and_rejects_negative_n(batched, keys):
    assert top_n(batched, 0, ["seq"], keys).count() == 0
    with pytest.raises(ValueError, match="negative"):
        top_n(batched, -1, ["seq"], keys)


def test_top_n_above_window_group_limit_threshold(spark):
    df = spark.range(9000, numPartitions=3).withColumn("group", col("id") % 2)
    result = top_n(df, 1200, ["id"], ["group"])
    assert rows_of(result) == [(n, n % 2, n // 2 + 1) for n in range(2400)]


def test_sequential_batches_ignore_id_gaps(spark, as_if_large):
    result = assign_sequential_batches(spark.range(0, 3000, 3), 7, [desc("id")])
    assert rows_of(result) == [(3 * n, 1000 - n, (999 - n) // 7) for n in range(1000)]
