"""Test operator correctness and partition balance when one hot key holds a third of the rows."""

import random
from collections import defaultdict
from datetime import UTC, datetime, timedelta

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id, when, zeroifnull

from feedmill.operators.bitsets import find_missing_ranges, filter_not_in_bitset, pack
from feedmill.operators.fading import compute_decayed_scores
from feedmill.operators.joins import fits_broadcast, lookup
from feedmill.operators.running import (
    preceding_max,
    preceding_sum,
    number_rows,
    with_preceding_aggregates,
)
from feedmill.operators.sessions import sessionize, merge_sessions
from tests.awkward import make_df
from tests.comparison import assert_same_rows, rows_of

NUM_ROWS = 60_000
START = datetime(2024, 1, 1, tzinfo=UTC)

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture
def skewed(spark):
    """Return a DataFrame where a third of the rows have key 7 and a sixth have a null key."""
    row_id = col("id")
    key = when(row_id % 3 == 0, 7).when(row_id % 6 != 1, row_id % 1000)
    return spark.range(NUM_ROWS, numPartitions=8).select(
        "id", key.alias("key"), F.hash("id").alias("value")
    )


def max_partition_share(df) -> float:
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner", "left_semi", "left_anti"])
def test_salted_lookup_matches_plain_join(spark, skewed, how):
    lookup_df = make_df(
        spark, "key int, name string", [(7, "a"), (7, "b"), (8, "c"), (None, "d")]
    )
    assert_same_rows(
        lookup(skewed, lookup_df, "key", how=how), skewed.join(lookup_df, "key", how)
    )


def test_salted_lookup_spreads_hot_keys_across_partitions(spark, skewed, configure):
    configure("spark.sql.shuffle.partitions", 32)
    lookup_df = spark.range(1000).select(
        col("id").alias("key"), F.hex("id").alias("name")
    )
    assert max_partition_share(skewed.join(lookup_df, "key", "left")) > 1 / 3
    assert max_partition_share(lookup(skewed, lookup_df, "key")) < 1 / 9


def test_only_small_tables_are_broadcast(spark, configure):
    configure("spark.sql.autoBroadcastJoinThreshold", "1MB")
    assert fits_broadcast(spark.range(1000))
    assert not fits_broadcast(spark.range(10**7))


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_running_aggregates_match_plain_window(skewed, keys):
    order_by = [desc("id")]
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = skewed.withColumns(
        {
            "sum": zeroifnull(F.sum("value").over(window)),
            "max": F.max("value").over(window),
        }
    )
    result_df = with_preceding_aggregates(
        skewed, keys, order_by, sum=preceding_sum("value"), max=preceding_max("value")
    )
    assert_same_rows(result_df, expected_df)
    assert max_partition_share(result_df) < 1 / 5


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_match_plain_window(skewed, keys):
    row_number = (
        F.row_number()
        .over(Window.partitionBy(*keys).orderBy("value", "id"))
        .cast("bigint")
    )
    numbered_df = number_rows(skewed, ["value", "id"], "number", keys)
    assert_same_rows(numbered_df, skewed.withColumn("number", row_number))


def test_missing_ranges_match_brute_force(spark):
    rng = random.Random(5)
    numbers_by_source = {
        0: range(1, 300),
        1: [63, 64, 127, 129, 10**18 - 1],
        2: rng.sample(range(1, 3000), 2700),
        3: rng.sample(range(1, 3000), 40),
    }
    rows = [
        (source, number)
        for source, numbers in numbers_by_source.items()
        for number in numbers
    ]
    expected = [
        (source, low + 1, high - 1, high - low - 1)
        for source, numbers in numbers_by_source.items()
        for low, high in zip([0, *sorted(numbers)], sorted(numbers), strict=False)
        if high - low > 1
    ]
    counters_df = make_df(spark, "source int, number bigint", rows * 2 + [(4, None)])
    assert rows_of(find_missing_ranges(counters_df, ["source"], "number")) == expected


def test_bitsets_support_full_64_bit_range(spark):
    members = [-(2**63), -65, -1, 0, 63, 2**63 - 1]
    non_members = [-64, -2, 1, 64, 2**63 - 2]
    bitset_df = pack(make_df(spark, "n bigint", [(n,) for n in members]), [], "n")
    probe_df = make_df(spark, "n bigint", [(n,) for n in members + non_members])
    assert rows_of(filter_not_in_bitset(probe_df, bitset_df, [], "n")) == [
        (n,) for n in non_members
    ]


def make_events_df(spark, events):
    rows = [(key, START + timedelta(seconds=second)) for key, second in events]
    return make_df(spark, "key string, time timestamp", rows)


def test_late_event_merges_two_sessions(spark):
    def make_sessions(*seconds):
        return sessionize(
            make_events_df(spark, [("a", second) for second in seconds]),
            "key",
            "time",
            60,
        )

    sessions_df = make_sessions(0, 0, 60, 180, 241)
    assert [count for *_, count in rows_of(sessions_df)] == [3, 1, 1]
    merged_df = merge_sessions(
        sessions_df.unionByName(make_sessions(0, 120)), "key", 60
    )
    assert [count for *_, count in rows_of(merged_df)] == [6, 1]


def test_decayed_scores_match_brute_force(spark):
    rng = random.Random(7)
    events = [(rng.choice("aab"), rng.randrange(-3000, 3000)) for _ in range(2000)]
    times_by_key = defaultdict(list)
    for key, second in events:
        times_by_key[key].append(second)
    scores_df = compute_decayed_scores(
        make_events_df(spark, events), ["key"], "time", half_life_seconds=2
    )
    assert {row.key: row.score for row in scores_df.collect()} == pytest.approx(
        {
            key: sum(0.5 ** ((max(ts) - t) / 2) for t in ts)
            for key, ts in times_by_key.items()
        }
    )
