"""Test that annotation joins give the same rows under every join strategy and shuffle few texts."""

import pytest
from pyspark.sql.functions import col, struct, xxhash64

import corpus_pipeline
from feedmill.llm.facts import BROADCAST_BYTES, BROADCAST_SETTING, join_annotations
from feedmill.llm.sieve import PAGE_BITS, PAGE_BYTES, BloomFilter
from feedmill.storage import materialize
from tests.awkward import make_df
from tests.comparison import assert_same_rows, rows_of
from tests.llm.samples import (
    EDGE_CASE_ROWS,
    documents,
    get_executed_plan,
    prose,
    with_conflicting_columns,
)


@pytest.fixture
def broadcast_at_most(spark):
    yield lambda limit: spark.conf.set(BROADCAST_SETTING, limit)
    spark.conf.unset(BROADCAST_SETTING)


@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
@pytest.mark.parametrize(
    ("limit", "is_shuffled", "is_sieved"),
    [
        (BROADCAST_BYTES, False, False),
        (PAGE_BYTES, True, True),
        (PAGE_BYTES - 1, True, False),
    ],
)
def test_all_join_strategies_match_plain_join(
    spark, broadcast_at_most, how, limit, is_shuffled, is_sieved
):
    docs_df = documents(
        spark, [(n, f"text {n}") for n in [*range(-500, 4000), 3, 4, None, None]]
    )
    # The annotations' join key is int rather than bigint, and includes a duplicate and a null.
    annotation_rows = [(n, i) for i, n in enumerate([*range(-300, 6000, 3), 3, None])]
    annotations_df = make_df(spark, "doc_id int, mark int", annotation_rows)
    broadcast_at_most(limit)
    joined_df = join_annotations(
        docs_df, annotations_df, how, "fact", doc_id=col("doc_id")
    )
    plan = get_executed_plan(joined_df)
    assert ("SortMergeJoin" in plan, "bitmap_construct_agg" in plan) == (
        is_shuffled,
        is_sieved,
    )
    condition = col("doc_id").eqNullSafe(col("fact.doc_id"))
    expected_df = docs_df.join(
        annotations_df.select(struct("*").alias("fact")), condition, how
    )
    assert joined_df.dtypes == expected_df.dtypes
    assert sorted(map(repr, joined_df.collect())) == sorted(
        map(repr, expected_df.collect())
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    probe_df = spark.range(50_000)
    build_df = spark.range(0, 50_000, 50)
    key_hash = xxhash64("id")
    candidates_df, unmatched_df = BloomFilter.within(BROADCAST_BYTES, 1000).split(
        probe_df, key_hash, build_df, key_hash
    )
    candidate_ids, unmatched_ids = (
        {n for (n,) in rows_of(df)} for df in (candidates_df, unmatched_df)
    )
    assert candidate_ids >= set(range(0, 50_000, 50)) and len(candidate_ids) < 1500
    assert unmatched_ids == set(range(50_000)) - candidate_ids


def test_rows_hashed_to_empty_bloom_filter_page_are_unmatched(spark):
    key_hash = xxhash64("id")
    candidates_df, unmatched_df = BloomFilter(64).split(
        spark.range(100), key_hash, spark.range(1), key_hash
    )
    assert (rows_of(candidates_df), unmatched_df.count()) == ([(0,)], 99)


def test_bloom_filter_respects_size_limit():
    assert BloomFilter.within(3 * PAGE_BYTES + 1, 3 * PAGE_BITS) == BloomFilter(3)
    assert BloomFilter.within(3 * PAGE_BYTES + 1, 3 * PAGE_BITS + 1) is None
    assert BloomFilter.within(BROADCAST_BYTES, 1) == BloomFilter(1)
    assert BloomFilter.within(-1, 0) is None


@pytest.mark.parametrize(
    "stage",
    [
        corpus_pipeline.remove_exact_copies,
        corpus_pipeline.remove_near_copies,
        corpus_pipeline.remove_passages,
    ],
)
def test_bloom_filter_does_not_change_stage_output(
    spark, small, broadcast_at_most, stage
):
    duplicates = [(1000 + n, prose(n // 2, 60)) for n in range(500)]
    docs_df = materialize(
        with_conflicting_columns(documents(spark, [*EDGE_CASE_ROWS, *duplicates])),
        "docs",
    )
    expected_df = stage(spark, docs_df, small)
    broadcast_at_most(PAGE_BYTES)
    actual_df = stage(spark, docs_df, small)
    assert "bitmap_construct_agg" in get_executed_plan(actual_df)
    assert actual_df.dtypes == docs_df.dtypes
    assert_same_rows(
        actual_df.select("doc_id", "text"), expected_df.select("doc_id", "text")
    )
