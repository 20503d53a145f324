"""Tests for physical plan properties that affect performance on a large cluster."""

import re

import pytest

from feedmill.operators.batching import with_batch
from feedmill.operators.joins import SkewAwareLookup
from feedmill.plans import (
    actors,
    batch_reports,
    drafts,
    filters,
    places,
    quality,
    tallies,
    trends,
)
from feedmill.plans.batch_counts import partial_maps
from feedmill.plans.user_code import custom_word_split
from feedmill.sources.tables import read_table
from feedmill.storage import materialize


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    ("query", "columns", "shuffles"),
    [
        (actors.top_actors, "actor", 1),
        (batch_reports.top_locations_per_batch, "seq location", 2),
        (drafts.format_date, "draft_id epoch_ms", 0),
        (places.top_words_per_location, "text location", 2),
        (quality.typed_tweets, "seq source_id id date received_at", 0),
        (tallies.top_n_map, "report_id batch_id counts hashtag count", 1),
        (trends.trending_hashtags, "text date", 3),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_reports_prune_columns_and_limit_shuffles(
    spark, small, plan_of, query, columns, shuffles
):
    plan = plan_of(query(spark, small))
    (schema,) = re.findall(r"ReadSchema: (.*)", plan)
    assert re.findall(r"(\w+):", schema) == columns.split()
    assert len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE)) == shuffles
    assert not re.search("Python|Arrow|Cartesian|NestedLoop|SinglePartition", plan)


@pytest.mark.parametrize(
    "keep", [filters.kept_as_read, filters.kept_by_actor, filters.kept_evenly]
)
def test_actor_filter_is_pushed_down(spark, small, plan_of, keep):
    assert "EqualTo(actor,ana)" in plan_of(
        keep(read_table(spark, small, "tweets"), "ana", 5)
    )


def test_window_group_limit_is_applied_before_shuffle(spark, small, plan_of):
    assert "row_number(), 10, Partial" in plan_of(
        places.top_words_per_location(spark, small)
    )


def test_partial_maps_aggregates_before_shuffle(spark, small, plan_of):
    plan = plan_of(partial_maps(with_batch(read_table(spark, small, "tweets"), 5), 6))
    nodes = re.findall(r"^\(\d+\) (HashAggregate|Exchange)$", plan, re.MULTILINE)
    assert nodes[:2] == ["HashAggregate", "Exchange"]
    assert not re.search(r"partitioning\(.*, 6\)|passthrough", plan, re.IGNORECASE)


@pytest.mark.parametrize("key", ["seq", "location"], ids=["even keys", "hot keys"])
def test_join_shuffles_scores_but_not_cached_edges(
    spark, medium, as_if_large, plan_of, key
):
    edges = read_table(spark, medium, "tweets").select(key, "actor")
    scores = materialize(edges.groupBy(key).count(), "scores")
    with SkewAwareLookup(edges, [key], like=scores).pinned() as cached_lookup:
        plan_tree = plan_of(cached_lookup.join(scores, "inner")).partition("\n\n")[0]
    before_cache_scan, after_cache_scan = plan_tree.split("InMemoryTableScan")
    assert "SortMergeJoin" in before_cache_scan and "Exchange" in after_cache_scan
    assert not re.search(r"Exchange|Sort \(", before_cache_scan)


def test_python_udf_is_called_once_with_only_selected_column(spark, small, plan_of):
    plan = plan_of(custom_word_split(spark, small))
    assert re.findall(r"emissions\((\w+)#\d+\)", plan) == ["text"]
