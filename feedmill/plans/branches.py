"""Fan out a single read of the stream to eight branches, each with its own sink."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode, lit

from feedmill.operators.batching import SMALL_BATCH, with_batch
from feedmill.operators.counting import (
    aggregate_batches,
    count_map_per_batch,
    count_per_batch,
)
from feedmill.operators.rows import keep_equal
from feedmill.plans import filters
from feedmill.plans.batch_counts import COUNTING_PARTITIONS, partial_maps
from feedmill.plans.common import TARGET_ACTOR, batch_sql
from feedmill.sources.feeds import Feed, table_feed
from feedmill.storage import materialize, scratch_folder
from feedmill.streaming.batch_tables import counts_table, maps_table
from feedmill.streaming.branching import Branch, to_branches
from feedmill.streaming.merge_table import MergeTable
from feedmill.streaming.outputs import DeliveryLog, JobOutput

BRANCHES = (
    "filter",
    "uppercase",
    "parallel",
    "keyed",
    "shuffled",
    "map",
    "partial",
    "grouped",
)

# These branches are derived from the same counts and store one count per batch and location.
PER_BATCH_COUNT_BRANCHES = {"map", "grouped"}

MAP_COLUMN = "aggregated_result"
FILTERED_SCHEMA = "batch_id bigint, text string, actor string"


def _filter_in_parallel(delivery: DataFrame, actor: str, partitions: int) -> DataFrame:
    """Filter at full parallelism so the few output partitions don't scan the whole delivery."""
    matches = materialize(keep_equal(delivery, "actor", actor), "matches")
    return filters.kept_as_read(matches, actor, partitions)


PARTITIONED_FILTERS = {
    "parallel": _filter_in_parallel,
    "keyed": filters.kept_by_actor,
    "shuffled": filters.kept_evenly,
}


def _count_locations(batched: DataFrame) -> DataFrame:
    return count_per_batch(batched, "location")


def _build_branch(spark: SparkSession, name: str, path: str, actor: str) -> Branch:
    match name:
        case "filter":
            transform = partial(keep_equal, column="actor", value=actor)
            sink = DeliveryLog(spark, path, FILTERED_SCHEMA)
        case "uppercase":
            transform = filters.with_uppercased_text
            sink = DeliveryLog(
                spark, path, "batch_id bigint, text string, uppercased_text string"
            )
        case "map":
            transform = partial(count_map_per_batch, key="location", name=MAP_COLUMN)
            sink = maps_table(spark, path, MAP_COLUMN)
        case "partial":
            transform = partial(partial_maps, partitions=COUNTING_PARTITIONS)
            sink = maps_table(spark, path, MAP_COLUMN, per_partition=True)
        case "grouped":
            transform = _count_locations
            sink = counts_table(spark, path, "location")
        case _:
            filter_fn = PARTITIONED_FILTERS[name]
            transform = partial(
                filter_fn, actor=actor, partitions=filters.FILTER_PARTITIONS
            )
            sink = DeliveryLog(spark, path, f"{FILTERED_SCHEMA}, partition_idx int")
    return Branch(transform, sink)


def _normalize_branch_output(name: str, branch_output: DataFrame) -> DataFrame:
    """Normalize a branch's output to ``branch``, ``batch_id``, ``item`` and tweet ``count``."""
    match name:
        case "map" | "partial":
            item_and_count = [explode(MAP_COLUMN)]
        case "grouped":
            item_and_count = ["location", "count"]
        case "uppercase":
            item_and_count = [lit(None).cast("string"), lit(1)]
        case _:
            item_and_count = ["actor", lit(1)]
    normalized = branch_output.select(lit(name), "batch_id", *item_and_count)
    return normalized.toDF("branch", "batch_id", "item", "count")


def _summarize_items(outputs: dict[str, DataFrame]) -> DataFrame:
    """Count tweets and batches per item. Pre-aggregated outputs skip the per-batch grouping."""
    per_batch = [df for name, df in outputs.items() if name in PER_BATCH_COUNT_BRANCHES]
    if others := [
        df for name, df in outputs.items() if name not in PER_BATCH_COUNT_BRANCHES
    ]:
        unaggregated = reduce(DataFrame.unionByName, others)
        per_batch.append(
            aggregate_batches(unaggregated, "branch", "item", count=F.sum("count"))
        )
    return (
        reduce(DataFrame.unionByName, per_batch)
        .groupBy("branch", "item")
        .agg(F.sum("count").alias("row_count"), count("batch_id").alias("batches"))
    )


def run_branches(
    feed: Feed,
    output: str,
    branches: Sequence[str] = BRANCHES,
    actor: str = TARGET_ACTOR,
    batch_size: int = SMALL_BATCH,
) -> DataFrame:
    """Run the selected filter and count branches (all by default) from a single read of the feed.

    Each branch writes to a subdirectory named after it. Returns a summary of the outputs: tweet
    and batch counts per branch and item (actor or location).
    """
    names = sorted(set(branches))
    if not names or not set(names) <= set(BRANCHES):
        raise ValueError(
            f"choose branches from {', '.join(BRANCHES)}, not {list(branches)}"
        )
    batched = with_batch(feed.rows, batch_size).select(
        "batch_id", "text", "actor", "location"
    )
    job = JobOutput(
        feed.spark,
        output,
        "run_branches",
        branches=names,
        actor=actor,
        batch_size=batch_size,
    )
    selected = {
        name: _build_branch(feed.spark, name, f"{job.path}/{name}", actor)
        for name in names
    }
    if PER_BATCH_COUNT_BRANCHES.issubset(names):
        selected["grouped"] = replace(selected["grouped"], shared=True)
    feed.run(to_branches(job, batched, list(selected.values())))
    for branch in selected.values():
        if isinstance(branch.sink, MergeTable):
            branch.sink.compact()

    return _summarize_items(
        {
            name: _normalize_branch_output(name, branch.sink.read())
            for name, branch in selected.items()
        }
    )


def fan_out(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all eight branches and return a summary of their outputs."""
    return run_branches(table_feed(spark, sf_dir), scratch_folder(spark, "fan_out"))


FAN_OUT_SQL = f"""
SELECT branch, item, count(*) AS row_count, count(DISTINCT {batch_sql(5)}) AS batches
FROM (
    SELECT unnest(['filter', 'parallel', 'keyed', 'shuffled']) AS branch, actor AS item, seq
    FROM tweets WHERE actor = '{TARGET_ACTOR}'
    UNION ALL SELECT 'uppercase', NULL, seq FROM tweets
    UNION ALL SELECT 'grouped', location, seq FROM tweets
    UNION ALL SELECT unnest(['map', 'partial']), location, seq
    FROM tweets WHERE location IS NOT NULL
) GROUP BY branch, item"""
