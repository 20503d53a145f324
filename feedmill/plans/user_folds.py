"""Example custom folds that emit multiple rows, use partition hooks, or run on a stream."""

import logging
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial
from typing import Self

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import octet_length

from feedmill.operators.batching import LARGE_BATCH, with_batch
from feedmill.operators.custom import (
    Fold,
    PartitionHooks,
    fold_batches,
    filter_rows_with_context,
)
from feedmill.operators.partitioning import with_partition_index
from feedmill.plans.common import batch_sql
from feedmill.shipping import register_pickle_by_value
from feedmill.sources.feeds import Feed, ordered_table_feed
from feedmill.sources.shared_tables import share_with_tasks
from feedmill.sources.tables import read_table, read_tables
from feedmill.storage import scratch_folder
from feedmill.streaming.folds import fold_stream
from feedmill.streaming.outputs import JobOutput

register_pickle_by_value(__name__)

logger = logging.getLogger(__name__)


class PacketState:
    """Fold state for the current packet, which is emitted when the next one starts."""

    def __init__(self, max_bytes: int, *key: object, emit: Callable):
        self.max_bytes, self.number = max_bytes, 0
        self.first_seq = None
        self.last_seq = None
        self.rows = 0
        self.bytes = 0

    def step(self, seq: int, size: int | None, emit: Callable) -> Self:
        if not size:
            return self
        if not self.rows or self.bytes + size > self.max_bytes:
            self.finish(emit)
            self.number, self.first_seq, self.rows, self.bytes = (
                self.number + 1,
                seq,
                0,
                0,
            )
        self.last_seq, self.rows, self.bytes = seq, self.rows + 1, self.bytes + size
        return self

    def finish(self, emit: Callable) -> None:
        if self.rows:
            emit(self.number, self.first_seq, self.last_seq, self.rows, self.bytes)


def pack_texts(
    tweets: DataFrame, batch_size: int = LARGE_BATCH, max_bytes: int = 512
) -> DataFrame:
    """Group texts into size-limited packets by batch and location. Oversized texts get one each."""
    output_schema = "packet_no int, first_seq bigint, last_seq bigint, row_count bigint, bytes bigint"
    fold = Fold(
        partial(PacketState, max_bytes),
        PacketState.step,
        PacketState.finish,
        output_schema,
        emits=True,
    )
    sized_df = with_batch(tweets, batch_size).withColumn("size", octet_length("text"))
    return fold_batches(sized_df, fold, ["seq", "size"], ["seq"], keys=["location"])


def custom_fold_packets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack texts per location in each batch of 100, with a packet limit of 512 bytes."""
    return pack_texts(read_table(spark, sf_dir, "tweets"))


CUSTOM_FOLD_PACKETS_SQL = f"""
WITH RECURSIVE texts AS MATERIALIZED (
    SELECT {batch_sql(100)} AS batch_id, location, seq, strlen(text) AS size,
           row_number() OVER (PARTITION BY {batch_sql(100)}, location ORDER BY seq) AS n
    FROM tweets WHERE text <> ''
), packed AS (
    SELECT *, 1 AS packet_no, size AS filled FROM texts WHERE n = 1
    UNION ALL
    SELECT t.*, packet_no + if(filled + t.size > 512, 1, 0),
           t.size + if(filled + t.size > 512, 0, filled)
    FROM packed p JOIN texts t
      ON t.batch_id = p.batch_id AND t.location IS NOT DISTINCT FROM p.location AND t.n = p.n + 1
)
SELECT batch_id, location, packet_no, min(seq) AS first_seq, max(seq) AS last_seq,
       count(*) AS row_count, max(filled) AS bytes
FROM packed GROUP BY ALL"""


class WatchlistContext:
    """Per-partition context: the partition index, watchlists by actor, and a batch counter."""

    def __init__(self, load_entries: Callable[[], pa.Table], partition_idx: int):
        self.partition_idx = partition_idx
        self.batches = 0
        self.lists_of = defaultdict(set)
        for entry in load_entries().to_pylist():
            self.lists_of[entry["actor"]].add(entry["list_name"])

    def close(self) -> None:
        logger.info(
            "partition %d finished %d batches", self.partition_idx, self.batches
        )


def is_watched(actor: str, context: WatchlistContext) -> bool:
    return actor in context.lists_of


class WatchlistReachState:
    """Fold state for a batch: matched row count, matched watchlists and filter partitions."""

    def __init__(self, *key: object, context: WatchlistContext):
        self.kept = 0
        self.lists = set()
        self.partitions = set()

    def repeat(
        self, count: int, actor: str, filter_partition: int, context: WatchlistContext
    ) -> Self:
        self.kept += count
        self.lists |= context.lists_of[actor]
        self.partitions.add(filter_partition)
        return self

    def step(
        self, actor: str, filter_partition: int, context: WatchlistContext
    ) -> Self:
        return self.repeat(1, actor, filter_partition, context)

    def finish(self, context: WatchlistContext) -> tuple:
        context.batches += 1
        metrics = self.kept, len(self.lists), sorted(self.partitions)
        return *metrics, context.partition_idx, context.batches


def count_reached_watchlists(
    tweets: DataFrame, watchlists: DataFrame, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Filter to watched actors and count matched watchlists per batch, using partition hooks."""
    hooks = PartitionHooks(
        partial(WatchlistContext, share_with_tasks(watchlists, "watchlists")),
        WatchlistContext.close,
    )
    output_schema = (
        "kept bigint, lists bigint, filter_partitions array<int>, "
        "fold_partition int, position bigint"
    )
    fold = Fold(
        WatchlistReachState,
        WatchlistReachState.step,
        WatchlistReachState.finish,
        output_schema,
        WatchlistReachState.repeat,
        hooks=hooks,
    )
    batched_df = with_batch(tweets, batch_size).select("batch_id", "actor")
    watched_df = with_partition_index(
        filter_rows_with_context(batched_df, is_watched, ["actor"], hooks)
    )
    return fold_batches(watched_df, fold, ["actor", "partition_idx"], order=[])


def filter_fold_context(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the watched tweet count, watchlist count and partitions used per batch of 100."""
    return count_reached_watchlists(*read_tables(spark, sf_dir, "tweets", "watchlists"))


class LeaderState:
    """Fold state that tracks the count per location and the most frequent location so far."""

    def __init__(self, *key: object):
        self.rows = 0
        self.counts = Counter()
        self.leader = None
        self.changes = 0

    def repeat(self, count: int, location: str | None) -> Self:
        self.rows += count
        if location is not None:
            self.counts[location] += count
            if self.counts[location] > self.counts[self.leader]:
                self.changes += self.leader is not None
                self.leader = location
        return self

    def step(self, location: str | None) -> Self:
        return self.repeat(1, location)

    def finish(self) -> tuple:
        return self.rows, self.leader, self.counts[self.leader], self.changes


LEADER_FOLD = Fold(
    start=LeaderState,
    step=LeaderState.step,
    repeat=LeaderState.repeat,
    finish=LeaderState.finish,
    output="row_count bigint, leader string, leader_count bigint, lead_changes bigint",
)


def follow_batch_leaders(
    feed: Feed, output: str, batch_size: int = LARGE_BATCH
) -> DataFrame:
    """Track the most frequent location in each batch of a feed, folding rows in ``seq`` order."""
    job_output = JobOutput(
        feed.spark, output, "follow_batch_leaders", batch_size=batch_size
    )
    return fold_stream(
        feed,
        job_output,
        with_batch(feed.rows, batch_size),
        LEADER_FOLD,
        ["location"],
        ["seq"],
    )


def stream_custom_fold(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the most frequent location and the number of lead changes per batch of 100."""
    feed = ordered_table_feed(spark, sf_dir, "seq", columns=["seq", "location"])
    return follow_batch_leaders(feed, scratch_folder(spark, "stream_custom_fold"))


STREAM_CUSTOM_FOLD_SQL = f"""
WITH batched AS (
    SELECT {batch_sql(100)} AS batch_id, seq, location FROM tweets
), first_to_reach AS (
    SELECT batch_id, n, arg_min(location, seq) AS leader FROM (
        SELECT *, row_number() OVER (PARTITION BY batch_id, location ORDER BY seq) AS n
        FROM batched WHERE location IS NOT NULL
    ) GROUP BY ALL
), leads AS (
    SELECT batch_id, arg_max(leader, n) AS leader, max(n) AS n, count(*) FILTER (is_new) AS changes
    FROM (SELECT *, leader <> lag(leader) OVER (PARTITION BY batch_id ORDER BY n) AS is_new
          FROM first_to_reach)
    GROUP BY batch_id
)
SELECT batch_id, count(*) AS row_count, leader, coalesce(n, 0) AS leader_count,
       coalesce(changes, 0) AS lead_changes
FROM batched LEFT JOIN leads USING (batch_id) GROUP BY ALL"""
