"""Feeds: streaming DataFrames paired with their trigger settings.

A *delivery* is one Spark micro-batch: the rows available at a trigger. A *batch* is a fixed range
of log positions. One micro-batch can hold many batches, and one batch can span micro-batches.
"""

import math
from collections.abc import Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace
from itertools import chain, zip_longest
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, percentile_approx, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType, TimestampNTZType

from feedmill import storage
from feedmill.functions.times import ntz_to_timestamp
from feedmill.operators.joins import estimated_bytes
from feedmill.sources.tables import SCHEMAS, read_table, table_path
from feedmill.streaming.outputs import JobOutput

BYTES_PER_PARTITION = 128 * 2**20

# By default, Spark skips a new file whose timestamp is a week older than the newest it has read.
ANY_AGE = "36500d"

# Spark's estimate for a DataFrame of unknown size is far above this threshold.
KNOWN_BYTES = 2**54


@contextmanager
def _running_queries(
    writers: Sequence[DataStreamWriter],
) -> Iterator[list[StreamingQuery]]:
    with ExitStack() as stack:
        queries = []
        for writer in writers:
            queries.append(writer.start())
            stack.callback(queries[-1].stop)
        yield queries


def _release_parts(spark: SparkSession, folder: str) -> Iterator[None]:
    """Move the staged partitions of a `replay` into its inbox, one per iteration."""
    names = storage.list_child_names(spark, f"{folder}/waiting")
    for part in sorted(
        int(name.removeprefix("part=")) for name in names if "=" in name
    ):
        yield storage.rename(
            spark, f"{folder}/waiting/part={part}", f"{folder}/inbox/{part}"
        )


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame from any source.

    By default, jobs process all available data and return. If ``every`` is a trigger interval
    such as ``"30 seconds"``, they keep running instead. ``replays`` holds the folders of any
    `replay` sources that the feed reads.
    """

    rows: DataFrame
    every: str | None = None
    replays: tuple[str, ...] = ()

    @property
    def spark(self) -> SparkSession:
        return self.rows.sparkSession

    def alongside(self, other: "Feed") -> "Feed":
        """Return a copy with the same trigger that can run queries that also read ``other``."""
        return replace(self, replays=self.replays + other.replays)

    def _play_back(self, writers: Sequence[DataStreamWriter]) -> list[StreamingQuery]:
        steps = zip_longest(
            *(_release_parts(self.spark, folder) for folder in self.replays)
        )
        with _running_queries(writers) as queries:
            # The first iteration finishes any partition released before the previous run stopped.
            for _ in chain([()], steps):
                for query in queries:
                    query.processAllAvailable()
        return queries

    def run(self, *writers: DataStreamWriter) -> list[StreamingQuery]:
        """Run streaming queries on this feed concurrently. If one fails, all are stopped."""
        if self.replays:
            return self._play_back(writers)
        trigger_args = (
            {"processingTime": self.every} if self.every else {"availableNow": True}
        )
        with _running_queries(
            [writer.trigger(**trigger_args) for writer in writers]
        ) as queries:
            running = queries
            while running:
                running = [query for query in running if not query.awaitTermination(1)]
        return queries


def _is_partitioned_by(
    spark: SparkSession, folder: str, columns: Sequence[str]
) -> bool:
    visible = (
        name for name in storage.list_child_names(spark, folder) if name[0] not in "._"
    )
    return next(visible, "").startswith(tuple(f"{column}=" for column in columns))


def parquet_feed(
    spark: SparkSession,
    path: str,
    schema: StructType,
    *,
    files_per_delivery: int | None = None,
    bytes_per_delivery: int | None = None,
    every: str | None = None,
) -> Feed:
    """Create a feed of the ``schema`` columns from the Parquet files at or below ``path``.

    Files are read oldest first. A micro-batch includes all available files unless either
    ``files_per_delivery`` or ``bytes_per_delivery`` is set.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", ANY_AGE)
    if files_per_delivery is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_delivery)
    if bytes_per_delivery is not None:
        reader = reader.option("maxBytesPerTrigger", bytes_per_delivery)
    if storage.is_file(spark, path):
        # The file source only accepts directories and globs, so match a single file with a glob.
        folder, slash, name = path.rpartition("/")
        path = f"{folder}{slash}{{{name}}}"
    elif not _is_partitioned_by(spark, path, schema.names):
        reader = reader.option("recursiveFileLookup", True)
    return Feed(reader.parquet(path).select(*schema.names), every)


def file_feed(
    spark: SparkSession, path: str, table: str = "tweets", **pace: Any
) -> Feed:
    """Create a `parquet_feed` with the declared schema of ``table``."""
    return parquet_feed(spark, path, StructType.fromDDL(SCHEMAS[table]), **pace)


def get_max_delivery_bytes(spark: SparkSession) -> int:
    """Return the micro-batch input limit: `BYTES_PER_PARTITION` for each shuffle partition."""
    return int(spark.conf.get("spark.sql.shuffle.partitions")) * BYTES_PER_PARTITION


def table_feed(
    spark: SparkSession, folder: str, table: str = "tweets", readers: int | None = None
) -> Feed:
    """Stream a table from ``folder`` in place, in micro-batches sized for the session.

    If a job reads with only a few tasks, pass their number as ``readers`` to cap the micro-batch
    size accordingly. A file is never split across micro-batches.
    """
    max_bytes = get_max_delivery_bytes(spark)
    if readers is not None:
        max_bytes = min(max_bytes, readers * BYTES_PER_PARTITION)
    return file_feed(
        spark, table_path(folder, table), table, bytes_per_delivery=max_bytes
    )


def counter_feed(
    spark: SparkSession, batch_size: int, every: str | None = None
) -> Feed:
    """Create an unbounded feed of ``seq`` values from 1, with exactly one batch per micro-batch.

    Without ``every``, each run of a job processes the next batch and returns.
    """
    rate_df = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", batch_size)
        .load()
    )
    return Feed(rate_df.select((col("value") + 1).alias("seq")), every)


def _compute_range_bounds(
    log_df: DataFrame, position: Column, parts: int, at_least: int
) -> list[int]:
    """Return the inclusive upper bounds of about ``parts`` ranges with similar row counts."""
    quantiles = [part / parts for part in range(1, parts + 1)]
    bounds = set(
        log_df.agg(percentile_approx(position, quantiles, 100 * parts)).first()[0] or []
    )
    # A heavily duplicated position can span several quantiles, leaving too few distinct bounds.
    while 0 < len(bounds) < at_least:
        (extra_bound,) = (
            log_df.filter(~position.isin(bounds)).agg(F.min(position)).first()
        )
        if extra_bound is None:
            break
        bounds.add(extra_bound)
    return sorted(bounds)


def _range_index(position: Column, bounds: Sequence[int], offset: int = 0) -> Column:
    if len(bounds) <= 1:
        return lit(offset)
    mid = len(bounds) // 2
    lower = _range_index(position, bounds[:mid], offset)
    upper = _range_index(position, bounds[mid:], offset + mid)
    return when(position <= bounds[mid - 1], lower).otherwise(upper)


def replay(
    log_df: DataFrame,
    folder: str,
    order: str = "seq",
    *,
    bytes_per_delivery: int | None = None,
    at_least: int = 1,
) -> Feed:
    """Replay a stored log as a feed ordered by ``order``, a non-null integer or timestamp column.

    Files have no ordering guarantee, so the log is copied once to ``folder``, without a shuffle,
    partitioned into ranges of about ``bytes_per_delivery``. ``at_least`` is the minimum number of
    ranges, provided the log has enough distinct positions. Each range is one micro-batch. To
    resume a job, replay the same folder.
    """
    if at_least < 1:
        raise ValueError(f"a replay needs at least one delivery, not {at_least}")
    spark = log_df.sparkSession
    folder = JobOutput(
        spark, folder, "replay", order=order, columns=log_df.columns
    ).path
    if not storage.exists(spark, f"{folder}/waiting"):
        is_timestamp = isinstance(log_df.schema[order].dataType, TimestampNTZType)
        position = unix_micros(ntz_to_timestamp(order)) if is_timestamp else col(order)
        if (log_bytes := estimated_bytes(log_df)) > KNOWN_BYTES:
            raise ValueError(
                "the size of the log is unknown; store it before replaying it"
            )
        num_parts = math.ceil(
            log_bytes / (bytes_per_delivery or get_max_delivery_bytes(spark))
        )
        bounds = _compute_range_bounds(
            log_df, position, max(num_parts, at_least), at_least
        )
        staging = storage.ManagedFolder(spark, folder, "_copy")
        partitioned_df = log_df.withColumn("part", _range_index(position, bounds))
        partitioned_df.write.partitionBy("part").parquet(staging.path)
        storage.make_folder(spark, f"{folder}/inbox")
        staging.move(f"{folder}/waiting")
    return Feed(
        spark.readStream.schema(log_df.schema).parquet(f"{folder}/inbox/*"),
        replays=(folder,),
    )


def ordered_table_feed(
    spark: SparkSession,
    folder: str,
    order: str,
    table: str = "tweets",
    columns: Sequence[str] = ("*",),
) -> Feed:
    """Create a single-run `replay` of a table in ``folder``, optionally selecting ``columns``."""
    log_df = read_table(spark, folder, table).select(*columns)
    return replay(log_df, storage.scratch_folder(spark, "replay"), order)
