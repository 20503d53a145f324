"""Pack document pieces into as few training sequences as possible.

Pieces are sorted by length and assigned round-robin to bounded-size shards, so every shard has
a similar length distribution. Each shard is optimized with `feedmill.llm.grouping_ga` on several
islands, one Spark group per island. Between epochs, a shuffle migrates each island's best packing
to the next island in a ring. The search uses only lengths and bin indices, never text or token ids.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    explode,
    first,
    inline,
    lit,
    monotonically_increasing_id,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from feedmill.llm.corpus import temp_column_name
from feedmill.llm.grouping_ga import Island
from feedmill.operators.running import number_rows
from feedmill.storage import materialize, materialize_measured

ISLAND_SCHEMA = "shard long, island int, lengths array<int>, packing array<int>, rank int, cost array<long>"


@dataclass(frozen=True)
class SearchConfig:
    """Genetic search parameters. These alone determine the work per piece and memory per task."""

    shard_pieces: int = 8192
    islands: int = 3
    epochs: int = 3
    population: int = 4
    births: int = 30
    seed: int = 0

    def __post_init__(self):
        if min(self.shard_pieces, self.islands, self.epochs, self.population) < 1:
            raise ValueError(f"the sizes of a search must be positive: {self}")


def _run_epoch(
    islands: DataFrame, capacity: int, config: SearchConfig, epoch: int, num_tasks: int
) -> DataFrame:
    """Evolve each island's population (one packing per row), initializing it first if empty."""

    def evolve_island(group: pa.Table) -> pa.Table:
        shard_id = group["shard"][0].as_py()
        island_id = group["island"][0].as_py()
        lengths = group["lengths"][0].values.to_numpy()
        rng = np.random.default_rng([config.seed, shard_id, island_id, epoch])
        island = Island(lengths.astype(np.int64), capacity, rng)
        population = [
            packing.values.to_numpy() for packing in group["packing"].drop_null()
        ]
        # Sort so that task retries are deterministic regardless of input row order.
        population.sort(key=np.ndarray.tobytes)
        survivors = island.evolve(
            population or island.first_generation(config.population),
            config.population,
            config.births,
        )
        return pa.table(
            {
                "shard": [shard_id] * len(survivors),
                "island": np.full(len(survivors), island_id, np.int32),
                "lengths": [lengths] * len(survivors),
                "packing": [packing.astype(np.int32) for packing in survivors],
                "rank": np.arange(len(survivors), dtype=np.int32),
                "cost": [island.cost(packing) for packing in survivors],
            }
        )

    # Islands are small but CPU-heavy, so the partition count must not be derived from data size.
    groups = islands.repartition(num_tasks, "shard", "island").groupBy(
        "shard", "island"
    )
    return groups.applyInArrow(evolve_island, ISLAND_SCHEMA)


def migrate(islands: DataFrame, num_islands: int) -> DataFrame:
    """Copy each island's best packing to the next island in a ring of ``num_islands``."""
    source = col("island")
    targets = when(
        col("rank") == 0, array(source, (source + 1) % num_islands)
    ).otherwise(array(source))
    return islands.withColumn("island", explode(targets))


def _compute_placements(
    items: DataFrame, num_items: int, capacity: int, config: SearchConfig
) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each ``item`` based on its ``length``."""
    num_shards = max(1, math.ceil(num_items / config.shard_pieces))
    num_partitions = int(items.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    shards = materialize(
        number_rows(items, ["length", "item"], "number")
        .groupBy((col("number") % num_shards).alias("shard"))
        .agg(sort_array(collect_list(struct("length", "item"))).alias("members")),
        "shards",
    )
    islands = shards.select(
        "shard",
        explode(sequence(lit(0), lit(config.islands - 1))).alias("island"),
        col("members.length").alias("lengths"),
        lit(None).cast("array<int>").alias("packing"),
    )
    num_tasks = min(num_partitions, num_shards * config.islands)
    for epoch in range(config.epochs):
        migrated = migrate(islands, config.islands) if epoch else islands
        islands = _run_epoch(migrated, capacity, config, epoch, num_tasks)
    best_packing = F.min(struct("cost", "packing"))["packing"].alias("packing")
    best_per_shard = islands.filter(col("rank") == 0).groupBy("shard").agg(best_packing)
    assignments = shards.join(best_per_shard, "shard").select(
        "shard", inline(arrays_zip("members", "packing"))
    )
    bin_window = Window.partitionBy("shard", "packing").orderBy(desc("length"), "item")
    return assignments.select("shard", "packing", "members.*").select(
        "item",
        first("item").over(bin_window).alias("sequence_id"),
        (F.sum("length").over(bin_window) - col("length")).alias("offset"),
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, config: SearchConfig | None = None
) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset`` so that no sequence exceeds ``capacity``.

    Only ``length`` is read. It must be between 1 and ``capacity``, as produced by
    `feedmill.llm.byte_bpe.tokenize_and_split`. Other columns are unconstrained, duplicate rows
    get separate placements, and pieces of equal length are interchangeable. The pieces in a
    sequence are contiguous from offset 0, and empty input yields empty output. No shard uses
    more sequences than best-fit decreasing would.
    """
    item_col = temp_column_name()
    placement_col = temp_column_name()
    length = col("length")
    materialized, metrics = materialize_measured(
        pieces.withColumn(item_col, monotonically_increasing_id()),
        "pieces",
        short=count_if(length < capacity),
        unfit=count_if(~zeroifnull(length).between(1, capacity)),
    )
    if metrics["unfit"]:
        raise ValueError(
            f"{metrics['unfit']} pieces are not from 1 to {capacity} ids long"
        )
    short_pieces = materialized.filter(length < capacity)
    full_pieces = materialized.filter(length == capacity)
    items = short_pieces.select(
        col(item_col).alias("item"), length.cast("int").alias("length")
    )
    placements = _compute_placements(
        items, metrics["short"], capacity, config or SearchConfig()
    )
    packed = short_pieces.join(
        placements.select(
            col("item").alias(item_col), struct("*").alias(placement_col)
        ),
        item_col,
    )
    packed = packed.withColumns(
        {name: col(placement_col)[name] for name in ("sequence_id", "offset")}
    )
    singletons = full_pieces.withColumns(
        {"sequence_id": col(item_col), "offset": lit(0).cast("long")}
    )
    return packed.drop(placement_col).unionByName(singletons).drop(item_col)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``ids`` of packed pieces into one row per sequence, with its ``doc_ids``."""
    sorted_pieces = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "parts"
    )
    return (
        packed.groupBy("sequence_id")
        .agg(sorted_pieces)
        .select(
            "sequence_id",
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
            aggregate("parts.ids", lit(b""), lambda acc, ids: concat(acc, ids)).alias(
                "ids"
            ),
        )
    )
