"""Approximate nearest-neighbour search over sets, in time linear in the number of sets.

Sorting sets by a few MinHash values puts similar ones next to each other (the idea behind LSH
Forest; Bawa, Condie and Ganesan, 2005). Each of several such sort orders is split into fixed-size
blocks, and sets are compared only within their block. Unlike hash buckets, blocks don't grow when
many sets are similar. Every set, regardless of size, is searched by a MinHash signature over all of
its items, and exact similarity is then computed for its top candidates.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    struct,
    xxhash64,
    zeroifnull,
)

from feedmill.operators.joins import lookup
from feedmill.operators.ranking import top_n
from feedmill.shipping import register_pickle_by_value
from feedmill.storage import materialize

register_pickle_by_value(__name__)

BLOCK_SIZE = 100
HASHES_PER_ORDER = 4
SIGNATURE_SIZE = 96
CANDIDATES = 4


def _best_matches_in_block(block: pa.RecordBatch) -> pa.RecordBatch:
    signatures = block.column("signature").flatten().to_numpy().reshape(len(block), -1)
    similarity = (signatures[:, None] == signatures).mean(axis=2, dtype=np.float32)
    np.fill_diagonal(similarity, 0)

    owners = block.column("owner")
    estimate = similarity.max(axis=1)
    best_matches = {
        "owner": owners,
        "neighbour": owners.take(similarity.argmax(axis=1)),
    }
    return pa.record_batch({**best_matches, "estimate": estimate}).filter(estimate > 0)


def _best_matches_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        boundaries = np.flatnonzero(np.diff(batch.column("order").to_numpy())) + 1
        for start, end in zip([0, *boundaries], [*boundaries, len(batch)], strict=True):
            for offset in range(start, end, BLOCK_SIZE):
                yield _best_matches_in_block(
                    batch.slice(offset, min(BLOCK_SIZE, end - offset))
                )


def _find_candidate_neighbours(sets: DataFrame, num_orders: int) -> DataFrame:
    def select_min_hash(index: int) -> Column:
        position = pmod(F.hash("order", lit(index)), lit(SIGNATURE_SIZE))
        return col("signature")[position if index else col("order") % SIGNATURE_SIZE]

    hash_keys = {
        f"key_{index}": select_min_hash(index) for index in range(HASHES_PER_ORDER)
    }
    hash_keys["key_whole"] = F.hash("signature")
    sort_columns = ["order", *hash_keys, "owner"]
    owner_type = sets.schema["owner"].dataType.simpleString()
    candidates = (
        sets.withColumn("order", explode(sequence(lit(1), lit(num_orders))))
        .withColumns(hash_keys)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .drop(*hash_keys)
        .mapInArrow(
            _best_matches_in_batches,
            f"owner {owner_type}, neighbour {owner_type}, estimate float",
        )
    )
    rank_order = [desc("estimate"), "neighbour"]
    top_candidates = top_n(candidates.distinct(), CANDIDATES, rank_order, ["owner"])
    return top_candidates.select("owner", "neighbour")


def find_nearest_sets(
    rows: DataFrame, owner: str, item: str, min_size: int = 1, num_orders: int = 12
) -> DataFrame:
    """Find an approximate nearest neighbour for each owner of at least ``min_size`` distinct items.

    The result holds the set's ``size``, the ``neighbour`` and their exact Jaccard ``similarity``
    over the full sets (null and 0 if no candidate shares an item). Increasing ``num_orders`` finds
    closer neighbours at proportional cost.
    """
    pairs = rows.select(col(owner).alias("owner"), col(item).alias("item")).dropna()
    members = materialize(pairs.distinct(), "members")
    min_hash_sql = ", ".join(
        f"min(hash(code, {salt}))" for salt in range(SIGNATURE_SIZE)
    )
    signatures = (
        members.select("owner", xxhash64("item").alias("code"))
        .groupBy("owner")
        .agg(
            count("*").alias("size"), expr(f"array({min_hash_sql})").alias("signature")
        )
    )
    sets = materialize(signatures.filter(col("size") >= min_size), "sets")
    candidates = materialize(_find_candidate_neighbours(sets, num_orders), "neighbours")

    intersection_sizes = (
        lookup(members, candidates, "owner", how="inner")
        .join(members.toDF("neighbour", "item"), ["neighbour", "item"], "left_semi")
        .groupBy("owner", "neighbour")
        .agg(count("*").alias("common"))
    )
    neighbour_sizes = sets.select("owner", "size").toDF("neighbour", "other_size")
    pair_sizes = lookup(intersection_sizes, neighbour_sizes, "neighbour", costly=True)
    similarity = col("common") / (col("size") + col("other_size") - col("common"))
    best_match = F.max(
        struct(zeroifnull(similarity).alias("similarity"), "neighbour")
    ).alias("best")
    return (
        sets.join(pair_sizes, "owner", "left")
        .groupBy("owner", "size")
        .agg(best_match)
        .select(col("owner").alias(owner), "size", "best.neighbour", "best.similarity")
    )
