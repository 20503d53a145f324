"""Co-occurrence counts for items in the same row, such as the hashtags of a tweet."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    zeroifnull,
)

from feedmill.operators.joins import lookup
from feedmill.storage import materialize

# Sets up to this size produce only a few pairs per item.
SMALL_SET_SIZE = 8

# After pruning, large sets are split into chunks of this size to spread pairing across tasks.
PAIR_CHUNK_SIZE = 32


def explode_distinct_sets(df: DataFrame, items: Column) -> DataFrame:
    """Materialize a ``(set_id, set_size, weight, item)`` row for each item of each distinct set.

    ``items`` must be an array without duplicates. Identical sets are deduplicated, with their
    row count as the weight, so duplicates add no downstream work.
    """
    sets = df.groupBy(sort_array(items).alias("items")).agg(count("*").alias("weight"))
    sets_with_ids = sets.withColumns(
        {"set_id": monotonically_increasing_id(), "set_size": F.size("items")}
    )
    members = sets_with_ids.select(
        "set_id", "set_size", "weight", explode("items").alias("item")
    )
    return materialize(members, "members")


def _build_pair_chunks(sets: DataFrame, at_least: int, partners: int) -> DataFrame:
    """Split sets into chunks whose first ``width`` ``items`` are to be paired with all later ones.

    Items that remain after pruning form weighted chunks. An extra chunk, with a negative start
    and zero weight, only generates candidate pairs for a large set's rarest items.
    """
    is_large = col("set_size") > SMALL_SET_SIZE
    weight = col("weight")
    start = col("start")
    retained_items = F.filter(
        "items", lambda item: ~is_large | (item["longest"]["set_id"] != col("set_id"))
    )
    first_offset = when(is_large & (weight >= at_least), -PAIR_CHUNK_SIZE).otherwise(0)
    size, is_weighted = F.size("playing"), start >= 0
    chunk_cols = {
        "items": when(is_weighted, F.slice("playing", start + 1, size)).otherwise(
            col("items")
        ),
        "width": when(is_weighted, PAIR_CHUNK_SIZE).otherwise(partners + 1),
        "weight": when(is_weighted, weight).otherwise(0),
    }
    return (
        sets.withColumn("playing", retained_items)
        .withColumn(
            "start", explode(sequence(first_offset, size, lit(PAIR_CHUNK_SIZE)))
        )
        .withColumns(chunk_cols)
        .repartition("set_id", "start")
        .select(*chunk_cols)
    )


def find_frequent_pairs(members: DataFrame, at_least: int, partners: int) -> DataFrame:
    """Return ``(item, other)`` pairs with exact intersection and union row counts.

    The counts are in ``together`` and ``either``. A pair with a support of ``at_least`` rows or
    more is returned once if it occurs in multiple distinct sets or includes one of its set's
    ``partners + 1`` rarest items. The items of an omitted pair are less similar to each other
    than to those rarest items, so the result preserves each item's ``partners`` nearest
    neighbours and the connected components at any similarity threshold.

    To avoid generating all pairs of a large set, items are pruned from it if it is their largest
    set. A pair that occurs in multiple sets is still generated from a smaller one, and one lookup
    per pair then adds the skipped set's weight.
    """
    item_stats = members.groupBy("item").agg(
        F.sum("weight").alias("count"),
        F.max(struct("set_size", "set_id")).alias("longest"),
    )
    frequent_items = item_stats.filter(col("count") >= at_least)
    sets = (
        lookup(members.filter(col("set_size") > 1), frequent_items, "item", how="inner")
        .groupBy("set_id", "set_size", "weight")
        .agg(
            sort_array(collect_list(struct("count", "item", "longest"))).alias("items")
        )
    )
    left, right = col("left"), col("right")
    pairs = (
        _build_pair_chunks(sets, at_least, partners)
        .select(
            "*", posexplode(F.slice("items", 1, col("width"))).alias("place", "left")
        )
        .withColumn(
            "right", explode(F.slice("items", col("place") + 2, F.size("items")))
        )
        .groupBy(left, right)
        .agg(F.sum("weight").alias("counted"))
    )

    # Only the smaller of the two items' largest sets can contain both and have been skipped.
    skipped_set_keys = {
        "set_id": least(left["longest"], right["longest"])["set_id"],
        "item": when(left["longest"] < right["longest"], right["item"]).otherwise(
            left["item"]
        ),
    }
    large_set_members = members.filter(col("set_size") > SMALL_SET_SIZE)
    support = col("counted") + zeroifnull("weight")
    return (
        pairs.withColumns(skipped_set_keys)
        .join(large_set_members, list(skipped_set_keys), "left")
        .filter(support >= at_least)
        .select(
            left["item"].alias("item"),
            right["item"].alias("other"),
            support.alias("together"),
            (left["count"] + right["count"] - support).alias("either"),
        )
    )
