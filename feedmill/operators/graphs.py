"""Iterative graph algorithms implemented as joins and aggregations.

Sums are partially aggregated before every shuffle and joins use `SkewAwareLookup`, so nodes may
have any degree. Edges are partitioned once per join key, after which only scores and partial sums
are shuffled between executors. Results are checkpointed every few iterations to limit
recomputation when an executor is lost.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from feedmill.operators.joins import SkewAwareLookup, lookup
from feedmill.storage import materialize, materialize_measured

JOINS_PER_CHECKPOINT = 4

# Scales the number of tasks and output files down with the edge count as the graph shrinks.
EDGES_PER_TASK = 100_000


def pagerank(members: DataFrame, iterations: int, damping: float = 0.85) -> DataFrame:
    """Compute PageRank over items, with edges weighted by co-occurrence count.

    ``members`` comes from `feedmill.operators.cooccurrence.explode_distinct_sets`. Item pairs are
    never generated: contributions are summed per set, and each item receives the total minus its
    own contribution. This gives the same result in time linear in the size of the sets.
    """
    weight = col("weight")
    num_neighbours = col("set_size") - 1
    nodes, metrics = materialize_measured(
        members.groupBy("item").agg(
            F.sum(weight * num_neighbours).alias("strength"),
            F.sum(when(num_neighbours > 0, weight)).alias("rows"),
        ),
        "nodes",
        count=count("*"),
        isolated=count_if(col("strength") == 0),
    )
    num_nodes = max(metrics["count"], 1)

    # Isolated nodes all have the same score, which is redistributed evenly across all nodes.
    base_score = 1 / num_nodes
    scores = nodes.filter(col("strength") > 0).withColumn("score", lit(base_score))
    contribution = col("score") / col("strength")
    edges = members.filter(num_neighbours > 0).select("item", "set_id", "weight")
    with (
        SkewAwareLookup(edges.drop("weight"), ["item"]).pinned() as by_item,
        SkewAwareLookup(edges, ["set_id"]).pinned() as by_set,
    ):
        for iteration in range(1, iterations + 1):
            base_score = (
                1 - damping + damping * metrics["isolated"] * base_score
            ) / num_nodes
            set_totals = (
                by_item.join(scores, "inner")
                .groupBy("set_id")
                .agg(F.sum(contribution).alias("pot"))
            )
            inflows = by_set.join(set_totals, "inner").select(
                "item", (weight * col("pot")).alias("flow")
            )
            self_corrections = scores.select(
                "item", "strength", "rows", (-col("rows") * contribution).alias("flow")
            )
            scores = (
                self_corrections.unionByName(inflows, allowMissingColumns=True)
                .groupBy("item")
                .agg(
                    *(F.max(name).alias(name) for name in ("strength", "rows")),
                    (base_score + damping * F.sum("flow")).alias("score"),
                )
            )
            if (2 * iteration) % JOINS_PER_CHECKPOINT == 0 or iteration == iterations:
                scores = materialize(scores, "ranks")
    isolated = nodes.filter(col("strength") == 0).withColumn("score", lit(base_score))
    return scores.unionByName(isolated).drop("strength", "rows")


def _materialize_and_normalize(scores: DataFrame) -> DataFrame:
    materialized, metrics = materialize_measured(scores, "scores", total=F.sum("score"))
    return materialized.withColumn("score", col("score") / (metrics["total"] or 1.0))


def hubs_and_authorities(
    edges: DataFrame, hub_col: str, authority_col: str, iterations: int
) -> tuple[DataFrame, DataFrame]:
    """Compute Kleinberg's HITS scores for a bipartite graph, with each side summing to 1.

    Normalization commutes with the sums, so it is only applied when scores are materialized.
    """
    if iterations < 1:
        raise ValueError(f"at least one iteration is needed, not {iterations}")
    edges = materialize(edges.select(hub_col, authority_col).distinct(), "links")
    hubs = materialize(
        edges.select(hub_col).distinct().withColumn("score", lit(1.0)), "nodes"
    )
    total = F.sum("score").alias("score")
    with (
        SkewAwareLookup(edges, [hub_col]).pinned() as by_hub,
        SkewAwareLookup(edges, [authority_col]).pinned() as by_authority,
    ):
        for iteration in range(1, iterations + 1):
            authorities = by_hub.join(hubs, "inner").groupBy(authority_col).agg(total)
            if (2 * iteration) % JOINS_PER_CHECKPOINT == 0 or iteration == iterations:
                authorities = _materialize_and_normalize(authorities)
            hubs = by_authority.join(authorities, "inner").groupBy(hub_col).agg(total)
        return _materialize_and_normalize(hubs), authorities


def _materialize_edges(
    edges: DataFrame, src_col: str, dst_col: str, num_partitions: int | None = None
) -> tuple[DataFrame, int]:
    canonical_edges = edges.filter(col(src_col) != col(dst_col)).select(
        least(src_col, dst_col).alias("low"), greatest(src_col, dst_col).alias("high")
    )
    canonical_edges = (
        canonical_edges.distinct().coalesce(num_partitions)
        if num_partitions
        else canonical_edges.distinct()
    )
    materialized, metrics = materialize_measured(
        canonical_edges, "edges", count=count("*")
    )
    return materialized, metrics["count"]


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    """Map each node to whichever of itself and its neighbours has the lowest seeded hash."""

    def random_sort_key(endpoint: str) -> Column:
        return struct(
            xxhash64(lit(seed), endpoint).alias("lot"), col(endpoint).alias("name")
        )

    candidates = edges.select(
        explode(array("low", "high")).alias("node"),
        least(random_sort_key("low"), random_sort_key("high")).alias("first"),
    )
    return candidates.groupBy("node").agg(F.min("first")["name"].alias("leader"))


def connected_components(edges: DataFrame, src_col: str, dst_col: str) -> DataFrame:
    """Label each non-isolated ``node`` with its component's representative node (``leader``).

    Each iteration merges every node into a randomly chosen neighbour, removing a constant
    fraction of the nodes, so even a long chain converges in a logarithmic number of iterations
    (randomised contraction; Bögeholz, Brand and Todor, 2020).
    """
    edges, num_edges = _materialize_edges(edges, src_col, dst_col)
    mappings = []
    while num_edges:
        num_partitions = math.ceil(num_edges / EDGES_PER_TASK)
        mapping = materialize(
            _choose_representatives(edges, seed=len(mappings)).coalesce(num_partitions),
            "leaders",
        )
        mappings.append(mapping)
        for endpoint in ("low", "high"):
            edges = lookup(
                edges,
                mapping.toDF(endpoint, f"{endpoint}_leader"),
                endpoint,
                costly=endpoint == "high",
            )
        edges, num_edges = _materialize_edges(
            edges, "low_leader", "high_leader", num_partitions
        )

    components = mappings.pop() if mappings else edges.toDF("node", "leader")
    for mapping in reversed(mappings):
        joined = SkewAwareLookup(mapping, ["leader"], like=mapping).join(
            components.toDF("leader", "last")
        )
        components = joined.select("node", coalesce("last", "leader").alias("leader"))
    return components
