"""Audience segmentation by k-means clustering of actors' L2-normalized subject vectors."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    desc,
    from_json,
    greatest,
    lit,
    sort_array,
    sqrt,
    struct,
    to_json,
    transform,
)
from pyspark.sql.types import StructType

from feedmill.operators.joins import lookup
from feedmill.operators.running import number_rows
from feedmill.storage import materialize, materialize_measured

MAX_ITERATIONS = 50
CENTRE_TOLERANCE = 0.005

# Spark's k-means stores dense centroids, so subjects are assigned round-robin, most used first, to
# this many dimensions. Reported means and distances are computed in the full subject space.
CLUSTERING_DIMENSIONS = 1024


def _array_sum(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x)


def _sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse vector column via JSON, since Spark has no function to construct one."""
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    vector = struct(*(value.alias(name) for name, value in fields.items()))
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(vector.alias("vector"))), schema)["vector"]


def _build_feature_vectors(profiles: DataFrame, min_uses: int) -> DataFrame:
    totals = profiles.groupBy("subject").agg(F.sum("count").alias("total"))
    ranked = number_rows(totals, [desc("total"), "subject"], "place")
    feature_indices = ranked.select(
        "subject", (col("place") % CLUSTERING_DIMENSIONS).cast("int").alias("axis")
    )
    entries = sort_array(collect_list(struct("axis", "count"))).alias("entries")
    # Divide by total uses first so that actors with equal proportions get identical vectors.
    shares = transform("entries.count", lambda count: count / col("uses"))
    normalized = transform("shares", lambda share: share / col("length"))
    return (
        lookup(profiles, materialize(feature_indices, "axes"), "subject", how="inner")
        .groupBy("actor", "axis")
        .agg(F.sum("count").alias("count"))
        .groupBy("actor")
        .agg(F.sum("count").alias("uses"), entries)
        .filter(col("uses") >= min_uses)
        .withColumn("shares", shares)
        .withColumn(
            "length", sqrt(_array_sum(transform("shares", lambda share: share * share)))
        )
        .withColumn(
            "features",
            _sparse_vector(CLUSTERING_DIMENSIONS, col("entries.axis"), normalized),
        )
        .select("actor", "uses", "features")
    )


def _assign_clusters(
    profiles: DataFrame, num_clusters: int, min_uses: int, seed: int
) -> DataFrame:
    """Return active actors with their ``uses``, ``cluster`` and vector L2 norm (``length``)."""
    vectors, metrics = materialize_measured(
        _build_feature_vectors(profiles, min_uses), "vectors", count=F.count("*")
    )
    if metrics["count"] and num_clusters > 1:
        kmeans = KMeans(
            k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS, tol=CENTRE_TOLERANCE
        )
        # Spark's block solver fails when there are fewer distinct vectors than clusters.
        model = kmeans.setSolver("row").setPredictionCol("cluster").fit(vectors)
        members = model.transform(vectors)
    else:
        members = vectors.withColumn("cluster", lit(0))
    norms = profiles.groupBy("actor").agg(
        sqrt(F.sum(F.pow("count", 2))).alias("length")
    )
    return materialize(members.drop("features").join(norms, "actor"), "clusters")


def find_audiences(
    profiles: DataFrame, num_clusters: int, min_uses: int, seed: int
) -> tuple[DataFrame, DataFrame]:
    """Cluster actors with at least ``min_uses`` uses and return the members and centroids.

    Each member has a ``cluster`` and a squared ``distance`` to its centroid. Each centroid has one
    row per ``subject`` used by its members, with the cluster ``size`` and the ``mean`` coordinate.
    """
    members = _assign_clusters(profiles, num_clusters, min_uses, seed)
    normalized_count = col("count") / col("length")
    coordinates = lookup(profiles, members, "actor", how="inner")

    # Both broadcast tables have one row per cluster.
    sizes = members.groupBy("cluster").agg(F.count("*").alias("size"))
    sums = coordinates.groupBy("cluster", "subject").agg(
        F.sum(normalized_count).alias("sum")
    )
    mean = (col("sum") / col("size")).alias("mean")
    centroids = sums.join(broadcast(sizes), "cluster").select(
        "cluster", "size", "subject", mean
    )
    centroids = materialize(centroids, "means")
    squared_norms = centroids.groupBy("cluster").agg(
        F.sum(F.pow("mean", 2)).alias("square")
    )

    distance = greatest(1 - 2 * col("product") + col("square"), lit(0.0))
    dot_products = (
        lookup(coordinates, centroids, "cluster", "subject", how="inner", costly=True)
        .groupBy("actor", "uses", "cluster")
        .agg(F.sum(normalized_count * col("mean")).alias("product"))
        .join(broadcast(squared_norms), "cluster")
    )
    return (
        dot_products.select("actor", "uses", "cluster", distance.alias("distance")),
        centroids,
    )
