"""Near-duplicate detection with SimHash (Charikar 2002; Manku, Jain and Das Sarma 2007).

Two fingerprints that differ in at most ``d`` bits differ in at most ``d`` blocks. Joining on every
combination of all but ``d`` blocks therefore finds all close pairs, and each candidate's Hamming
distance is then verified. Exact duplicates share a fingerprint and are searched once.

Oversized buckets are split in the same way, using only the bits in which their members differ,
until every bucket is within the size limit. Splitting never loses a close pair, and each bucket
emits only the edges needed to connect its members rather than all pairs.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    bit_and,
    bit_or,
    col,
    collect_set,
    count,
    explode,
    lit,
    sequence,
    size,
    struct,
    transform,
)
from xxhash import xxh64_intdigest

from feedmill.llm.arrays import bounded_slices, byte_slices
from feedmill.llm.corpus import document_key, select_keyed_texts
from feedmill.llm.facts import join_annotations
from feedmill.operators.graphs import connected_components
from feedmill.operators.joins import SkewAwareLookup, lookup
from feedmill.storage import materialize, materialize_measured

BITS = 64
HASH_SEED = 42
CHUNK_BYTES = 4 * 2**20
PAIRS_PER_CHUNK = 2**21


def simhash(text: bytes, shingle: int) -> int:
    """Return the signed fingerprint of UTF-8 text: the bits set in over half of its shingle hashes.

    ASCII letters are lowercased first. A text with fewer than ``shingle`` words forms a single
    shingle, and a text with no words hashes to 0.
    """
    words = text.lower().split()
    shifted_words = (words[start:] for start in range(min(shingle, len(words))))
    shingles = map(b" ".join, zip(*shifted_words, strict=False))
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).view(np.int64).item()


def simhash_column(text: Column, shingle: int) -> Column:
    """Apply `simhash` to a non-null text column."""

    @arrow_udf("long")
    def compute_fingerprints(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in byte_slices(batch, CHUNK_BYTES):
                yield pa.array(
                    [
                        simhash(text_bytes, shingle)
                        for text_bytes in batch[chunk].to_pylist()
                    ]
                )

    return compute_fingerprints(text.cast("binary"))


def block_masks(blocks: int, distance: int) -> list[int]:
    """Return a signed bitmask for each way to omit ``distance`` of the ``blocks`` bit blocks."""
    single_block_masks = [
        sum(1 << bit for bit in range(block, BITS, blocks)) for block in range(blocks)
    ]
    masks = [
        sum(subset) for subset in combinations(single_block_masks, blocks - distance)
    ]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _refine_masks(distance: int) -> Column:
    """Split a bucket's ``varying`` bits into ``distance + 1`` blocks; return one extended mask per block."""
    single_bits = lit(block_masks(BITS, BITS - 1)).cast("array<long>")
    varying_bits = F.filter(
        single_bits, lambda bit: col("varying").bitwiseAND(bit) != 0
    )

    def extend_mask(block: Column) -> Column:
        bits = F.filter(varying_bits, lambda _, index: index % (distance + 1) == block)
        return aggregate(bits, col("mask"), lambda mask, bit: mask.bitwiseOR(bit))

    return transform(sequence(lit(0), lit(distance)), extend_mask)


def _build_candidate_buckets(
    fingerprints: DataFrame, distance: int, blocks: int, max_size: int
) -> DataFrame:
    """Build buckets of 2 to ``max_size`` ``members`` such that every close pair shares a bucket."""
    masks = lit(block_masks(blocks, distance)).cast("array<long>")
    members = fingerprints.withColumn("mask", explode(masks))
    varying_bits = (
        bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint")).alias("varying")
    )
    bucket_key = ["mask", "bits"]
    refined_masks = _refine_masks(distance).alias("finer")
    finalized = []
    while True:
        members = members.withColumn("bits", col("fingerprint").bitwiseAND(col("mask")))
        bucket_stats = members.groupBy(*bucket_key).agg(
            count("*").alias("size"), varying_bits
        )
        oversized, metrics = materialize_measured(
            bucket_stats.filter(col("size") > max_size).select(
                *bucket_key, refined_masks
            ),
            "crowded",
            count=count("*"),
        )
        if not metrics["count"]:
            break
        bucket_lookup = SkewAwareLookup(members, bucket_key, like=oversized)
        finalized.append(bucket_lookup.join(oversized, "anti"))
        to_split = bucket_lookup.join(oversized, "inner")
        members = to_split.select("fingerprint", explode("finer").alias("mask"))
        members = materialize(members.distinct(), "members")
    buckets = reduce(DataFrame.unionByName, finalized, members).groupBy(*bucket_key)
    return buckets.agg(collect_set("fingerprint").alias("members")).filter(
        size("members") > 1
    )


def _find_close_pairs(
    buckets: pa.ListArray, distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Self-join each bucket, one offset at a time, and keep pairs within Hamming ``distance``."""
    values = buckets.flatten().to_numpy()
    sizes = buckets.value_lengths().to_numpy()
    bucket_ends = np.repeat(np.cumsum(sizes), sizes)
    idx, pairs = np.arange(len(values)), []
    for offset in range(1, sizes.max()):
        idx = idx[idx + offset < bucket_ends[idx]]
        matches = idx[
            np.bitwise_count((values[idx] ^ values[idx + offset]).view(np.uint64))
            <= distance
        ]
        pairs.append([values[matches], values[matches + offset]])
    return tuple(np.concatenate(pairs, axis=1))


def _build_star_edges(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a spanning forest that links each node to the smallest in its component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while ((grandparent := parent[parent]) != parent).any():
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    non_root = parent != np.arange(len(nodes))
    return nodes[non_root], nodes[parent[non_root]]


def link_fingerprints(
    fingerprints: DataFrame, distance: int, blocks: int, bucket_size: int
) -> DataFrame:
    """Return edges (``left``, ``right``) between distinct fingerprints.

    The edges form the same connected components as the full set of close pairs.
    """

    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for buckets in (batch["members"] for batch in batches):
            sizes = buckets.value_lengths().to_numpy().astype(np.int64)
            for chunk in bounded_slices(sizes * sizes // 2, PAIRS_PER_CHUNK):
                left, right = _build_star_edges(
                    *_find_close_pairs(buckets[chunk], distance)
                )
                yield pa.record_batch({"left": left, "right": right})

    # A bucket above this size varies in more than ``distance`` bits, so splitting shrinks it.
    buckets = _build_candidate_buckets(
        fingerprints, distance, blocks, max(bucket_size, 2**distance)
    )
    return buckets.select("members").mapInArrow(build_edges, "left long, right long")


def find_near_duplicates(
    docs: DataFrame,
    shingle: int = 3,
    distance: int = 3,
    *,
    blocks: int | None = None,
    bucket_size: int = 1024,
) -> DataFrame:
    """Group documents into connected components, linking fingerprints within Hamming ``distance``.

    For each input row, returns only ``doc_id``, ``text_key``, the signed ``fingerprint``, the
    component's smallest id as ``component_id``, and ``kept``, which flags that canonical document.
    Null and empty texts have fingerprint 0, long texts are not truncated, and tied bits are 0.
    Null ids sort last, and rows with the same id and text count as one document. Empty input
    gives empty output.

    ``blocks`` and ``bucket_size`` affect only performance. With ``distance + 3`` blocks, a distance
    of 3 uses 20 join keys of about 32 bits each, which suits billions of documents.
    """
    blocks = blocks or distance + 3
    if shingle < 1 or not 0 <= distance < blocks <= BITS:
        raise ValueError(f"need shingle >= 1 and 0 <= distance < blocks <= {BITS}")
    texts = select_keyed_texts(docs)
    hashed_docs = texts.withColumn(
        "fingerprint", simhash_column(col("text"), shingle)
    ).drop("text")
    hashed_docs = materialize(hashed_docs, "fingerprints")
    sort_key = struct(col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min(sort_key).alias("first")
    )
    fingerprints = materialize(fingerprints, "distinct")

    edges = link_fingerprints(
        fingerprints.select("fingerprint"), distance, blocks, bucket_size
    )
    # A retried task may emit different edges, so materialize each task's complete output.
    labels = connected_components(materialize(edges, "links"), "left", "right")
    labels = materialize(labels.toDF("fingerprint", "label"), "labels")
    members = labels.join(fingerprints, "fingerprint")
    canonical_docs = materialize(
        members.groupBy("label").agg(F.min("first").alias("first")), "firsts"
    )
    groups = fingerprints.join(labels, "fingerprint", "anti").unionByName(
        lookup(labels, canonical_docs, "label").drop("label")
    )
    return lookup(hashed_docs, groups, "fingerprint").select(
        "doc_id",
        "text_key",
        "fingerprint",
        col("first.doc_id").alias("component_id"),
        (col("first") == sort_key).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, shingle: int = 3, distance: int = 3
) -> DataFrame:
    """Keep one document per `find_near_duplicates` group, leaving its columns unchanged."""
    duplicates = find_near_duplicates(docs, shingle, distance).filter(~col("kept"))
    join_key = document_key()
    return join_annotations(
        docs, duplicates.select(*join_key).distinct(), "anti", **join_key
    )
