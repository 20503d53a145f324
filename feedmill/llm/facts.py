"""Join annotations to documents while shuffling as little document text as possible."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    octet_length,
    struct,
    to_json,
    xxhash64,
    zeroifnull,
)

from feedmill.llm.corpus import temp_column_name
from feedmill.llm.sieve import BloomFilter
from feedmill.storage import materialize_measured

BROADCAST_SETTING = "feedmill.llm.broadcastBytes"
BROADCAST_BYTES = 32 * 2**20


def join_annotations(
    docs: DataFrame,
    annotations: DataFrame,
    how: str,
    name: str | None = None,
    /,
    **keys: Column,
) -> DataFrame:
    """Join wide ``docs`` to a narrow ``annotations`` table with a left, inner, semi or anti join.

    ``keys`` maps annotation columns to expressions on the documents; matching is null-safe. The
    annotations are added as a single struct column ``name``. They are materialized and measured
    first, and no more than the session's ``feedmill.llm.broadcastBytes`` is broadcast. This
    threshold is higher than Spark's because shuffling text is costly. It only affects the plan:

    - annotations within the threshold are broadcast, so no text is shuffled;
    - for larger tables a `BloomFilter` is broadcast, and only possible matches are shuffled;
    - if the threshold allows less than one bit per annotation, all documents are shuffled.
    """
    if how not in ("left", "inner", "semi", "anti"):
        raise ValueError(f"the join must be left, inner, semi or anti, not {how!r}")
    size_bytes = zeroifnull(F.sum(octet_length(to_json(struct("*")))))
    materialized, metrics = materialize_measured(
        annotations, "facts", size=size_bytes, count=count("*")
    )
    name, key_col = name or temp_column_name(), temp_column_name()
    lookup_table = materialized.select(struct("*").alias(name))
    keyed_docs = docs.withColumn(
        key_col, struct(*(column.alias(key) for key, column in keys.items()))
    )
    join_conditions = [col(key_col)[key].eqNullSafe(col(name)[key]) for key in keys]

    def join_with_hint(df: DataFrame, strategy: str) -> DataFrame:
        return df.join(lookup_table.hint(strategy), join_conditions, how).drop(key_col)

    threshold = int(docs.sparkSession.conf.get(BROADCAST_SETTING, str(BROADCAST_BYTES)))
    if metrics["size"] <= threshold:
        return join_with_hint(keyed_docs, "broadcast")
    # Without a hint, Spark might broadcast the annotations based on their compressed size.
    if not (bloom_filter := BloomFilter.within(threshold, metrics["count"])):
        return join_with_hint(keyed_docs, "merge")

    # Equal join keys only produce equal hashes if they have the same type.
    key_schema = (
        keyed_docs.select(f"{key_col}.*").union(materialized.select(*keys)).schema
    )

    def hash_keys(struct_col: str) -> Column:
        return xxhash64(
            *(col(struct_col)[key.name].cast(key.dataType) for key in key_schema)
        )

    candidates, unmatched = bloom_filter.split(
        keyed_docs, hash_keys(key_col), lookup_table, hash_keys(name)
    )
    joined = join_with_hint(candidates, "merge")
    unmatched = unmatched.drop(key_col)
    if how == "left":
        return joined.union(unmatched.withColumn(name, lit(None)))
    return joined.union(unmatched) if how == "anti" else joined
