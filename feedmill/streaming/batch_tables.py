"""Tables of per-batch results. Partial counts are summed when a batch spans micro-batches."""

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from feedmill.operators.counting import merge_count_maps
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer


def counts_table(spark: SparkSession, path: str, key: str) -> MergeTable:
    """Return a table with one ``count`` per batch and value of the string column ``key``."""
    schema = f"batch_id bigint, {key} string, count bigint"
    sum_counts = make_agg_reducer("batch_id", key, count=F.sum)
    return MergeTable(spark, path, schema, sum_counts, ordered_by="batch_id")


def maps_table(
    spark: SparkSession, path: str, name: str, per_partition: bool = False
) -> MergeTable:
    """Return a table with one count map called ``name`` per batch, or per batch and partition."""
    key_types = {
        "batch_id": "bigint",
        **({"partition_idx": "int"} if per_partition else {}),
    }
    column_types = {**key_types, name: "map<string,bigint>"}
    return MergeTable(
        spark,
        path,
        ", ".join(
            f"{column} {data_type}" for column, data_type in column_types.items()
        ),
        lambda df: merge_count_maps(df, list(key_types), name),
        ordered_by="batch_id",
    )
