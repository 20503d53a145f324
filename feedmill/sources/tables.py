"""Schemas and readers for a feed's tables."""

from pyspark.sql import DataFrame, SparkSession

# The five fields of a tweet, in the order in which sources send them.
TWEET_FIELDS = ("id", "text", "actor", "location", "date")

SCHEMAS = {
    "tweets": (
        "seq bigint, source_id bigint, id string, text string, actor string, location string, "
        "date string, received_at timestamp_ntz"
    ),
    "feed_lines": "line_id bigint, source_id bigint, line string",
    "actors": "actor_idx bigint, actor string, location string, activity bigint",
    "subjects": "subject_idx bigint, subject string",
    "interests": "actor_idx bigint, subject_idx bigint, weight int",
    "sentences": "line_no bigint, line string",
    "drafts": (
        "draft_id bigint, source_id bigint, actor_idx bigint, line_no bigint, "
        "subject_idx bigint, epoch_ms bigint"
    ),
    "draws": "draw_id bigint, u_actor double, u_sentence double, u_subject double",
    "tallies": (
        "report_id bigint, batch_id bigint, task_idx int, "
        "counts array<struct<hashtag: string, count: int>>"
    ),
    "stored_totals": "hashtag string, total bigint, updated_at timestamp_ntz",
    "watchlists": "list_name string, actor string",
}


def table_path(folder: str, name: str) -> str:
    """Return the path of table ``name`` in ``folder``, either a Parquet file or a directory."""
    return f"{str(folder).rstrip('/')}/{name}.parquet"


def read_with_schema(spark: SparkSession, path: str, name: str) -> DataFrame:
    """Read ``path`` with the declared schema of the table ``name``."""
    return spark.read.schema(SCHEMAS[name]).parquet(path)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table from a folder of tables."""
    return read_with_schema(spark, table_path(folder, name), name)


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read several tables from a folder of tables."""
    return [read_table(spark, folder, name) for name in names]
