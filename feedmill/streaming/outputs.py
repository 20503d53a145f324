"""Job output directories and exactly-once streaming sinks.

The streaming checkpoint is stored inside the output directory, in ``_checkpoint``, so that the two
stay in sync. Rerunning a job with the same output path resumes it.
"""

import hashlib
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from feedmill import storage


def overwrite_partitions(df: DataFrame, path: str, *partition_cols: str) -> None:
    """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "DYNAMIC")
    writer.partitionBy(*partition_cols).parquet(path)


class JobOutput:
    """An output directory reserved for one job and configuration.

    A directory with any other content is rejected: resuming with a different batch size, for
    example, would mix incompatible results.
    """

    def __init__(self, spark: SparkSession, path: str, job: str, /, **settings: Any):
        self.path = path.rstrip("/")
        self._job = job
        marker_path = f"{self.path}/_job.json"
        metadata = {"job": job, **settings}
        if storage.exists(spark, marker_path):
            if (stored_metadata := storage.read_json(spark, marker_path)) != metadata:
                raise ValueError(
                    f"{path} holds the output of {stored_metadata}, not of {metadata}"
                )
        elif any(
            not name.startswith(".")
            for name in storage.list_child_names(spark, self.path)
        ):
            raise ValueError(f"{path} is not empty and is not the output of {job}")
        else:
            storage.write_json(spark, marker_path, metadata)

    def _writer(self, df: DataFrame) -> DataStreamWriter:
        query_name = f"{self._job}-{hashlib.sha256(self.path.encode()).hexdigest()[:8]}"
        checkpoint_path = f"{self.path}/_checkpoint"
        return df.writeStream.queryName(query_name).option(
            "checkpointLocation", checkpoint_path
        )

    def append(self, df: DataFrame, *folders: str) -> DataStreamWriter:
        """Return a writer that appends ``df`` as Parquet, partitioned by columns ``folders``."""
        writer = self._writer(df).format("parquet").option("path", self.path)
        return writer.partitionBy(*folders) if folders else writer

    def each_delivery(
        self, df: DataFrame, batch_handler: Callable[[DataFrame, int], None]
    ) -> DataStreamWriter:
        """Return a writer that passes each micro-batch and its batch ID to ``batch_handler``.

        After a restart, the last batch may be replayed with the same ID. For a streaming
        aggregation, a batch contains only the updated rows.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            with storage.scratch_scope():
                batch_handler(batch_df, batch_id)

        return self._writer(df).outputMode("update").foreachBatch(process_batch)


class DeliveryLog:
    """A Parquet table partitioned by ``delivery``, the micro-batch ID.

    Writes are idempotent: a replayed batch overwrites its own partitions. Any columns in
    ``folders`` are used as the leading partition columns.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        folders: Sequence[str] = (),
    ):
        self._spark = spark
        self._path = path
        self._folders = folders
        self._schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
        storage.make_folder(spark, path)

    def write(self, df: DataFrame, batch_id: int) -> None:
        """Select the log's columns from ``df`` and write them as batch ``batch_id``."""
        batch_df = df.select(*self._schema.names, lit(batch_id).alias("delivery"))
        overwrite_partitions(batch_df, self._path, *self._folders, "delivery")

    def read(self) -> DataFrame:
        """Return all stored rows, including the ``delivery`` column."""
        schema = StructType([*self._schema]).add("delivery", "long")
        return self._spark.read.schema(schema).parquet(self._path).select(*schema.names)

    def has_delivery(self, batch_id: int) -> bool:
        """Return whether a batch has stored rows. Only for logs without ``folders``."""
        return storage.exists(self._spark, f"{self._path}/delivery={batch_id}")

    def last_delivery(self) -> int:
        """Return the highest batch ID with rows, or -1. Only for logs without ``folders``."""
        names = storage.list_child_names(self._spark, self._path)
        batch_ids = (name.removeprefix("delivery=") for name in names)
        return max(
            (int(batch_id) for batch_id in batch_ids if batch_id.isdigit()), default=-1
        )

    def read_delivery(self, batch_id: int) -> DataFrame:
        """Read one batch without listing other partitions. Only for logs without ``folders``."""
        paths = (
            [f"{self._path}/delivery={batch_id}"] if self.has_delivery(batch_id) else []
        )
        return storage.read_folders(self._spark, self._schema, paths)
