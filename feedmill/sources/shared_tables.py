"""Tables that Python tasks read directly from shared storage."""

import re
from collections.abc import Callable

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame

from feedmill import storage
from feedmill.shipping import register_pickle_by_value

register_pickle_by_value(__name__)


def resolve_arrow_path(uri: str) -> tuple[FileSystem, str]:
    """Resolve an absolute path or Hadoop URI to an Arrow file system and a path within it."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def share_with_tasks(df: DataFrame, label: str) -> Callable[[], pa.Table]:
    """Write ``df`` to shared storage and return a function that tasks can call to load it."""
    folder = storage.scratch_folder(df.sparkSession, label)
    df.write.parquet(folder)
    uri = storage.get_qualified_uri(df.sparkSession, folder)

    def load() -> pa.Table:
        fs, path = resolve_arrow_path(uri)
        return pq.read_table(path, filesystem=fs)

    return load
