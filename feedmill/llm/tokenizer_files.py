"""Locate tokenizer files and broadcast them to executors."""

import os
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import SparkSession


def tokenizer_file(name: str) -> Path:
    """Resolve ``name`` against the directory in the ``TOKENIZER_DIR`` environment variable."""
    return Path(os.environ["TOKENIZER_DIR"], name)


def broadcast_file_loader[T](
    spark: SparkSession, factory: Callable[[bytes], T], path: str | Path
) -> Callable[[], T]:
    """Return a lazy loader for tasks that calls ``factory`` on a file's bytes once per worker.

    The file is safe to broadcast because a vocabulary's size is fixed and independent of the data.
    """
    file_broadcast = spark.sparkContext.broadcast({"bytes": Path(path).read_bytes()})

    def load() -> T:
        cache = file_broadcast.value
        if "built" not in cache:
            cache["built"] = factory(cache["bytes"])
        return cache["built"]

    return load
