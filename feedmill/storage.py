"""Utilities for the cluster's shared file system and the intermediate tables stored on it.

Intermediate results are written as Parquet under ``spark.checkpoint.dir``, so they survive
executor loss and give the query planner accurate size statistics.
"""

import json
import tempfile
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def _resolve_hadoop_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def get_qualified_uri(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of ``path``, for use by non-Spark readers."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.makeQualified(hadoop_path).toUri().toASCIIString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or folder exists at ``path``."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.exists(hadoop_path)


def is_file(spark: SparkSession, path: str) -> bool:
    """Return whether ``path`` is a file."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    return fs.isFile(hadoop_path)


def list_child_names(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield the names of the direct children of ``folder``, or nothing if it doesn't exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, folder)
    if fs.exists(hadoop_path):
        children = fs.listStatusIterator(hadoop_path)
        while children.hasNext():
            yield children.next().getPath().getName()


def make_folder(spark: SparkSession, path: str) -> None:
    """Create a folder and its parents, unless it exists."""
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    fs.mkdirs(hadoop_path)


def rename(spark: SparkSession, source: str, target: str) -> None:
    """Move a file or folder to ``target``, which must not already exist."""
    fs, hadoop_path = _resolve_hadoop_path(spark, source)
    if not fs.rename(hadoop_path, _resolve_hadoop_path(spark, target)[1]):
        raise OSError(f"could not rename {source} to {target}")


def write_json(spark: SparkSession, path: str, value: Any) -> None:
    """Atomically create a small JSON file."""
    temp_path = f"{path.rpartition('/')[0]}/.{uuid.uuid4().hex}.draft"
    fs, hadoop_path = _resolve_hadoop_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(json.dumps(value, sort_keys=True).encode())
    finally:
        stream.close()
    rename(spark, temp_path, path)


def read_json(spark: SparkSession, path: str) -> Any:
    fs, hadoop_path = _resolve_hadoop_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()


class ManagedFolder:
    """A uniquely named folder owned by this process. The library deletes no other folders."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self._spark = spark
        self.path = f"{parent}/{label}-{uuid.uuid4().hex}"

    def move(self, path: str) -> None:
        rename(self._spark, self.path, path)
        self.path = path

    def remove(self) -> None:
        fs, hadoop_path = _resolve_hadoop_path(self._spark, self.path)
        fs.delete(hadoop_path, True)


@cache
def _get_local_root() -> tempfile.TemporaryDirectory:
    """Return a per-process temporary directory that is removed on exit."""
    return tempfile.TemporaryDirectory(prefix="feedmill-", ignore_cleanup_errors=True)


def get_shared_root(spark: SparkSession) -> str:
    """Return the folder shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    root = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _get_local_root().name


_scope: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch_scope", default=None
)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Remove the scratch folders created inside the block on exit.

    Lazy results may still read from them, so write or collect those inside the block.
    """
    folders: list[ManagedFolder] = []
    token = _scope.set(folders)
    try:
        yield
    finally:
        _scope.reset(token)
        for folder in folders:
            folder.remove()


def scratch_folder(spark: SparkSession, label: str) -> str:
    """Return a unique scratch path under the shared folder."""
    folder = ManagedFolder(spark, f"{get_shared_root(spark)}/feedmill", label)
    if (folders := _scope.get()) is not None:
        folders.append(folder)
    return folder.path


def read_folders(
    spark: SparkSession, schema: StructType, paths: Iterable[str]
) -> DataFrame:
    """Read exactly the columns of ``schema`` from zero or more Parquet folders."""
    if paths := list(paths):
        return spark.read.schema(schema).parquet(*paths).select(*schema.names)
    null_cols = (lit(None).cast(field.dataType).alias(field.name) for field in schema)
    return spark.range(0).limit(0).select(*null_cols)


def save(rows: DataFrame, path: str, compression: str | None = None) -> DataFrame:
    """Write a new Parquet table and return the stored copy. Fails if ``path`` already exists."""
    rows.write.parquet(path, compression=compression)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def materialize(
    rows: DataFrame, label: str, compression: str | None = None
) -> DataFrame:
    """Write ``rows`` to a scratch folder to compute them once and truncate their lineage."""
    return save(rows, scratch_folder(rows.sparkSession, label), compression)


def materialize_measured(
    rows: DataFrame, label: str, **measures: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like `materialize`, but also return aggregate metrics observed during the write."""
    observation = Observation()
    metric_cols = [measure.alias(name) for name, measure in measures.items()]
    return materialize(rows.observe(observation, *metric_cols), label), observation.get


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of the block."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


@contextmanager
def cached_now(rows: DataFrame) -> Iterator[DataFrame]:
    """Like `cached`, but populate the cache eagerly so Spark plans with the actual size."""
    with cached(rows):
        rows.count()
        yield rows
