"""Taps that collect metrics and row previews from a job without modifying its data."""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    isnull,
    length,
    monotonically_increasing_id,
    struct,
    to_json,
    when,
)

PREVIEW_ROWS = 30

REPORT_SCHEMA = pa.schema(
    {
        "tap": pa.string(),
        "field": pa.string(),
        "rows_seen": pa.int64(),
        "nulls": pa.int64(),
        "max_length": pa.int32(),
    }
)


def _measures(fields: Sequence[str]) -> list[Column]:
    metrics = [count("*").alias("rows_seen")]
    for field in fields:
        metrics.append(count_if(isnull(field)).alias(f"nulls_{field}"))
        metrics.append(F.max(length(field)).alias(f"max_length_{field}"))
    return metrics


class Tap:
    """Observes row count, null counts and maximum lengths at one point in a job, with no extra scan."""

    def __init__(self, name: str, fields: Sequence[str]):
        self._name = name
        self._fields = list(fields)
        self._observation = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        return rows.observe(self._observation, *_measures(self._fields))

    def figures(self) -> list[dict]:
        """Return the observed metrics for each field. Blocks until the job has run."""
        metrics = self._observation.get
        return [
            {
                "tap": self._name,
                "field": field,
                "rows_seen": metrics["rows_seen"],
                "nulls": metrics[f"nulls_{field}"],
                "max_length": metrics[f"max_length_{field}"],
            }
            for field in self._fields
        ]


def build_tap_report(spark: SparkSession, *taps: Tap) -> DataFrame:
    """Return the metrics of the given taps, with one row per tap and field."""
    metrics = [row for tap in taps for row in tap.figures()]
    return spark.createDataFrame(pa.Table.from_pylist(metrics, REPORT_SCHEMA))


def tap_stream(rows: DataFrame, name: str, fields: Sequence[str]) -> DataFrame:
    """Report tap metrics for each micro-batch, under ``name`` in the streaming query progress."""
    return rows.observe(name, *_measures(fields))


class StageTap:
    """Observes custom aggregates and the first rows of the first partition, with no extra scan."""

    def __init__(
        self, metrics: Sequence[Column], fields: Sequence[str], n: int = PREVIEW_ROWS
    ):
        self._measures = metrics
        self._fields = fields
        self._n = n
        self._observation = Observation()

    def __call__(self, rows: DataFrame) -> DataFrame:
        row_json = to_json(
            struct([field for field in self._fields if field in rows.columns])
        )
        preview_rows = collect_list(when(col("_place") < self._n, row_json))
        numbered = rows.withColumn("_place", monotonically_increasing_id())
        return numbered.observe(self._observation, *self._measures, preview_rows).drop(
            "_place"
        )

    def seen(self) -> tuple[list, list[str]]:
        """Return the aggregate values and the preview rows as JSON. Blocks until the job has run."""
        *metrics, preview_rows = self._observation.get.values()
        return metrics, list(preview_rows)


def preview(rows: DataFrame, fields: Sequence[str], n: int = PREVIEW_ROWS) -> None:
    """Print the selected fields of at most ``n`` rows."""
    rows.select(*fields).show(n, truncate=60)
