"""Sessionization: grouping each key's events into sessions separated by an inactivity gap."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, floor, unix_micros, unix_seconds, when


def sessionize(
    events: DataFrame, key: str, time_column: str, gap_seconds: int
) -> DataFrame:
    """Return each key's sessions, with ``session_start``, ``session_end`` and ``count``.

    Events in the same gap-sized time bucket always share a session, so they are pre-aggregated
    before the shuffle. Even a hot key then has at most one row per bucket.
    """
    if gap_seconds < 1:
        raise ValueError(f"the gap must be at least one second, not {gap_seconds}")
    time_bucket = floor(unix_seconds(time_column) / gap_seconds).alias("_slot")
    partial_sessions = events.groupBy(key, time_bucket).agg(
        F.min(time_column).alias("session_start"),
        F.max(time_column).alias("session_end"),
        count("*").alias("count"),
    )
    return merge_sessions(partial_sessions.drop("_slot"), key, gap_seconds)


def merge_sessions(sessions: DataFrame, key: str, gap_seconds: int) -> DataFrame:
    """Merge sessions that overlap or are at most ``gap_seconds`` apart."""
    window = Window.partitionBy(key).orderBy("session_start")
    previous_end = F.max("session_end").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    idle_micros = unix_micros("session_start") - unix_micros(previous_end)
    new_start = when(idle_micros <= gap_seconds * 1_000_000, None).otherwise(
        col("session_start")
    )
    return (
        sessions.withColumn("_opening", new_start)
        .withColumn("session_start", F.max("_opening").over(window))
        .groupBy(key, "session_start")
        .agg(F.max("session_end").alias("session_end"), F.sum("count").alias("count"))
    )
