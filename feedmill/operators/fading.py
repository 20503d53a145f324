"""Exponentially decayed event counts with a configurable half-life.

A key's state is its ``count``, its ``last_seen`` time and its ``score`` at that time. States can
be merged in any order, which allows partial aggregation before a shuffle and incremental updates.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    floor,
    least,
    lit,
    pmod,
    timestamp_seconds,
    unix_micros,
    zeroifnull,
)

# Weights double every half-life and reset each era (a fixed time bucket). Capping them at 2**512
# keeps their sums from overflowing a double.
HALF_LIVES_PER_ERA = 512


def decayed_score_at(timestamp: Column, half_life_seconds: int) -> Column:
    """Return a state's score decayed to ``timestamp``."""
    age_micros = unix_micros(timestamp) - unix_micros("last_seen")
    return col("score") * F.pow(0.5, age_micros / (half_life_seconds * 1e6))


def compute_decayed_scores(
    events: DataFrame, keys: Sequence[str], time_col: str, half_life_seconds: int
) -> DataFrame:
    """Aggregate events into one state per key."""
    if half_life_seconds < 1:
        raise ValueError(
            f"the half-life must be at least one second, not {half_life_seconds}"
        )
    half_life_micros = half_life_seconds * 1_000_000
    era_offset = pmod(unix_micros(time_col), lit(half_life_micros * HALF_LIVES_PER_ERA))
    weight = F.pow(2.0, era_offset / half_life_micros)
    era_states = events.groupBy(
        *keys, (unix_micros(time_col) - era_offset).alias("_era")
    ).agg(
        count("*").alias("count"),
        F.max(time_col).alias("last_seen"),
        (F.sum(weight) / F.max(weight)).alias("score"),
    )
    return merge_scores(era_states.drop("_era"), keys, half_life_seconds)


def merge_scores(
    states: DataFrame, keys: Sequence[str], half_life_seconds: int
) -> DataFrame:
    """Merge each key's states into one. Assumes a small number of states per key."""
    latest = F.max("last_seen").over(Window.partitionBy(*keys))
    return (
        states.withColumn("score", decayed_score_at(latest, half_life_seconds))
        .groupBy(*keys)
        .agg(
            F.sum("count").alias("count"),
            F.max("last_seen").alias("last_seen"),
            least(F.sum("score"), F.sum("count")).alias("score"),
        )
    )


def running_scores(
    states: DataFrame, key: str, time_col: str, half_life_seconds: int
) -> DataFrame:
    """Replace each ``score`` with its key's running total, decayed to the row's ``time_col``.

    ``time_col`` is in epoch seconds and must not be earlier than the state's ``last_seen``.
    """
    era_offset = pmod(time_col, lit(half_life_seconds * HALF_LIVES_PER_ERA))
    era = floor((col(time_col) - era_offset) / (half_life_seconds * HALF_LIVES_PER_ERA))
    scale = F.pow(2.0, era_offset / half_life_seconds)
    scaled_sum = F.sum(
        decayed_score_at(timestamp_seconds(time_col), half_life_seconds) * scale
    )
    current_era_sum = scaled_sum.over(Window.partitionBy(key, era).orderBy(time_col))
    previous_era_sum = scaled_sum.over(
        Window.partitionBy(key).orderBy(era).rangeBetween(-1, -1)
    )
    carryover = zeroifnull(previous_era_sum) * 0.5**HALF_LIVES_PER_ERA
    return states.withColumn("score", (carryover + current_era_sum) / scale)
