"""Forecast hourly volumes from each key's daily seasonality."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    floor,
    lit,
    map_from_entries,
    pmod,
    posexplode,
    sequence,
    struct,
    sum_distinct,
    transform,
    try_element_at,
    zeroifnull,
)

HOURS = 24

# Day weights decay exponentially so that the forecast tracks growth or decline in feed volume.
HALF_LIFE_DAYS = 7

# Pseudo-count, in rows, for shrinking each key's hourly profile towards the global profile.
PRIOR_ROWS = 12


def forecast_next_day(history: DataFrame, key: str, start_hour: int) -> DataFrame:
    """Return a ``forecast`` per key and ``hour`` for the 24 hours starting at ``start_hour``.

    ``history`` holds a ``count`` per key and epoch ``hour`` and is scanned three times; hours at or
    after ``start_hour`` are ignored. The forecast distributes the key's daily volume over its
    smoothed hourly profile. Days with no data in the entire feed are excluded as outages.
    """
    hour_offset = col("hour") - start_hour
    weight = F.pow(0.5, (-floor(hour_offset / HOURS) - 1) / HALF_LIFE_DAYS)
    # Use decimal weights so that sums are exact and independent of summation order.
    weighted_history = history.filter(hour_offset < 0).withColumns(
        {
            "slot": pmod(hour_offset, lit(HOURS)).cast("int"),
            "weight": weight.cast("decimal(10,9)"),
        }
    )
    volume = F.sum(col("count") * col("weight"))
    weighted_days = float(weighted_history.agg(sum_distinct("weight")).first()[0] or 1)
    global_volumes = dict(
        sorted(weighted_history.groupBy("slot").agg(volume.cast("double")).collect())
    )
    global_profile = lit(
        [
            global_volumes.get(slot, 0.0) / (sum(global_volumes.values()) or 1)
            for slot in range(HOURS)
        ]
    )

    def get_volume(slot: Column) -> Column:
        return zeroifnull(try_element_at("rhythm", pmod(slot, lit(HOURS))))

    def forecast_slot(slot: Column) -> Column:
        smoothed = (
            get_volume(slot - 1) + 2 * get_volume(slot) + get_volume(slot + 1)
        ) / 4
        total = col("total")
        share = (smoothed + PRIOR_ROWS * global_profile[slot]) / (total + PRIOR_ROWS)
        return total / weighted_days * share

    volume_by_slot = map_from_entries(collect_list(struct("slot", "volume")))
    slot_volumes = weighted_history.groupBy(key, "slot").agg(volume.alias("volume"))
    hourly_profiles = slot_volumes.groupBy(key).agg(
        volume_by_slot.cast("map<int,double>").alias("rhythm"),
        F.sum("volume").cast("double").alias("total"),
    )
    forecasts = transform(sequence(lit(0), lit(HOURS - 1)), forecast_slot)
    exploded = hourly_profiles.select(
        key, posexplode(forecasts).alias("slot", "forecast")
    )
    hour = col("slot").cast("bigint") + start_hour
    return exploded.select(key, hour.alias("hour"), "forecast")
