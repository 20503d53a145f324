"""Spark session settings that must not affect query results."""

# Force large-data query plans on small inputs: disable auto-broadcast and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

# A time zone with daylight saving time and a fractional-hour UTC offset.
NON_UTC_SETTINGS = {"spark.sql.session.timeZone": "America/St_Johns"}
