"""Helpers for the feed's 12-hour dates, and UTC arithmetic that ignores the session time zone."""

from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    concat,
    date_from_unix_date,
    expr,
    floor,
    lit,
    pmod,
    timestamp_seconds,
    to_timestamp_ntz,
    unix_date,
    unix_seconds,
    when,
)

HOUR = 3600
DAY = 24 * HOUR

# Strict match for the feed's date format, yyyy-MM-dd hh:mm:ss a, e.g. "2024-02-26 05:54:35 AM".
DATE_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d (?:0[1-9]|1[0-2]):[0-5]\d:[0-5]\d [AP]M\z"

# Epoch milliseconds outside the years 1900 to 9999 are treated as invalid.
MIN_EPOCH_MS = -2_208_988_800_000
MAX_EPOCH_MS = 253_402_300_799_999

EPOCH_NTZ_SQL = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"


def parse_date(column: str) -> Column:
    """Parse a feed date string as a UTC timestamp. Malformed or nonexistent dates become null."""
    text = col(column)
    epoch_day = unix_date(text.substr(1, 10).try_cast("date")).cast("bigint")
    hour, minute, second = (
        text.substr(start, 2).try_cast("int") for start in (12, 15, 18)
    )
    hour = hour % 12 + when(text.endswith("PM"), 12).otherwise(0)
    timestamp = timestamp_seconds(epoch_day * DAY + hour * HOUR + minute * 60 + second)
    return when(text.rlike(DATE_PATTERN), timestamp)


def format_epoch_ms(epoch_ms: Column) -> Column:
    """Format epoch milliseconds as a feed date string in UTC, or null if out of range."""
    valid_ms = when(epoch_ms.between(MIN_EPOCH_MS, MAX_EPOCH_MS), epoch_ms)
    epoch_seconds = floor(valid_ms / 1000)
    time_of_day = pmod(epoch_seconds, lit(DAY))
    noon = 12 * HOUR
    # Shift into hours 01 to 12 of the same day so that the string cast gives 12-hour time.
    shift = (
        when(time_of_day < HOUR, noon)
        .when(time_of_day >= noon + HOUR, -noon)
        .otherwise(0)
    )
    am_pm = when(time_of_day < noon, " AM").otherwise(" PM")
    return concat(epoch_seconds_to_ntz(epoch_seconds + shift).cast("string"), am_pm)


def epoch_seconds_to_ntz(epoch_seconds: Column) -> Column:
    """Convert epoch seconds to a TIMESTAMP_NTZ holding the UTC wall-clock time."""
    return expr(EPOCH_NTZ_SQL) + epoch_seconds.cast("interval second")


def ntz_to_timestamp(ntz_col: str) -> Column:
    """Interpret a TIMESTAMP_NTZ column as UTC. A plain cast would use the session time zone."""
    return timestamp_seconds((col(ntz_col) - expr(EPOCH_NTZ_SQL)).cast("decimal(18,6)"))


def is_before(ntz_col: str, cutoff: datetime) -> Column:
    """Check whether a TIMESTAMP_NTZ column, interpreted as UTC, is earlier than ``cutoff``."""
    return col(ntz_col) < to_timestamp_ntz(
        lit(str(to_utc(cutoff).replace(tzinfo=None)))
    )


def to_utc(dt: datetime) -> datetime:
    """Convert ``dt`` to UTC. Naive datetimes are assumed to be in UTC already."""
    return dt.astimezone(UTC) if dt.tzinfo else dt.replace(tzinfo=UTC)


def utc_day(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return date_from_unix_date(floor(unix_seconds(timestamp) / DAY).cast("int"))


def epoch_hour(timestamp: Column | str) -> Column:
    """Convert a timestamp to whole hours since the Unix epoch."""
    return floor(unix_seconds(timestamp) / HOUR)


def hour_start(hour: Column) -> Column:
    """Return the start timestamp of an `epoch_hour`."""
    return timestamp_seconds(hour * HOUR)
