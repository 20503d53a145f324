"""Integer arithmetic that is exact over the full 64-bit range."""

from pyspark.sql import Column
from pyspark.sql.functions import call_function, col, lit, pmod, when

# A per-source counter: 1 to 18 ASCII digits with no leading zero.
COUNTER_PATTERN = r"\A[1-9][0-9]{0,17}\z"


def floor_div(dividend: Column, divisor: int) -> Column:
    """Divide and round towards negative infinity, without casting to double."""
    divisor_col = lit(divisor)
    return call_function("div", dividend - pmod(dividend, divisor_col), divisor_col)


def parse_counter(column: str) -> Column:
    """Parse a tweet id as a bigint, returning null if it is malformed."""
    raw_id = col(column)
    return when(raw_id.rlike(COUNTER_PATTERN), raw_id.try_cast("bigint"))


def batch_index(position: Column, batch_size: int) -> Column:
    """Return the 0-based batch index for a 1-based position."""
    if batch_size < 1:
        raise ValueError(f"batch size must be at least 1, not {batch_size}")
    return floor_div(position - 1, batch_size)
