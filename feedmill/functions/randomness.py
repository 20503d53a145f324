"""Deterministic pseudorandom values derived from a seed and a row key.

``rand(seed)`` depends on partitioning and on row order, which can change when a task is retried.
Hashing the row key avoids both problems.
"""

from pyspark.sql import Column
from pyspark.sql.functions import lit, log1p, shiftrightunsigned, xxhash64

FRACTION_BITS = 52


def random_bits(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Return a pseudorandom 64-bit integer. Different salts give independent values."""
    return xxhash64(lit(f"{seed}:{salt}"), *key_cols)


def uniform(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample uniformly from the open interval (0, 1)."""
    bits = shiftrightunsigned(random_bits(seed, salt, *key_cols), 64 - FRACTION_BITS)
    return (bits + 0.5) / float(2**FRACTION_BITS)


def exponential(seed: int, salt: str, *key_cols: Column | str) -> Column:
    """Sample a positive value from the exponential distribution with mean 1."""
    return -log1p(-uniform(seed, salt, *key_cols))
