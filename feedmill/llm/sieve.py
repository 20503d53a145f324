"""A size-bounded Bloom filter that identifies rows with no possible join match without shuffling them.

It uses a single hash function, so it stays useful even when nearly saturated.
Only built-in functions run on the executors.
"""

import math
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    col,
    conv,
    getbit,
    lit,
    pmod,
    shiftright,
    struct,
    substring,
    zeroifnull,
)

from feedmill.llm.corpus import temp_column_name

# The size of a single Spark bitmap.
PAGE_BYTES = 4096
PAGE_BITS = 8 * PAGE_BYTES

# This many bits per key keeps the false positive rate below 1%.
BITS_PER_KEY = 128


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter made of ``pages`` bitmap pages, in which each key's hash maps to one bit."""

    pages: int

    @classmethod
    def within(cls, max_bytes: int, num_keys: int) -> Self | None:
        """Return a filter of at most ``max_bytes``, or None if that is less than one bit per key."""
        pages = min(
            math.ceil(num_keys * BITS_PER_KEY / PAGE_BITS), max_bytes // PAGE_BYTES
        )
        return cls(pages) if 0 < num_keys <= pages * PAGE_BITS else None

    def _address(self, key_hash: Column) -> tuple[Column, Column]:
        page = pmod(shiftright(key_hash, 32), lit(self.pages))
        return page, pmod(key_hash, lit(PAGE_BITS))

    def split(
        self,
        probe_df: DataFrame,
        probe_hash: Column,
        build_df: DataFrame,
        build_hash: Column,
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``probe_df`` by 64-bit hash into rows possibly in ``build_df`` and rows definitely not."""
        temp_col = temp_column_name()
        page, bit = self._address(build_hash)
        bitmaps = build_df.groupBy(page.alias("page")).agg(
            bitmap_construct_agg(bit).alias("bits")
        )
        bitmaps = broadcast(bitmaps.select(struct("*").alias(temp_col)))

        page, bit = self._address(probe_hash)
        joined = probe_df.join(bitmaps, page == col(temp_col)["page"], "left")
        byte = substring(col(temp_col)["bits"], shiftright(bit, 3) + 1, 1)
        byte_value = zeroifnull(conv(F.hex(byte), 16, 10).cast("int"))
        is_set = getbit(byte_value, bit % 8) == 1
        return joined.filter(is_set).drop(temp_col), joined.filter(~is_set).drop(
            temp_col
        )
