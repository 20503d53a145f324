"""Integer bitsets stored as one 64-bit word per row, for mostly consecutive counters."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    bitwise_not,
    call_function,
    coalesce,
    col,
    explode,
    getbit,
    length,
    lit,
    sequence,
    shiftleft,
    shiftright,
    when,
    zeroifnull,
)

from feedmill.operators.running import preceding_max, with_preceding_aggregates

WORD_SHIFT = 6
WORD_SIZE = 1 << WORD_SHIFT


def _word_index(value_col: str) -> Column:
    return shiftright(value_col, WORD_SHIFT).alias("word")


def _bit_index(value_col: str) -> Column:
    return col(value_col).bitwiseAND(WORD_SIZE - 1).cast("int")


def _shift_left(mask: int, num_bits: Column) -> Column:
    return call_function("shiftleft", lit(mask).cast("bigint"), num_bits)


def pack(
    df: DataFrame, keys: Sequence[str], value_col: str, *aggregations: Column
) -> DataFrame:
    """Pack each group's values into a bitset, with one ``bits`` mask per non-empty ``word``."""
    bits = bit_or(_shift_left(1, _bit_index(value_col))).alias("bits")
    return df.groupBy(*keys, _word_index(value_col)).agg(bits, *aggregations)


def filter_not_in_bitset(
    df: DataFrame, bitsets: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the rows whose value is not in their group's bitset."""
    joined = df.select("*", _word_index(value_col)).join(
        bitsets, [*keys, "word"], "left"
    )
    return joined.filter(getbit(zeroifnull("bits"), _bit_index(value_col)) == 0).select(
        *df.columns
    )


def find_missing_ranges(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Return the ranges of missing values between 1 and each group's maximum."""
    bitsets = pack(
        df.filter(col(value_col) > 0),
        keys,
        value_col,
        F.max(value_col).alias("highest"),
    )
    words = with_preceding_aggregates(
        bitsets, keys, ["word"], before=preceding_max("highest")
    )

    # A gap can only end immediately before a run of set bits within a word.
    bits = col("bits")
    bit = col("bit")
    base = col("word") * WORD_SIZE
    run_starts = bits.bitwiseAND(bitwise_not(shiftleft(bits, 1)))
    lower_bits = bits.bitwiseAND(bitwise_not(_shift_left(-1, bit)))
    previous_value = when(lower_bits != 0, base + length(F.bin(lower_bits)) - 1)
    gap_start = coalesce(previous_value, "before", lit(0)) + 1
    gap_end = base + bit - 1
    return (
        words.withColumn("bit", explode(sequence(lit(0), lit(WORD_SIZE - 1))))
        .filter((getbit(run_starts, bit) == 1) & (gap_start <= gap_end))
        .select(
            *keys,
            gap_start.alias("first_missing"),
            gap_end.alias("last_missing"),
            (gap_end - gap_start + 1).alias("missing"),
        )
    )
