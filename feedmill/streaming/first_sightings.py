"""Streaming deduplication by sequence number, regardless of how late duplicates arrive."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_or, col, lit
from pyspark.sql.streaming import DataStreamWriter

from feedmill.operators.bitsets import filter_not_in_bitset, pack
from feedmill.operators.ranking import top_n
from feedmill.storage import cached, cached_now
from feedmill.streaming.merge_table import MergeTable, make_agg_reducer
from feedmill.streaming.outputs import JobOutput


def foreach_deduplicated(
    output: JobOutput,
    df: DataFrame,
    keys: Sequence[str],
    seq_col: str,
    order: Sequence[str],
    handler: Callable[[DataFrame, int], None],
    *,
    cache: bool = False,
) -> DataStreamWriter:
    """Return a stream writer that passes deduplicated micro-batches to ``handler``.

    Only the first row by ``order`` is kept for each combination of ``keys`` and ``seq_col``, none
    of which may be null.

    Spark's ``dropDuplicates`` keeps an arbitrary duplicate and retains a state entry per row
    indefinitely. This stores one bit per row under the output's ``_state``. Each micro-batch
    appends its own bits and looks up only the bitset words it touches. State is updated after
    ``handler`` returns, so an interrupted micro-batch is retried with the same rows.

    Each micro-batch is read twice, for its bitset and for its rows. With ``cache`` it is read
    once, and both come from the cached deduplicated rows. This is worthwhile if ``handler`` would
    have to cache them anyway.
    """
    seen_table = MergeTable(
        df.sparkSession,
        f"{output.path}/_state/seen",
        pack(df, keys, seq_col).schema,
        make_agg_reducer(*keys, "word", bits=bit_or),
    )

    def deduplicate_delivery(delivery_df: DataFrame, delivery_id: int) -> None:
        if seen_table.has_applied(delivery_id):
            return
        deduped_df = top_n(delivery_df, 1, order, [*keys, seq_col], "_copy").drop(
            "_copy"
        )
        with ExitStack() as stack:
            source_df = (
                stack.enter_context(cached(deduped_df)) if cache else delivery_df
            )
            incoming_bits_df = stack.enter_context(
                cached(pack(source_df, keys, seq_col))
            )
            word_bounds = incoming_bits_df.agg(F.min("word"), F.max("word")).first()
            in_range = col("word").between(*map(lit, word_bounds))
            seen_bits_df = seen_table.read_matching(
                incoming_bits_df.select(*keys, "word"), in_range
            )
            if cache and seen_table.version:
                # Cache eagerly, or Spark would shuffle the cached rows before discovering how few
                # stored bits match.
                stack.enter_context(cached_now(seen_bits_df))
            handler(
                filter_not_in_bitset(deduped_df, seen_bits_df, keys, seq_col),
                delivery_id,
            )
            seen_table.write(incoming_bits_df, delivery_id)

    return output.each_delivery(df, deduplicate_delivery)
