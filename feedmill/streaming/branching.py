"""Fan out a stream to multiple sinks while reading the source only once."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from feedmill.concurrency import run_concurrently
from feedmill.storage import cached, cached_now
from feedmill.streaming.merge_table import MergeTable
from feedmill.streaming.outputs import DeliveryLog, JobOutput


@dataclass(frozen=True)
class Branch:
    """A transformation (``compute``) applied to each micro-batch, and the ``sink`` for its result.

    Mark a branch as ``shared`` if other branches compute its result as an intermediate step. The
    result is then cached so that Spark can reuse it.
    """

    compute: Callable[[DataFrame], DataFrame]
    sink: DeliveryLog | MergeTable
    shared: bool = False


def write_branches(
    delivery_df: DataFrame,
    delivery_id: int,
    branches: Sequence[Branch],
    *,
    cache: bool = True
) -> None:
    """Write a micro-batch to all branches concurrently, computing it only once.

    Sink writes are idempotent, so the whole micro-batch can be retried after a partial failure.
    Disable ``cache`` if the input is already cached.
    """
    shared_branches = [branch for branch in branches if branch.shared]
    with ExitStack() as stack:
        # Populate the cache first, or each branch would read the source separately. Computing a
        # shared result populates the micro-batch's cache as a side effect.
        if cache:
            stack.enter_context(
                cached(delivery_df) if shared_branches else cached_now(delivery_df)
            )
        for branch in shared_branches:
            stack.enter_context(cached_now(branch.compute(delivery_df)))
        writes = [
            partial(branch.sink.write, branch.compute(delivery_df), delivery_id)
            for branch in branches
        ]
        run_concurrently(delivery_df.sparkSession, *writes)


def to_branches(
    output: JobOutput, df: DataFrame, branches: Sequence[Branch]
) -> DataStreamWriter:
    """Return a stream writer that writes every micro-batch of ``df`` to all ``branches``."""
    return output.each_delivery(
        df,
        lambda delivery_df, delivery_id: write_branches(
            delivery_df, delivery_id, branches
        ),
    )
