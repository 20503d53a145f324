"""Per-tick leaderboards over exponentially decaying scores, with rank changes between ticks."""

from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import desc
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedmill.operators.ranking import top_n
from feedmill.shipping import register_pickle_by_value

register_pickle_by_value(__name__)

NEGLIGIBLE_SCORE = 1e-12
BOARD_SCHEMA = "tick bigint, key string, score double, rank int, previous_rank int"
ROWS_PER_BATCH = 10_000


def leaderboards(scores: DataFrame, n: int, half_life_seconds: int) -> DataFrame:
    """Return the top ``n`` keys per ``tick``, plus keys that just dropped out with a null ``rank``.

    ``scores`` holds the total ``score`` of a ``key`` at each tick (epoch seconds) where it
    increased. All scores decay at the same rate, so only a tick's top ``n`` updated keys can enter
    the leaderboard. Each task prefilters to those, then one task scans ``n`` rows per tick.
    """
    schema = to_arrow_schema(StructType.fromDDL(BOARD_SCHEMA))

    def generate_leaderboard_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        score_by_key, ranks, previous_tick = {}, {}, 0
        rows = (row for batch in batches for row in batch.to_pylist())
        for tick, updates in groupby(rows, itemgetter("tick")):
            decay_factor = (
                0.5 ** ((tick - previous_tick) / half_life_seconds) if ranks else 0.0
            )
            decayed_scores = {key: score_by_key[key] * decay_factor for key in ranks}
            score_by_key = decayed_scores | {
                row["key"]: row["score"] for row in updates
            }
            candidates = sorted(
                (-score, key)
                for key, score in score_by_key.items()
                if score >= NEGLIGIBLE_SCORE
            )
            previous_ranks, ranks = ranks, {
                key: rank for rank, (_, key) in enumerate(candidates[:n], 1)
            }
            for key in ranks | previous_ranks:
                values = (
                    tick,
                    key,
                    score_by_key[key],
                    ranks.get(key),
                    previous_ranks.get(key),
                )
                yield dict(zip(schema.names, values, strict=True))
            previous_tick = tick

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in batched(generate_leaderboard_rows(batches), ROWS_PER_BATCH):
            yield pa.RecordBatch.from_pylist(rows, schema)

    top_updates = top_n(scores, n, [desc("score"), "key"], ["tick"]).select(
        "tick", "key", "score"
    )
    return (
        top_updates.repartition(1)
        .sortWithinPartitions("tick")
        .mapInArrow(generate_batches, BOARD_SCHEMA)
    )
