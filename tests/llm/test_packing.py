import random
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.byte_bpe import ByteBpe, tokenize_and_split
from feedmill.llm.genetic_packing import (
    SearchConfig,
    assemble_sequences,
    migrate,
    pack_pieces,
)
from feedmill.llm.grouping_ga import UNPLACED, Island
from tests.awkward import make_df
from tests.comparison import rows_of
from tests.llm.samples import EDGE_CASE_ROWS, documents, with_conflicting_columns

FAST_SEARCH = SearchConfig(shard_pieces=40, islands=2, epochs=2, births=10)


def count_best_fit_decreasing_bins(lengths, capacity: int) -> int:
    free_spaces = []
    for length in sorted(lengths, reverse=True):
        space = min(
            (space for space in free_spaces if space >= length), default=capacity
        )
        if space < capacity:
            free_spaces.remove(space)
        free_spaces.append(space - length)
    return len(free_spaces)


def make_exact_fit_triples(count: int) -> list[int]:
    """Generate length triples that sum to 1000, which best-fit decreasing packs suboptimally."""
    rng, lengths = random.Random(3), []
    for _ in range(count):
        first = rng.randint(380, 490)
        second = rng.randint(250, (1000 - first) // 2)
        lengths += [first, second, 1000 - first - second]
    return lengths


def validate_and_count_sequences(packed, capacity: int) -> int:
    sequences = defaultdict(list)
    for sequence_id, offset, length in rows_of(
        packed.select("sequence_id", "offset", "length")
    ):
        sequences[sequence_id].append((offset, length))
    for segments in sequences.values():
        *offsets, total = accumulate((length for _, length in segments), initial=0)
        assert offsets == [offset for offset, _ in segments] and total <= capacity
    return len(sequences)


@pytest.fixture(scope="module")
def tokenizer(bpe_file):
    return ByteBpe(bpe_file.read_bytes())


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(text=st.text() | st.text(" \n\t'sa1é\xa0"))
def test_token_ids_match_tokenizers_library(tokenizer, plain_ids, text):
    assert tokenizer.encode(text).tolist() == plain_ids(text)


def test_encodes_over_a_million_consecutive_spaces(tokenizer, plain_ids):
    assert tokenizer.encode(" " * 1_100_000 + "x").tolist() == plain_ids(
        " " * 1_100_000 + "x"
    )


def test_splits_only_long_documents_and_preserves_all_tokens(
    spark, bpe_file, plain_ids
):
    rows = [*EDGE_CASE_ROWS, (20, " a" * 63), (21, " a" * 64), (22, " a" * 127)]
    expected = Counter()
    for doc_id, text in rows:
        ids = np.array([*plain_ids(text), 0], "<u4")
        starts = [0, *range(len(ids) % 64 or 64, len(ids), 64)]
        for piece_index, chunk in enumerate(np.split(ids, starts[1:])):
            expected[
                doc_id, piece_index, starts[piece_index], len(chunk), chunk.tobytes()
            ] += 1
    pieces = tokenize_and_split(
        with_conflicting_columns(documents(spark, rows)), bpe_file, 64, 0
    )
    packed = pack_pieces(pieces, 64, FAST_SEARCH).cache()
    assert Counter(rows_of(packed.select(pieces.columns))) == expected

    sequences = dict(rows_of(assemble_sequences(packed).select("sequence_id", "ids")))
    assert len(sequences) == validate_and_count_sequences(packed, 64)
    for sequence_id, offset, ids in rows_of(
        packed.select("sequence_id", "offset", "ids")
    ):
        assert sequences[sequence_id][4 * offset :].startswith(ids)


def test_genetic_packing_outperforms_best_fit_decreasing(spark, any_size):
    lengths = make_exact_fit_triples(80)
    pieces = make_df(spark, "name int, length long", enumerate(lengths))
    packed = pack_pieces(pieces, 1000, SearchConfig(shard_pieces=120))
    assert rows_of(packed.select("name", "length")) == list(enumerate(lengths))
    assert count_best_fit_decreasing_bins(lengths, 1000) > 90
    assert validate_and_count_sequences(packed, 1000) <= 84


def test_crossover_injects_donor_bin_and_unassigns_displaced_items():
    island = Island(np.array([6, 4, 3, 3, 10]), 10, np.random.default_rng(0))
    child = island.crossover(
        receiver=np.array([0, 1, 0, 1, 2]), donor=np.array([0, 0, 1, 1, 2])
    )
    assert child.tolist() == [1, 1, UNPLACED, UNPLACED, 0]
    assert island.best_fit(child).tolist() == [1, 1, 2, 2, 0]


@settings(deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 20), min_size=1, max_size=60))
def test_island_respects_capacity_and_is_no_worse_than_best_fit_decreasing(lengths):
    island = Island(np.array(lengths), 20, np.random.default_rng(0))
    population = island.evolve(island.first_generation(3), 3, births=20)
    assert all(
        0 < load <= 20 for genome in population for load in np.bincount(genome, lengths)
    )
    assert population[0].max() < count_best_fit_decreasing_bins(lengths, 20)


def test_each_elite_migrates_to_the_next_island(spark):
    population = [(0, 0, "a"), (0, 1, "b"), (1, 0, "c"), (2, 0, "d")]
    migrated = migrate(
        make_df(spark, "island int, rank int, name string", population), 3
    )
    assert [f"{island}{name}" for island, _, name in rows_of(migrated)] == (
        "0a 0d 0b 1a 1c 2c 2d".split()
    )


def test_packs_duplicate_rows_separately_and_overwrites_conflicting_columns(spark):
    pieces = make_df(
        spark, "length int, offset string, item string", [(3, "x", "y")] * 80
    )
    packed = pack_pieces(pieces, 6, FAST_SEARCH)
    assert validate_and_count_sequences(packed, 6) == 40
    assert rows_of(packed.select("item").distinct()) == [("y",)]


def test_empty_input_returns_no_rows(spark, bpe_file):
    assert (
        pack_pieces(
            tokenize_and_split(documents(spark, []), bpe_file, 8, 0), 8
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 7])
def test_rejects_invalid_piece_length(spark, length):
    with pytest.raises(ValueError, match="not from 1 to 6"):
        pack_pieces(make_df(spark, "length int", [(length,)]), 6)
