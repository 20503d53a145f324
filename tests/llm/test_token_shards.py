from collections import Counter, defaultdict
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedmill.llm.token_shards import (
    Shard,
    best_fit_decreasing,
    read_token_shards,
    write_token_shards,
)
from tests.llm.samples import EDGE_CASE_ROWS, documents, prose, with_conflicting_columns

END = 50256


@settings(deadline=None, database=None, derandomize=True)
@given(lengths=st.lists(st.integers(1, 16), max_size=80), capacity=st.integers(16, 33))
def test_best_fit_tree_search_matches_linear_scan(lengths, capacity):
    bins, offsets = best_fit_decreasing(np.array(lengths, int), capacity)
    free_spaces = defaultdict(lambda: capacity)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        best_fit = min(
            space for space in [*free_spaces.values(), capacity] if space >= lengths[i]
        )
        assert free_spaces[bins[i]] == best_fit == capacity - offsets[i]
        free_spaces[bins[i]] -= lengths[i]


def test_all_tokens_round_trip_through_shard_files(
    spark, tmp_path, bpe_file, plain_ids, any_size
):
    rows = [*EDGE_CASE_ROWS, *((100 + n, prose(n, n)) for n in range(60))]
    docs = with_conflicting_columns(documents(spark, rows))
    output_dir = f"{tmp_path}/token shards"
    index = write_token_shards(
        docs, output_dir, bpe_file, capacity=100, shard_ids=20_000
    )
    expected = Counter()
    for doc_id, text in rows:
        ids = [*plain_ids(text), END]
        expected.update(
            (doc_id, pos, *ids[pos : pos + 100]) for pos in range(0, len(ids), 100)
        )

    actual = Counter()
    sequences = read_token_shards(spark, output_dir).collect()
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u2").tolist()
        assert row.cu_seqlens == [*row.position_resets, 100] and row.cu_seqlens[0] == 0
        assert row.cu_seqlens[len(row.doc_ids)] == row.n_tokens
        assert ids[row.n_tokens :] == [END] * (100 - row.n_tokens)
        segments = zip(
            row.doc_ids, row.doc_starts, pairwise(row.cu_seqlens), strict=False
        )
        actual.update(
            (doc_id, pos, *ids[start:end]) for doc_id, pos, (start, end) in segments
        )
    assert actual == expected
    assert (
        index.count() == expected.total() and len({row.shard for row in sequences}) > 3
    )
    assert sum(row.n_tokens for row in sequences) > 0.98 * 100 * len(sequences)


def test_shard_supports_memory_mapping_and_resets_positions(spark, tmp_path, bpe_file):
    docs = documents(spark, [(1, " a"), (2, " b b b"), (3, " c" * 6)], partitions=1)
    shard_name = (
        write_token_shards(docs, f"{tmp_path}/out", bpe_file, capacity=6).first().shard
    )
    a, b, c = 257, 275, 269
    matrix = np.load(tmp_path / f"out/shards/{shard_name}.ids.npy", mmap_mode="r")
    assert matrix.dtype == np.uint16
    assert matrix.tolist() == [[c] * 6, [b, b, b, END, a, END], [END] * 6]
    shard = Shard.load(f"{tmp_path}/out", shard_name)
    assert shard.cu_seqlens.tolist() == [0, 6, 10, 12, 13, 18]
    assert shard.positions(slice(1, 3)).tolist() == [
        [0, 1, 2, 3, 0, 1],
        [0, 0, 1, 2, 3, 4],
    ]

    shard.save(f"{tmp_path}/out", "left-by-a-failed-task")
    assert read_token_shards(spark, f"{tmp_path}/out").count() == 3


def test_empty_corpus_writes_no_shards_and_existing_output_is_rejected(
    spark, tmp_path, bpe_file
):
    write_token_shards(documents(spark, []), f"{tmp_path}/out", bpe_file)
    assert read_token_shards(spark, f"{tmp_path}/out").collect() == []
    with pytest.raises(FileExistsError):
        write_token_shards(documents(spark, []), f"{tmp_path}/out", bpe_file)
