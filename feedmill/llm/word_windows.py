"""Vectorized sliding word windows over a batch of text segments.

A *segment* is a contiguous part of one document. It has the document's ``doc_id`` and
``text_key``, its word offset ``start``, and its ``text``.
"""

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from feedmill.llm.arrays import bounded_slices, lists_of, concat_ranges, find_runs

# Odd 64-bit multipliers: the rolling hash base and the two SplitMix64 mixing constants.
BASE = 0x9E3779B97F4A7C15
MIXERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

WORDS_PER_TABLE = 2**20


def _mix_hashes(values: np.ndarray) -> np.ndarray:
    for multiplier in MIXERS:
        values ^= values >> np.uint64(31)
        values *= np.uint64(multiplier)
    return values


def rolling_hashes(values: np.ndarray, width: int) -> np.ndarray:
    """Hash each window of ``width`` values using polynomial prefix sums modulo 2^64."""
    num_windows = max(len(values) - width + 1, 0)
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(
        values * np.cumprod(np.full(len(values), BASE, np.uint64)), out=prefix_sums[1:]
    )
    inverse_powers = np.cumprod(np.full(num_windows, pow(BASE, -1, 2**64), np.uint64))
    return _mix_hashes(
        (prefix_sums[width:] - prefix_sums[:num_windows]) * inverse_powers
    ).view(np.int64)


def rolling_minima(values: np.ndarray, width: int) -> np.ndarray:
    """Return the minimum of each window of ``width`` values, doubling the window on each pass."""
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


class WordWindows:
    """Sliding windows of ``size`` words over segments. Masks and arrays are indexed by window."""

    def __init__(self, segments: pa.Table, size: int):
        self.strings = segments.group_by(
            segments.column_names, use_threads=False
        ).aggregate([])
        self._size = size
        texts = pc.ascii_trim_whitespace(self.strings["text"].combine_chunks())
        word_lists = pc.ascii_split_whitespace(texts)
        self._words = word_lists.flatten()
        self._coded = self._words.dictionary_encode()
        self._first_word = word_lists.offsets.to_numpy().astype(np.int64)
        window_counts = np.maximum(np.diff(self._first_word) - size + 1, 0)
        window_counts[pc.binary_length(texts).to_numpy() == 0] = 0
        self._at = concat_ranges(self._first_word[:-1], window_counts)
        self._string = np.repeat(np.arange(len(window_counts)), window_counts)

    def column(self, name: str) -> np.ndarray:
        """Return a segment column expanded to one value per window."""
        return self.strings[name].to_numpy()[self._string]

    @cached_property
    def _word_hashes(self) -> np.ndarray:
        vocabulary = self._coded.dictionary.view(pa.binary()).to_numpy(
            zero_copy_only=False
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
        )
        return hashes[self._coded.indices.to_numpy()]

    def hashes(self) -> np.ndarray:
        """Return a hash of each window that is stable across tasks."""
        return rolling_hashes(self._word_hashes, self._size)[self._at]

    def minimisers(self, width: int) -> np.ndarray:
        """Return the minimum hash over each window's n-grams of ``width`` words."""
        hashes = rolling_hashes(self._word_hashes, width)
        return rolling_minima(hashes, self._size - width + 1)[self._at]

    def repeats(self) -> np.ndarray:
        """Return a mask of windows that also occur verbatim in a segment with a smaller ``doc_id``.

        Windows are sorted by hash, and each is compared word by word with the first in its run.
        Hash collisions are compared again in another pass, so the result is exact.
        """
        word_ids = self._coded.indices.to_numpy()
        doc_ids = self.column("doc_id")
        keys = rolling_hashes(_mix_hashes(word_ids.astype(np.uint64)), self._size)[
            self._at
        ]
        order = np.argsort(keys)
        _, run_lengths = find_runs(keys[order])
        candidates = order[np.repeat(run_lengths > 1, run_lengths)]
        candidates = candidates[np.lexsort((doc_ids[candidates], keys[candidates]))]
        is_duplicate = np.zeros(len(keys), bool)
        while len(candidates):
            run_starts, run_lengths = find_runs(keys[candidates])
            references = np.repeat(candidates[run_starts], run_lengths)
            offsets = self._at[candidates]
            ref_offsets = self._at[references]
            is_match = np.ones(len(candidates), bool)
            for position in range(self._size):
                is_match &= (
                    word_ids[position:][offsets] == word_ids[position:][ref_offsets]
                )
            is_duplicate[
                candidates[is_match & (doc_ids[references] < doc_ids[candidates])]
            ] = True
            candidates = candidates[~is_match]
        return is_duplicate

    def stretches(
        self, mask: np.ndarray, *keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and length of each contiguous run of selected windows with equal keys."""
        windows = np.flatnonzero(mask)
        gaps = windows - np.arange(len(windows))
        run_starts, run_lengths = find_runs(
            gaps, self._string[windows], *(key[windows] for key in keys)
        )
        return windows[run_starts], run_lengths

    def _origins(self, windows: np.ndarray) -> dict[str, np.ndarray]:
        segment_indices = self._string[windows]
        column_names = ("doc_id", "text_key", "start")
        locations = {
            name: self.strings[name].to_numpy()[segment_indices]
            for name in column_names
        }
        locations["start"] += self._at[windows] - self._first_word[segment_indices]
        return locations

    def spans(self, mask: np.ndarray) -> pa.RecordBatch:
        """Return the half-open word spans ``[start, end)`` covered by the selected windows."""
        run_starts, run_lengths = self.stretches(mask)
        locations = self._origins(run_starts)
        return pa.record_batch(
            {**locations, "end": locations["start"] + run_lengths + self._size - 1}
        )

    def pack(self, mask: np.ndarray, buckets: np.ndarray) -> Iterator[pa.Table]:
        """Yield tables with one segment per run of selected windows in the same ``bucket``."""
        run_starts, run_lengths = self.stretches(mask, buckets)
        for chunk_slice in bounded_slices(
            run_lengths + self._size - 1, WORDS_PER_TABLE
        ):
            starts = run_starts[chunk_slice]
            lengths = run_lengths[chunk_slice] + self._size - 1
            words = lists_of(
                self._words.take(concat_ranges(self._at[starts], lengths)), lengths
            )
            texts = pc.binary_join(words, " ")
            yield pa.table(
                {"bucket": buckets[starts], **self._origins(starts), "text": texts}
            )
