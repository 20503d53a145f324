"""Tokenize text with a SentencePiece model using a streaming Viterbi search.

For a unigram model, a path's score is the sum of its pieces' scores. A BPE model's scores are
merge priorities instead, and summing them would give ids that no trained network expects. However,
a sequence of pieces is the BPE encoding if and only if every adjacent pair is the encoding of its
own text (Berglund and van der Merwe 2023). Using that test as the transition score lets the same
search reproduce the BPE model's ids.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from functools import lru_cache

import ahocorasick
import numpy as np

# Sentinel piece for a single out-of-vocabulary character.
UNKNOWN = ""
UNKNOWN_PENALTY = 10.0
PAIR_CACHE_SIZE = 2**19
BIGRAM_HASH_BUCKETS = 2**20

# Maps (previous piece, next piece) to a transition score, which is at most 0.
StepScore = Callable[[str, str], float]


def unigram_steps(scores: Mapping[str, float]) -> tuple[StepScore, float]:
    """Return the transition scorer and the unknown-character score for a unigram model."""
    return lambda _, piece: scores[piece], min(scores.values()) - UNKNOWN_PENALTY


def merge_steps(scores: Mapping[str, float]) -> tuple[StepScore, float]:
    """Return the transition scorer and the unknown-character score for a BPE model.

    A pair scores 0 if BPE-encoding its concatenated text reproduces it, and -inf otherwise.
    """

    @lru_cache(PAIR_CACHE_SIZE)
    def score_transition(previous: str, piece: str) -> float:
        symbols = list(previous + piece)
        while len(symbols) > 1:
            priorities = [
                scores.get(pair, -math.inf)
                for pair in map(str.__add__, symbols, symbols[1:])
            ]
            if (max_priority := max(priorities)) == -math.inf:
                break
            index = priorities.index(max_priority)
            symbols[index : index + 2] = [symbols[index] + symbols[index + 1]]
        return 0.0 if symbols == [previous, piece][previous == UNKNOWN :] else -math.inf

    return score_transition, -UNKNOWN_PENALTY


def _hash_bigrams(text: str) -> np.ndarray:
    """Return the hash bucket of each character bigram."""
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    return (code_points[:-1] * 1021 + code_points[1:]) & (BIGRAM_HASH_BUCKETS - 1)


class Viterbi:
    """Finds the highest-scoring segmentation of a text in a single left-to-right pass."""

    def __init__(
        self, pieces: Mapping[str, float], step: StepScore, unknown_score: float
    ):
        self._step = step
        self._unknown_score = unknown_score
        self._longest = max(map(len, pieces))
        self._matcher = ahocorasick.Automaton()
        for piece in pieces:
            self._matcher.add_word(piece, piece)
        self._matcher.make_automaton()
        self._spanned = np.zeros(BIGRAM_HASH_BUCKETS, bool)
        self._spanned[np.concatenate([_hash_bigrams(piece) for piece in pieces])] = True

    def sure_starts(self, text: str) -> np.ndarray:
        """Return a mask of guaranteed token starts: boundaries that no piece can span."""
        starts = np.ones(len(text), bool)
        starts[1:] = ~self._spanned[_hash_bigrams(text)]
        return starts

    def _converged(self, backpointers: list[str]) -> int:
        """Return the latest boundary shared by all paths that a later piece could extend."""
        boundary = len(backpointers) - 1
        active = set(range(max(boundary - self._longest + 1, 0), boundary + 1))
        while len(active) > 1:
            if boundary in active:
                active.remove(boundary)
                active.add(boundary - (len(backpointers[boundary]) or 1))
            boundary -= 1
        return active.pop()

    @staticmethod
    def _path(
        text: str, offset: int, backpointers: list[str], boundary: int
    ) -> list[str]:
        path = []
        while boundary:
            path.append(backpointers[boundary] or text[offset + boundary - 1])
            boundary -= len(path[-1])
        return path[::-1]

    def commits(self, text: str) -> Iterator[list[str]]:
        """Yield the best path's pieces and unknown characters in chunks, as they become final.

        A new piece can start only within the longest piece's length of the latest boundary. Each
        time that window has advanced, its backpointers are traced. If they converge on one
        boundary, the path up to it is emitted and its state discarded. Ties go to the path with
        the longer last piece.
        """
        score_transition = self._step
        unknown_score = self._unknown_score
        offset = 0
        best_scores = [0.0]
        backpointers = [UNKNOWN]
        next_check = 2 * self._longest
        for end_index, piece in self._matcher.iter(text):
            while end_index - offset + 1 >= len(best_scores):
                if len(best_scores) > next_check:
                    if boundary := self._converged(backpointers):
                        yield self._path(text, offset, backpointers, boundary)
                        del best_scores[:boundary], backpointers[:boundary]
                        offset += boundary
                    next_check = 2 * len(best_scores)
                best_scores.append(best_scores[-1] + unknown_score)
                backpointers.append(UNKNOWN)
            start = -1 - len(piece)
            if best_scores[start] > best_scores[-1]:
                score = best_scores[start] + score_transition(
                    backpointers[start], piece
                )
                if score > best_scores[-1]:
                    best_scores[-1], backpointers[-1] = score, piece
        backpointers += [UNKNOWN] * (len(text) - offset + 1 - len(best_scores))
        yield self._path(text, offset, backpointers, len(backpointers) - 1)
