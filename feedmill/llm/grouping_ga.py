"""A single island of a grouping genetic algorithm for bin packing, based on Falkenauer (1996).

A packing maps each item to a bin index. The genes are whole bins rather than individual items.
"""

from bisect import bisect_left, insort

import numpy as np

UNPLACED = -1
INJECTED_BINS = 12
ELIMINATED_BINS = 6
SEED_NOISE = 0.02


class Island:
    """Evolves packings of items with the given ``lengths`` into bins of size ``capacity``."""

    def __init__(self, lengths: np.ndarray, capacity: int, rng: np.random.Generator):
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-lengths.sum() // capacity), np.sum(2 * lengths > capacity)
        )

    def _loads(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)

    def cost(self, packing: np.ndarray) -> tuple[int, int]:
        """Return a sort key that prefers fewer bins, then free space concentrated in few bins."""
        loads = self._loads(packing)
        return len(loads), -int(loads @ loads)

    def best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Assign each unplaced item, longest first, to the fullest bin that can fit it."""
        items = np.flatnonzero(packing == UNPLACED)
        if not len(items):
            return packing
        noisy_lengths = self._lengths[items] * (
            1 + noise * self._random.standard_normal(len(items))
        )
        items = items[np.argsort(-noisy_lengths, kind="stable")]
        free_space = self._capacity - self._loads(packing)
        # Encode each open bin as one integer ordered by free space, to binary search for the best fit.
        num_bins = len(free_space)
        stride = len(packing) + 1
        usable_bins = np.flatnonzero(free_space >= self._lengths[items].min())
        open_bins = np.sort(free_space[usable_bins] * stride + usable_bins).tolist()
        assigned_bins = []
        for scaled_length in (self._lengths[items] * stride).tolist():
            idx = bisect_left(open_bins, scaled_length)
            if idx < len(open_bins):
                encoded_bin = open_bins.pop(idx)
            else:
                encoded_bin = self._capacity * stride + num_bins
                num_bins = num_bins + 1
            assigned_bins.append(encoded_bin % stride)
            if encoded_bin - scaled_length >= stride:
                insort(open_bins, encoded_bin - scaled_length)
        packing[items] = assigned_bins
        return packing

    @staticmethod
    def _dissolve(packing: np.ndarray, bins: np.ndarray) -> np.ndarray:
        """Return a copy with the items in ``bins`` unplaced and the remaining bins renumbered."""
        keep_mask = np.ones(packing.max() + 1, bool)
        keep_mask[bins] = False
        return np.where(keep_mask, np.cumsum(keep_mask) - 1, UNPLACED)[packing]

    def _some(self, candidates: np.ndarray, max_size: int) -> np.ndarray:
        sample_size = min(len(candidates), self._random.integers(1, max_size + 1))
        return self._random.choice(candidates, sample_size, replace=False)

    def crossover(self, receiver: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Inject well-filled donor bins intact, replacing the receiver bins that held their items.

        A bin is well filled if its load exceeds the mean load of the bins it replaces. The
        remaining items from the replaced bins are left unplaced.
        """
        donor_loads = self._loads(donor)
        mean_replaced_loads = np.bincount(
            donor, self._loads(receiver)[receiver]
        ) / np.bincount(donor)
        injected_bins = np.sort(
            self._some(np.flatnonzero(donor_loads > mean_replaced_loads), INJECTED_BINS)
        )
        items = np.flatnonzero(np.isin(donor, injected_bins))
        child = self._dissolve(receiver, receiver[items])
        child[items] = child.max() + 1 + np.searchsorted(injected_bins, donor[items])
        return child

    def mutate(self, packing: np.ndarray) -> np.ndarray:
        """Remove the emptiest bin and a few random non-full bins, leaving their items unplaced."""
        loads = self._loads(packing)
        sampled_bins = self._some(
            np.flatnonzero(loads < self._capacity), ELIMINATED_BINS
        )
        return self._dissolve(packing, np.append(sampled_bins, loads.argmin()))

    def _trade_up(self, packing: np.ndarray) -> np.ndarray:
        """Swap each unplaced item with a shorter placed item wherever the bin has space for it.

        Shorter items are easier to place, so this reclaims fragmented free space.
        """
        free_space = np.append(self._capacity - self._loads(packing), 0)
        candidates = np.flatnonzero(free_space[packing] > 0)
        bins = packing[candidates]
        lengths = self._lengths[candidates]
        for item in np.flatnonzero(packing == UNPLACED) if len(candidates) else ():
            while True:
                gains = self._lengths[item] - lengths
                gains[gains > free_space[bins]] = 0
                if gains[idx := gains.argmax()] <= 0:
                    break
                free_space[bins[idx]] -= gains[idx]
                lengths[idx] = self._lengths[item]
                packing[item], packing[candidates[idx]] = bins[idx], UNPLACED
                item, candidates[idx] = candidates[idx], item
        return packing

    def first_generation(self, size: int) -> list[np.ndarray]:
        """Seed a population with best-fit decreasing and variants with a perturbed item order."""
        noise_levels = np.linspace(0, SEED_NOISE, size)
        return [
            self.best_fit(np.full(len(self._lengths), UNPLACED), noise)
            for noise in noise_levels
        ]

    def evolve(
        self, population: list[np.ndarray], size: int, births: int
    ) -> list[np.ndarray]:
        """Generate up to ``births`` offspring and return the top ``size`` packings, best first.

        The best packing always survives. Evolution stops early at the lower bound on bin count.
        """
        by_cost = {self.cost(packing): packing for packing in population}
        for _ in range(births):
            costs = sorted(by_cost)[:size]
            by_cost = {cost: by_cost[cost] for cost in costs}
            if costs[0][0] <= self._fewest_bins:
                break
            rank_a, rank_b, donor_rank = self._random.integers(len(costs), size=3)
            child = self.crossover(
                by_cost[costs[min(rank_a, rank_b)]], by_cost[costs[donor_rank]]
            )
            child = self.best_fit(self._trade_up(self.mutate(self.best_fit(child))))
            by_cost[self.cost(child)] = child
        return [by_cost[cost] for cost in sorted(by_cost)[:size]]
