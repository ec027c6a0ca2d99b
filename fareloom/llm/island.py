"""One island (subpopulation) of a grouping genetic algorithm for bin packing (Falkenauer, 1996).

A *packing* is an array that maps each item to a bin id. Bin ids are contiguous and start at 0.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterable

import numpy as np

POPULATION_SIZE = 4
CROSSOVER_BINS = 6
MUTATION_BINS = 8
# Noise that perturbs the longest-first item order in the initial population, as a fraction of item length.
INITIAL_POPULATION_NOISE = 0.02


class Island:
    def __init__(
        self, lengths: np.ndarray, capacity: int, rng: np.random.Generator
    ) -> None:
        self._lengths = lengths
        self._capacity = capacity
        self._random = rng
        self._fewest_bins = max(
            -(-int(lengths.sum()) // capacity), int((2 * lengths > capacity).sum())
        )

    def founders(self) -> list[np.ndarray]:
        """Build the initial population: best-fit decreasing (so no result is worse than it) plus noisy variants."""
        empty_packing = np.full(len(self._lengths), -1, np.int32)
        return [
            self._best_fit(empty_packing, INITIAL_POPULATION_NOISE * i)
            for i in range(POPULATION_SIZE)
        ]

    def evolve(
        self, packings: Iterable[np.ndarray], generations: int
    ) -> list[np.ndarray]:
        """Run steady-state evolution with one child per generation and return the fittest packings, best first."""
        population = sorted(
            {self.cost(packing): packing for packing in packings}.items()
        )[:POPULATION_SIZE]
        for _ in range(generations):
            if self.is_optimal(population[0][1]):
                break
            recipient_idx, donor_idx = self._random.choice(
                len(population), 2, replace=len(population) < 2
            )
            child = self._best_fit(
                self._dissolve(
                    self._inject(population[recipient_idx][1], population[donor_idx][1])
                )
            )
            population = sorted({self.cost(child): child, **dict(population)}.items())[
                :POPULATION_SIZE
            ]
        return [packing for _, packing in population]

    def cost(self, packing: np.ndarray) -> float:
        """Return the bin count minus the mean squared fill ratio, which favours a mix of full and nearly empty bins."""
        fill_ratios = self._fills(packing) / self._capacity
        return len(fill_ratios) - float(np.mean(fill_ratios**2))

    def is_optimal(self, packing: np.ndarray) -> bool:
        return packing.max() < self._fewest_bins

    def _inject(self, recipient: np.ndarray, donor: np.ndarray) -> np.ndarray:
        """Apply crossover: copy well-filled donor bins into the recipient and empty its bins that overlap them.

        A donor bin is eligible only if it is fuller than the recipient's bin for at least one of its items.
        """
        recipient_loads = self._fills(recipient)
        donor_loads = self._fills(donor)
        is_well_filled = donor_loads[donor] >= np.maximum(
            np.median(donor_loads), recipient_loads[recipient] + 1
        )
        candidate_bins = np.unique(donor[is_well_filled])
        is_moved = np.isin(
            donor, self._random.permutation(candidate_bins)[:CROSSOVER_BINS]
        )
        child = np.where(np.isin(recipient, recipient[is_moved]), -1, recipient)
        child[is_moved] = donor[is_moved] + len(recipient_loads)
        return child

    def _dissolve(self, packing: np.ndarray) -> np.ndarray:
        """Apply mutation: empty a few randomly sampled bins, weighted by free capacity."""
        loads = self._fills(packing)
        sort_keys = self._random.exponential(size=len(loads)) / (
            self._capacity - loads + 0.1
        )
        sampled_bins = np.argsort(np.where(loads > 0, sort_keys, np.inf))[
            :MUTATION_BINS
        ]
        return np.where(np.isin(packing, sampled_bins), -1, packing)

    def _best_fit(self, packing: np.ndarray, noise: float = 0.0) -> np.ndarray:
        """Place each unassigned item, longest first, in the fullest bin with enough free capacity."""
        loads = self._fills(packing)
        open_bins = np.flatnonzero((loads > 0) & (loads < self._capacity))
        free_list = sorted(
            zip((self._capacity - loads[open_bins]).tolist(), open_bins.tolist())
        )
        unassigned = np.flatnonzero(packing < 0)
        priority = self._lengths[unassigned] * (
            1 + noise * self._random.standard_normal(len(unassigned))
        )
        unassigned = unassigned[np.argsort(-priority, kind="stable")]
        bin_ids = []
        for new_bin_id, length in enumerate(
            self._lengths[unassigned].tolist(), start=len(loads)
        ):
            idx = bisect_left(free_list, (length, 0))
            free_capacity, bin_id = (
                free_list.pop(idx)
                if idx < len(free_list)
                else (self._capacity, new_bin_id)
            )
            if free_capacity > length:
                insort(free_list, (free_capacity - length, bin_id))
            bin_ids.append(bin_id)
        packed = packing.copy()
        packed[unassigned] = bin_ids
        return (np.cumsum(np.bincount(packed) > 0, dtype=np.int32) - 1)[packed]

    def _fills(self, packing: np.ndarray) -> np.ndarray:
        return np.bincount(packing + 1, self._lengths)[1:].astype(np.int64)
